"""Data sources and sinks: directories, ledgers, versioned tables and databases."""
