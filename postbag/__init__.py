"""Outbox relays, change data capture and delivery audits on Apache Spark."""

__version__ = "0.1.0"
