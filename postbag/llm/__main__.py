"""Command-line interface for the corpus plans: `python -m postbag.llm COMMAND FOLDER ...`."""

from collections.abc import Sequence

from postbag.cli import run_cli_command
from postbag.llm import plans

COMMANDS = [
    plans.url_verdicts,
    plans.archive_pages,
    plans.document_languages,
    plans.near_duplicates,
    plans.benchmark_leaks,
    plans.document_scores,
    plans.token_counts,
    plans.encoded_documents,
    plans.shard_documents,
    plans.nearest_embeddings,
]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one corpus plan."""
    run_cli_command("postbag.llm", COMMANDS, argv)


if __name__ == "__main__":
    main()
