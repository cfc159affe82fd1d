"""Entry point for `python -m postbag` and `spark-submit`."""

from postbag.cli import main

main()
