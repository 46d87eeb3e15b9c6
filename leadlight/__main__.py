"""CLI entry point: `python -m leadlight` or `spark-submit leadlight/__main__.py`."""

from leadlight.cli import main

main()
