"""CLI entry point. Run `python -m farelake`, or pass this file to `spark-submit`."""

from farelake.cli import main

main()
