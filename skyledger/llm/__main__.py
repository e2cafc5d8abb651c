"""Run one corpus operator over Parquet tables: `python -m skyledger.llm --help`."""

from skyledger.llm.cli import main

main()
