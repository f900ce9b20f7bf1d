"""Run an operator on a data directory and write the result as Parquet."""

import argparse

from tablesync.cli import discover_queries
from tablesync.llm import queries
from tablesync.session import build_session

if __name__ == "__main__":
    known = discover_queries([queries])
    parser = argparse.ArgumentParser(prog="tablesync.llm", description=__doc__)
    parser.add_argument("name", choices=known)
    parser.add_argument(
        "--data", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    arguments = parser.parse_args()
    known[arguments.name](build_session(), arguments.data).write.parquet(
        arguments.output
    )
