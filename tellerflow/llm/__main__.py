"""Run a corpus query on a data folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser

from tellerflow.llm.queries import QUERIES
from tellerflow.session import build_session
from tellerflow.sources.scratch import temporary_snapshots


def main() -> None:
    parser = ArgumentParser(prog="python -m tellerflow.llm", description=__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="a data folder of <table>.parquet",
    )
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="a new folder for the result"
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of the Spark installation"
    )
    args = parser.parse_args()
    with build_session(
        f"tellerflow {args.name}", args.master
    ) as spark, temporary_snapshots():
        QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
