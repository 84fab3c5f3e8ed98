"""Command-line entry point: run a query on a data directory and write the result."""

import argparse
import json
from collections.abc import Sequence

from purser.llm.queries import QUERIES
from purser.session import build_session
from purser.sources.folders import join_path, glob_paths, require_no_overlap
from purser.sources.tables import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query and print the number of rows written."""
    parser = argparse.ArgumentParser(prog="python -m purser.llm")
    parser.add_argument("query", choices=list(QUERIES))
    parser.add_argument("data_dir")
    parser.add_argument(
        "output", help="a folder to replace: Parquet if named so, or else CSV"
    )
    args = parser.parse_args(argv)

    spark = build_session(f"purser {args.query}")
    require_no_overlap(
        spark, args.output, *glob_paths(spark, join_path(args.data_dir, "*"))
    )
    row_count = write_table(QUERIES[args.query](spark, args.data_dir), args.output)
    print(json.dumps({"query": args.query, "rows": row_count}))


if __name__ == "__main__":
    main()
