"""Run a ready-made corpus query on a data folder, and write its result as Parquet."""

import argparse
import inspect

from caseatlas.llm import queries
from caseatlas.session import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
}


def main() -> None:
    parser = argparse.ArgumentParser(prog="caseatlas.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of NAME.parquet tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args()
    QUERIES[args.query](build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
