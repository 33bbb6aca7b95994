"""Run a corpus query on a data folder and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from marketmill.llm import queries
from marketmill.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "source", help="a folder with documents.parquet, pages.parquet and so on"
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
