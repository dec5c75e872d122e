"""Run one corpus operator on a folder of tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from ringtally.llm import queries
from ringtally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = queries.get_queries_by_name()
    epilog = "\n".join(
        f"{name:24}{query.__doc__}" for name, query in queries_by_name.items()
    )
    parser = argparse.ArgumentParser(
        "ringtally.llm",
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name",
        choices=queries_by_name,
        metavar="NAME",
        help="one of those listed below",
    )
    parser.add_argument(
        "--input", required=True, help="the folder that holds <table>.parquet"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)
    queries_by_name[args.name](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
