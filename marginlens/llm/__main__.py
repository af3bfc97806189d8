"""Run one corpus query over a data folder, and write its result as Parquet."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter

from marginlens.llm import queries
from marginlens.session import build_session, local_session

QUERIES = {
    name: function
    for name, function in vars(queries).items()
    if inspect.isfunction(function)
    and function.__module__ == queries.__name__
    and not name.startswith("_")
}


def main() -> None:
    epilog = "\n".join(
        f"{name:20} {inspect.getdoc(function)}" for name, function in QUERIES.items()
    )
    parser = ArgumentParser(
        "marginlens.llm",
        None,
        __doc__,
        epilog,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of the queries below"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--local",
        action="store_true",
        help="run on this machine, with settings for small data",
    )
    args = parser.parse_args()
    with local_session() if args.local else build_session() as spark:
        QUERIES[args.name](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
