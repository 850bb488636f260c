"""Command-line interface. Schedulers can run the same commands or call :func:`main` with their arguments.

The process exits with a non-zero status on any error so that the scheduler can retry.
"""

import argparse
import logging
from collections.abc import Sequence

from rosterflow.cli import feed, options, results, upkeep
from rosterflow.plans import build_catalog
from rosterflow.session import build_session
from rosterflow.storage import discarding_scratch


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in build_catalog().items():
            print(f"{name}: {plan.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rosterflow").setLevel(logging.INFO)
    spark = build_session(
        f"rosterflow {args.command}", options.build_session_config(args)
    )
    with discarding_scratch():
        args.handler(spark, args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rosterflow", description="A feed of user profiles on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command in (*feed.COMMANDS, *upkeep.COMMANDS, *results.COMMANDS):
        name = command.handler.__name__.replace("_", "-")
        summary = command.handler.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=command.handler)
        options.combine_options(*command.options, options.OBJECT_STORE_OPTIONS)(
            subparser
        )
    subparsers.add_parser("list", help="List the plans.")
    return parser
