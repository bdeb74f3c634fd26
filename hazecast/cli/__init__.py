"""Command-line interface. See `python -m hazecast <command> --help` for usage."""

import argparse
import json
from collections.abc import Sequence

from hazecast.cli.commands import COMMANDS
from hazecast.cli.options import OPTIONS, Request
from hazecast.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="hazecast",
        description="Air-quality jobs on Spark. Each prints its report as JSON.",
    )
    for option in ("--master", "--conf"):
        parser.add_argument(option, **OPTIONS[option])
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its report."""
    context = build_parser().parse_args(argv, Request())
    context.spark = build_session(context.master, dict(context.conf or ()))
    print(json.dumps(context.run(context).report, indent=2, ensure_ascii=False))
