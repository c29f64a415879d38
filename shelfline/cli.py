"""Command-line interface with one subcommand per entry point and its parameters as options."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence

from shelfline.catalog import get_entry_points
from shelfline.session import build_session


def main(
    argv: Sequence[str] | None = None, functions: Mapping[str, Callable] | None = None
) -> None:
    """Run the selected entry point and print the first rows of its result.

    ``functions`` defaults to the warehouse entry points.
    """
    options = vars(_build_parser(functions or get_entry_points()).parse_args(argv))
    entry_point = options.pop("entry_point")
    num_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfline").setLevel(logging.INFO)
    result_df = entry_point(build_session(), **options)
    if num_rows:
        result_df.show(num_rows, truncate=40)


def _build_parser(functions: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "shelfline", description="Run a job or show a report."
    )
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for name, function in functions.items():
        doc = inspect.getdoc(function).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(entry_point=function)
        subparser.add_argument("data_dir", help="the folder that holds the tables")
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                default=parameter.default,
                help="default: %(default)s",
                **_get_argument_options(parameter.annotation),
            )
    return parser


def _get_argument_options(annotation) -> dict:
    types = {
        typing.get_origin(hint) or hint
        for hint in (annotation, *typing.get_args(annotation))
    }
    if bool in types:
        return {"action": "store_true"}
    if Sequence in types:
        return {"nargs": "+"}
    if Mapping in types:
        return {"type": json.loads, "metavar": "JSON"}
    return {
        "type": next(
            (arg_type for arg_type in (str, int, float) if arg_type in types), str
        )
    }
