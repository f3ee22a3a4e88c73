"""The command line: list what is available, run a job, or show or save a query's result."""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator, Sequence

from tabulith import plans, streaming
from tabulith.session import build_session
from tabulith.sources.store import Store


def _iter_public_functions() -> Iterator[tuple[str, list[str], Callable]]:
    """Yield ``(name, required parameters, function)`` for each public function in ``plans`` and ``streaming``."""
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                if function.__module__ == module_info.name and not name.startswith("_"):
                    argspec = inspect.getfullargspec(function)
                    yield name, argspec.args[
                        : len(argspec.args) - len(argspec.defaults or ())
                    ], function


def discover_jobs() -> dict[str, Callable]:
    """Return the ``run_<name>(spark, input_dir, output_dir)`` functions, keyed by job name."""
    return {
        name.removeprefix("run_"): function
        for name, required_params, function in _iter_public_functions()
        if name.startswith("run_")
        and required_params == ["spark", "input_dir", "output_dir"]
    }


def discover_queries() -> dict[str, Callable]:
    """Return the ``<name>(spark, data_dir)`` functions, keyed by name and excluding ``read_*`` functions."""
    return {
        name: function
        for name, required_params, function in _iter_public_functions()
        if not name.startswith("read_") and required_params == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tabulith", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and queries")

    run_parser = subparsers.add_parser(
        "run", help="run a job and show the start of its main table"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("input_dir")
    run_parser.add_argument("output_dir")
    run_parser.add_argument(
        "--run-id", help="for the refresh job: repeat an id to resume that run"
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="for the post_delivery job: fail on a damaged file",
    )

    query_parser = subparsers.add_parser(
        "query", help="show the start of a query's result"
    )
    query_parser.add_argument("query", choices=discover_queries(), metavar="query")
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--save", metavar="OUTPUT_DIR", help="also publish the whole result there"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for heading, functions in (
            ("Jobs", discover_jobs()),
            ("Queries", discover_queries()),
        ):
            print(f"{heading}:")
            for name, function in functions.items():
                print(
                    f"  {name:30}{inspect.getdoc(function).splitlines()[0].replace('``', '')}"
                )
        return

    if args.command == "run":
        job = discover_jobs()[args.job]
        options = {
            name: value
            for name in ("run_id", "strict")
            if (value := getattr(args, name))
        }
        for name in options.keys() - inspect.signature(job).parameters:
            parser.error(f"the job {args.job} takes no --{name.replace('_', '-')}")
        spark = build_session(args.job, args.master)
        result_df = job(spark, args.input_dir, args.output_dir, **options)
    else:
        spark = build_session(args.query, args.master)
        result_df = discover_queries()[args.query](spark, args.data_dir)
        if args.save:
            result_df = Store(spark, args.save).replace(args.query, result_df)
    result_df.show(truncate=40)
