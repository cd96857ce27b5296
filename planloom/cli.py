"""Command-line interface to list jobs, or run a job and write or display its result."""

import argparse
import inspect
from collections.abc import Sequence

from planloom.registry import PACKAGES, get_all_jobs, get_package_jobs
from planloom.session import build_session
from planloom.sources.files import FORMATS, write_files


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="planloom", description="Data lineage for fleets of Spark jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe all jobs")
    run_parser = subparsers.add_parser("run", help="run one job")
    run_parser.add_argument("job", help="a name from `planloom list`")
    run_parser.add_argument("tables", help="the folder of input tables")
    run_parser.add_argument(
        "--output",
        help="a new folder for the result; without it, the first rows are shown",
    )
    run_parser.add_argument(
        "--format", choices=FORMATS, default="parquet", help="the format of the output"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    run_parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )
    return parser


def _print_jobs() -> None:
    for package in PACKAGES:
        print(f"{package}:")
        for name, job in get_package_jobs(package).items():
            print(f"  {name:<32}{inspect.getdoc(job).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _print_jobs()
        return
    job = get_all_jobs().get(args.job)
    if job is None:
        parser.error(f"there is no job {args.job!r}; see `planloom list`")
    result = job(build_session(args.master, dict(args.conf)), args.tables)
    if args.output:
        write_files(result, args.output, args.format)
    else:
        result.show(truncate=80)
