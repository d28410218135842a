"""Command-line interface to list jobs, run a job, or import a directory of CSV files."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keepline.catalog import JOBS
from keepline.session import build_session
from keepline.sources.csv_files import read_as_extracts
from keepline.sources.tables import table_path


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return build_session(arguments.master, dict(arguments.conf))


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:32} {inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    spark = _create_session(arguments)
    if arguments.root:
        spark.conf.set("spark.keepline.root", arguments.root)
    result = JOBS[arguments.job](spark, arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=40)


def _import_csv(arguments: argparse.Namespace) -> None:
    files, lines = read_as_extracts(_create_session(arguments), arguments.source)
    lines.write.parquet(table_path(arguments.data_dir, "extract_lines"))
    files.write.parquet(table_path(arguments.data_dir, "extract_files"))


def _build_parser() -> argparse.ArgumentParser:
    spark_parser = argparse.ArgumentParser(add_help=False)
    spark_parser.add_argument(
        "--master", help="Spark master, if not given to spark-submit"
    )
    spark_parser.add_argument(
        "--conf",
        type=_parse_conf_entry,
        action="append",
        default=[],
        metavar="KEY=VALUE",
    )

    parser = argparse.ArgumentParser(
        prog="keepline", description="Customer-retention analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run_parser = subparsers.add_parser(
        "run", parents=[spark_parser], help="run one job"
    )
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from `keepline list`"
    )
    run_parser.add_argument("data_dir", help="folder of the input tables")
    run_parser.add_argument(
        "--root", help="folder for the job's tables, reports, models and checkpoints"
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    run_parser.set_defaults(command=_run_job)

    import_parser = subparsers.add_parser(
        "import-csv",
        parents=[spark_parser],
        help="make the download tables from CSV files",
    )
    import_parser.add_argument("source", help="a CSV file, a folder or a glob")
    import_parser.add_argument(
        "data_dir", help="folder in which to create extract_files and extract_lines"
    )
    import_parser.set_defaults(command=_import_csv)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("keepline").setLevel(logging.INFO)
    arguments.command(arguments)
