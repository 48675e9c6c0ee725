"""Command-line interface for running jobs."""

import argparse
import inspect
import json
import logging
import sys
import warnings
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from codeweft.jobs import JOBS, MODULES, Job, discover_jobs
from codeweft.libraries import LIST_FORMATS, READ_BY_POSITION
from codeweft.session import start_session
from codeweft.sources.delimited import FileFormat
from codeweft.sources.inputs import Source, open_job
from codeweft.storage.database import Database, DatabaseStore
from codeweft.storage.output import Destination, FilesRefused
from codeweft.streaming.feeds import ParquetStreamSource


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.job is None:
        print(_format_jobs_overview())
        return
    job = JOBS[args.job]
    if args.describe:
        print(_format_job_description(job))
        return

    signature = inspect.signature(job)
    writes_output = "output_root" in signature.parameters
    if (writes_output or args.save_as) and not args.output:
        parser.error(f"{args.job} writes its results, so it needs --output")
    job_kwargs = {name: _value(text) for name, text in args.set}
    if writes_output:
        job_kwargs["output_root"] = _build_destination(args)
    if args.feed:
        job_kwargs["feed"] = ParquetStreamSource(args.feed, interval=args.interval)
    if args.store_database:
        job_kwargs["store"] = None
    try:
        signature.bind(None, None, **job_kwargs)
    except TypeError as error:
        parser.error(f"{args.job} {error}")
    for library, _ in (*args.lists, *args.key_column, *args.separator, *args.endings):
        if library.partition(".")[0] not in LIST_FORMATS:
            parser.error(
                f"{library} is none of the libraries {', '.join(LIST_FORMATS)}"
            )

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("codeweft").setLevel(logging.INFO)
    spark = start_session(args.master, dict(args.conf))
    if args.store_database:
        job_kwargs["store"] = DatabaseStore(spark, args.store_database)
    inputs, output = open_job(spark, _build_source(args), _build_destination(args))
    with warnings.catch_warnings(record=True) as caught_warnings:
        warnings.simplefilter("always", FilesRefused)
        result_df = job(spark, inputs, **job_kwargs)
    if args.output and (args.save_as or not writes_output):
        result_df = output.write_table(args.save_as or args.job, result_df)
    if args.show or not args.output:
        result_df.show(args.show or 20, truncate=40)
    for warning in caught_warnings:
        logging.getLogger("codeweft").warning("%s", warning.message)
    if any(warning.category is FilesRefused for warning in caught_warnings):
        sys.exit("the job is incomplete: some files were refused")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "codeweft", description="Run a job, or list all jobs."
    )
    parser.add_argument("job", nargs="?", choices=JOBS, metavar="JOB")
    parser.add_argument(
        "--describe", action="store_true", help="explain the job and its settings"
    )

    def add_key_value_arg(group, flag: str, metavar: str, help_text: str) -> None:
        group.add_argument(
            flag,
            type=_parse_key_value,
            action="append",
            default=[],
            metavar=metavar,
            help=help_text,
        )

    add_key_value_arg(
        parser, "--set", "NAME=VALUE", "a setting of the job, as JSON or plain text"
    )

    input_group = parser.add_argument_group("input")
    input_group.add_argument(
        "--tables", metavar="FOLDER", help="folder of <table>.parquet"
    )
    input_group.add_argument(
        "--database", type=_database, metavar="JSON", help="database with tables"
    )
    add_key_value_arg(
        input_group,
        "--lists",
        "LIBRARY=FOLDER",
        "folder tree of a library's list files",
    )
    add_key_value_arg(
        input_group, "--deliveries", "KIND=FOLDER", "delivered list, atc or xml files"
    )
    add_key_value_arg(
        input_group,
        "--sheets",
        "KIND=FOLDER",
        "category or outline sheets, as delimited files",
    )
    input_group.add_argument(
        "--ignore",
        action="append",
        default=[],
        metavar="NAME",
        help="a file name to leave out",
    )
    add_key_value_arg(
        input_group,
        "--key-column",
        "LIBRARY[.FIELD]=HEADER",
        "header of the code, or of a field",
    )
    add_key_value_arg(
        input_group,
        "--separator",
        "LIBRARY=CHARACTER",
        "field separator; write a tab as 'tab'",
    )
    add_key_value_arg(input_group, "--endings", "LIBRARY=.A,.B", "file endings to take")
    input_group.add_argument(
        "--read-by-position", action="store_true", help="ignore Read list headers"
    )
    input_group.add_argument(
        "--skip-unreadable", action="store_true", help="warn instead of failing"
    )
    input_group.add_argument(
        "--feed", metavar="FOLDER", help="arriving Parquet files, for a stream"
    )
    input_group.add_argument(
        "--interval", help="keep following the feed, such as every '5 minutes'"
    )

    output_group = parser.add_argument_group("output")
    output_group.add_argument("--output", metavar="FOLDER", help="output root")
    output_group.add_argument(
        "--ending", metavar=".EXT", help="ending of the written lists"
    )
    output_group.add_argument(
        "--no-link-files", action="store_true", help="write no provenance files"
    )
    output_group.add_argument(
        "--no-report", action="store_true", help="write no report"
    )
    output_group.add_argument(
        "--report-name", metavar="NAME", help="file name of the report"
    )
    output_group.add_argument(
        "--report-folder", metavar="FOLDER", help="where the report goes"
    )
    output_group.add_argument(
        "--store-database",
        type=_database,
        metavar="JSON",
        help="database for stored tables",
    )
    output_group.add_argument(
        "--save-as", metavar="NAME", help="publish the result as a Parquet table"
    )
    output_group.add_argument(
        "--show", type=int, metavar="ROWS", help="print some rows of the result"
    )

    spark_group = parser.add_argument_group("Spark")
    spark_group.add_argument("--master")
    add_key_value_arg(spark_group, "--conf", "NAME=VALUE", "a Spark setting")
    return parser


def _build_source(args: argparse.Namespace) -> Source:
    return Source(
        tables=args.tables,
        database=args.database,
        lists=dict(args.lists),
        list_formats=_build_list_formats(args),
        endings={
            library: extensions.split(",") for library, extensions in args.endings
        },
        deliveries=dict(args.deliveries),
        sheets=dict(args.sheets),
        ignored_names=args.ignore,
        skip_unreadable=args.skip_unreadable,
    )


def _build_list_formats(args: argparse.Namespace) -> dict[str, FileFormat]:
    formats = LIST_FORMATS | (
        {"readcode": READ_BY_POSITION} if args.read_by_position else {}
    )
    for name, header in args.key_column:
        library, _, field = name.partition(".")
        fields = {**formats[library].fields, field or "code": header}
        formats[library] = replace(formats[library], fields=fields)
    for library, separator in args.separator:
        separator_char = "\t" if separator == "tab" else separator
        formats[library] = replace(formats[library], separator=separator_char)
    return formats


def _build_destination(args: argparse.Namespace) -> Destination:
    return Destination(
        root=args.output,
        ending=args.ending,
        link_files=not args.no_link_files,
        report=not args.no_report,
        report_name=args.report_name,
        report_folder=args.report_folder,
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} has no '='")
    return key, value


def _value(text: str) -> object:
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def _database(path: str) -> Database:
    """Load connection details from a JSON file, which keeps passwords off the command line."""
    return Database(**json.loads(Path(path).read_text()))


def _format_job_description(job: Job) -> str:
    defaults = [
        f"  --set {name}={json.dumps(parameter.default, separators=(',', ':'))}"
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default not in (None, parameter.empty)
    ]
    return "\n".join(
        [inspect.getdoc(job), *(["", "Defaults:"] if defaults else []), *defaults]
    )


def _format_jobs_overview() -> str:
    lines = []
    for module in MODULES:
        lines.append(_get_doc_summary(module))
        lines += [
            f"  {name:30}{_get_doc_summary(job)}"
            for name, job in discover_jobs(module).items()
        ]
        lines.append("")
    return "\n".join(lines)


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]
