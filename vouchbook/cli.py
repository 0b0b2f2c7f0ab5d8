"""Analytics for a customer referral programme, on Spark."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from vouchbook.catalog import QUERIES
from vouchbook.operators.filters import Selection
from vouchbook.operators.normalize import MalformedDateError
from vouchbook.plans.report.exports import ExportFolder
from vouchbook.plans.report.referrals import export_referrals, top_referrers
from vouchbook.plans.uploads.downloads import write_downloads
from vouchbook.plans.uploads.report import run_report
from vouchbook.plans.uploads.stores import WorkbookStore
from vouchbook.schema import MissingColumnsError
from vouchbook.sources.compaction import ROWS_PER_FILE
from vouchbook.sources.files import Location
from vouchbook.sources.publishing import publishing
from vouchbook.sources.xlsx import read_uploads
from vouchbook.workspace import materialize

MISSING = "<missing>"


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, or 1 on a data error."""
    arguments = _build_parser().parse_args(argv)
    try:
        error_message = arguments.run(arguments)
    except (FileExistsError, MalformedDateError, MissingColumnsError) as error:
        error_message = str(error)
    if error_message:
        print(f"Error: {error_message}", file=sys.stderr)
    return 1 if error_message else 0


def _run_report(arguments: Namespace) -> str | None:
    uploads_df = read_uploads(_spark(), arguments.workbooks)
    report = run_report(
        uploads_df,
        _build_selection(arguments),
        arguments.output,
        strict=arguments.strict,
    )
    report.ranking.show(truncate=60)
    return (
        report.export_problem
        if report.has_valid_dates
        else "the dates are not valid, as no row has a creation date"
    )


def _run_downloads(arguments: Namespace) -> None:
    uploads_df = read_uploads(_spark(), arguments.workbooks)
    write_downloads(
        uploads_df,
        _build_selection(arguments),
        arguments.output,
        strict=arguments.strict,
    )


def _run_rank(arguments: Namespace) -> None:
    sheet_df = _spark().read.parquet(arguments.table)
    with publishing() as publication:
        staging_dir = publication.stage(Location(_spark(), arguments.output))
        ranking_df = top_referrers(
            sheet_df,
            _build_selection(arguments),
            quarantine=staging_dir / "quarantine",
            strict=arguments.strict,
        )
        ranking_df.write.parquet(str(staging_dir / "ranking"))
    ranking_df.show(truncate=60)


def _run_export(arguments: Namespace) -> None:
    export_referrals(
        _spark().read.parquet(arguments.table),
        _build_selection(arguments),
        arguments.output,
        arguments.mode,
        export_id=arguments.export_id,
        quarantine=arguments.quarantine,
        strict=arguments.strict,
    )


def _run_ledger(arguments: Namespace) -> str | None:
    ledger_df = materialize(
        ExportFolder(_spark(), arguments.exports, arguments.quarantine).ledger()
    )
    ledger_df.orderBy("is_intact", "export_id").show(truncate=60)
    n_corrupt = ledger_df.where("NOT is_intact").count()
    return (
        f"{n_corrupt} of the exports no longer hold what was written"
        if n_corrupt
        else None
    )


def _run_ingest(arguments: Namespace) -> None:
    store = WorkbookStore(_spark(), arguments.store)
    store.ingest_folder(arguments.workbooks)
    store.load_log().groupBy("outcome").count().show()


def _run_compact(arguments: Namespace) -> None:
    WorkbookStore(_spark(), arguments.store).compact(arguments.rows_per_file).orderBy(
        "created_month"
    ).show()


def _run_query(arguments: Namespace) -> None:
    result_df = QUERIES[arguments.name](_spark(), arguments.data_dir)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=40)


def _list_queries(_: Namespace) -> None:
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _spark() -> SparkSession:
    return SparkSession.builder.appName("vouchbook").getOrCreate()


def _build_selection(arguments: Namespace) -> Selection:
    filter_values = (
        arguments.status,
        arguments.install,
        arguments.site_state,
        arguments.count,
    )
    return Selection(
        arguments.start,
        arguments.end,
        *filter_values,
        whole_end_day=arguments.whole_end_day,
    )


def _parse_choice(text: str) -> str | None:
    return None if text == MISSING else text


def _build_filter_parser() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    options = parser.add_argument_group(
        "filters", f"Repeat an option to choose several values; {MISSING} is null."
    )
    options.add_argument(
        "--start", type=date.fromisoformat, help="first creation day, YYYY-MM-DD"
    )
    options.add_argument(
        "--end", type=date.fromisoformat, help="the range ends at 00:00 on this day"
    )
    options.add_argument(
        "--whole-end-day", action="store_true", help="keep all of the end day"
    )
    options.add_argument(
        "--status",
        type=_parse_choice,
        action="append",
        default=[],
        help="subscription status",
    )
    options.add_argument(
        "--install",
        type=_parse_choice,
        action="append",
        default=[],
        help="installation validity",
    )
    options.add_argument(
        "--site-state",
        type=_parse_choice,
        action="append",
        default=[],
        help="state of the site",
    )
    options.add_argument(
        "--count",
        type=int,
        action="append",
        default=[],
        help="exact count; narrows rankings only",
    )
    options.add_argument(
        "--strict", action="store_true", help="stop at any malformed date"
    )
    return parser


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="vouchbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    filter_parsers = [_build_filter_parser()]

    report = subparsers.add_parser(
        "report",
        parents=filter_parsers,
        help="run the whole report on a folder of XLSX files",
    )
    report.add_argument("workbooks", help="folder of XLSX files")
    report.add_argument("output", help="folder for the report")
    report.set_defaults(run=_run_report)

    downloads = subparsers.add_parser(
        "downloads",
        parents=filter_parsers,
        help="give each XLSX file its own filtered download",
    )
    downloads.add_argument("workbooks", help="folder of XLSX files")
    downloads.add_argument("output", help="folder for the downloads")
    downloads.set_defaults(run=_run_downloads)

    rank = subparsers.add_parser(
        "rank", parents=filter_parsers, help="rank the referrers of a referral table"
    )
    rank.add_argument("table", help="Parquet table of referrals")
    rank.add_argument("output", help="folder for the ranking and the quarantine")
    rank.set_defaults(run=_run_rank)

    export = subparsers.add_parser(
        "export",
        parents=filter_parsers,
        help="export rows of a referral table as XLSX files",
    )
    export.add_argument("table", help="Parquet table of referrals")
    export.add_argument("output", help="folder for the XLSX files")
    export.add_argument("--mode", choices=["append", "overwrite"], default="append")
    export.add_argument(
        "--export-id",
        help="a name under which running again replaces this export's files",
    )
    export.add_argument(
        "--quarantine",
        help="folder that gathers every export's rows with malformed dates",
    )
    export.set_defaults(run=_run_export)

    ledger = subparsers.add_parser(
        "ledger", help="check that a folder of exports still holds all that was written"
    )
    ledger.add_argument("exports", help="folder that 'export' has written to")
    ledger.add_argument(
        "--quarantine", help="the folder that was given to 'export', if any"
    )
    ledger.set_defaults(run=_run_ledger)

    ingest = subparsers.add_parser(
        "ingest", help="load the new files of a folder of XLSX files into a store"
    )
    ingest.add_argument("workbooks", help="folder of XLSX files")
    ingest.add_argument("store", help="folder of the store")
    ingest.set_defaults(run=_run_ingest)

    compact = subparsers.add_parser(
        "compact",
        help="rewrite a store of workbooks or deliveries in few files per month",
    )
    compact.add_argument("store", help="folder of the store")
    compact.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="the most rows that a file may hold",
    )
    compact.set_defaults(run=_run_compact)

    query = subparsers.add_parser("query", help="run a standing query on a data folder")
    query.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the standing queries").set_defaults(
        run=_list_queries
    )
    return parser
