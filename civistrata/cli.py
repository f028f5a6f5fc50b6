"""Command-line interface with one subcommand per scheduled job, operating on the layers under ``--root``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from civistrata.plans.analyses import ANALYSES, run_analysis
from civistrata.plans.layers.bronze import build_bronze, build_bronze_from_portal
from civistrata.plans.layers.gold import GOLD_TABLES, build_gold
from civistrata.plans.layers.inspection import preview_layers
from civistrata.plans.layers.lake import RAW_FILE_NAME, Lake
from civistrata.plans.layers.outcome import BuildResult, BuildStatus, report_missing
from civistrata.plans.layers.rebuild import layer_tables, rebuild
from civistrata.plans.layers.samples import (
    write_first_requests,
    write_stratified_sample,
)
from civistrata.plans.layers.silver import build_silver
from civistrata.plans.layers.star import load_star
from civistrata.plans.maintenance.backfill import backfill_year
from civistrata.plans.maintenance.compaction import compact
from civistrata.plans.maintenance.file_loads import append_new_files
from civistrata.plans.maintenance.gold_refresh import refresh_gold
from civistrata.plans.maintenance.refresh import refresh_layers
from civistrata.plans.maintenance.upsert import apply_updates
from civistrata.plans.quality.export_checks import load_with_quarantine
from civistrata.plans.quality.reconciliation import reconcile
from civistrata.plans.reports.dashboard import read_chart
from civistrata.session import get_spark
from civistrata.sources.files import Location
from civistrata.sources.line_archive import read_lines
from civistrata.sources.table import Table
from civistrata.streaming import backlog, closures, updates
from civistrata.streaming.layers import watch_exports

LAKE_OPTIONS = {
    "raw": "the folder that append and watch look into (default: ROOT/raw)",
    "raw_file": f"the file, folder or glob that bronze is built from (default: RAW/{RAW_FILE_NAME})",
    "bronze": "default: ROOT/bronze",
    "silver": "default: ROOT/silver",
    "gold": "default: ROOT/gold",
    "file_format": "the format that layers are built in, such as orc (default: the one they have, or parquet)",
}

CHANGE_FEED_JOBS = {
    "routes": updates.route_updates,
    "states": updates.keep_states_current,
    "series": updates.keep_series_current,
    "closures": closures.keep_closure_matches,
    "backlog": backlog.keep_open_requests,
}

# A command may return an exit code.
Command = Callable[[SparkSession, Lake, Namespace], int | None]


def _print_outcomes(outcomes: Iterable[BuildResult], args: Namespace) -> int:
    exit_code = 0
    for outcome in outcomes:
        print(outcome)
        if args.strict and outcome.status is BuildStatus.MISSING_INPUT:
            exit_code = 1
    return exit_code


def _show_all_rows(df: DataFrame) -> None:
    df.show(df.count(), truncate=False)


def _run_bronze(spark: SparkSession, lake: Lake, args: Namespace) -> int:
    """Overwrite bronze with the contents of the raw CSV file."""
    if args.portal:
        return _print_outcomes(
            [
                build_bronze_from_portal(
                    spark, lake.raw_file, lake.bronze, lake.file_format
                )
            ],
            args,
        )
    outcome = build_bronze(
        spark,
        lake.raw_file,
        lake.bronze,
        dict(args.csv_option),
        file_format=lake.file_format,
    )
    return _print_outcomes([outcome], args)


def _run_silver(spark: SparkSession, lake: Lake, args: Namespace) -> int:
    """Overwrite silver with the cleaned bronze rows."""
    return _print_outcomes(
        [build_silver(spark, lake.bronze, lake.silver, lake.file_format, args.require)],
        args,
    )


def _run_gold(spark: SparkSession, lake: Lake, args: Namespace) -> int:
    """Overwrite both gold tables with monthly counts aggregated from silver."""
    return _print_outcomes(
        build_gold(spark, lake.silver, lake.gold, file_format=lake.file_format), args
    )


def _run_rebuild(spark: SparkSession, lake: Lake, args: Namespace) -> int:
    """Build bronze, silver and gold in order."""
    return _print_outcomes(
        rebuild(spark, lake, args.run_id, dict(args.csv_option), args.require), args
    )


def _run_report(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Print the dashboard's two charts as tables, or write them as CSV."""
    for name in GOLD_TABLES:
        chart_df = read_chart(
            spark, lake.gold, name, args.places, null_competes=not args.known_only
        )
        if args.out:
            chart_df.coalesce(1).write.csv(
                f"{args.out}/{name}", header=True, escape='"'
            )
        else:
            print(name)
            _show_all_rows(chart_df)


def _run_preview(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Print the first rows of bronze and silver."""
    preview_layers(spark, lake, args.rows).show(2 * args.rows)


def _run_sample(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Write a development sample as CSV."""
    bronze_df = Table(spark, lake.bronze).read()
    if args.one_in:
        write_stratified_sample(bronze_df, args.out, args.one_in)
    else:
        write_first_requests(bronze_df, args.out, args.rows)


def _run_quarantine(spark: SparkSession, lake: Lake, args: Namespace) -> int:
    """Overwrite bronze with the well-formed raw lines and quarantine the rest."""
    if not Location(spark, lake.raw_file).has_files():
        return _print_outcomes([report_missing("bronze", lake.raw_file)], args)
    bronze, quarantine = (
        Table(spark, path, lake.file_format)
        for path in (lake.bronze, lake.path("quarantine"))
    )
    load_with_quarantine(read_lines(spark, lake.raw_file), bronze, quarantine)
    return 0


def _run_append(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Append the raw files that haven't been loaded yet to bronze."""
    append_new_files(spark, lake.raw, Table(spark, lake.bronze, lake.file_format))


def _run_watch(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Stream raw files into bronze as they arrive."""
    watch_exports(spark, lake, args.every).awaitTermination()


def _run_follow(spark: SparkSession, lake: Lake, args: Namespace) -> int:
    """Run the selected streaming job to incrementally update its table from change feed files."""
    if not Location(spark, args.updates).has_files():
        return _print_outcomes([report_missing(args.job, args.updates)], args)
    change_feed_df = spark.readStream.schema(
        spark.read.parquet(args.updates).schema
    ).parquet(args.updates)
    CHANGE_FEED_JOBS[args.job](change_feed_df, lake, args.every).awaitTermination()
    return 0


def _run_refresh(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Incrementally refresh silver and gold from new bronze data."""
    refresh_layers(spark, lake)


def _run_star(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Publish silver under ROOT/star as a star schema with one fact table and three dimensions."""
    load_star(Table(spark, lake.silver).read(), lake.path("star"))


def _run_upsert(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Upsert a change feed batch into silver and refresh gold."""
    apply_updates(spark, lake, Table(spark, args.updates).read(), replay=args.replay)
    refresh_gold(spark, lake)


def _run_backfill(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Backfill one year of silver from bronze and refresh gold."""
    backfill_year(Table(spark, lake.bronze), Table(spark, lake.silver), args.year)
    refresh_gold(spark, lake)


def _run_compact(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Compact small files in silver."""
    _show_all_rows(compact(Table(spark, lake.silver)).orderBy("year", "month"))


def _run_reconcile(spark: SparkSession, lake: Lake, args: Namespace) -> int:
    """Reconcile bronze row counts with downstream layers; exit with code 1 if any month doesn't balance."""
    reconciliation_df = reconcile(spark, lake)
    _show_all_rows(reconciliation_df.orderBy("year", "month"))
    return 0 if reconciliation_df.filter("NOT balanced").isEmpty() else 1


def _run_analyse(spark: SparkSession, lake: Lake, args: Namespace) -> int:
    """Run analyses over silver and write each result to the table analyses/NAME."""
    return _print_outcomes(
        (run_analysis(spark, lake, name) for name in args.names), args
    )


def _run_export(spark: SparkSession, lake: Lake, args: Namespace) -> None:
    """Export a table's current rows to a new directory in the requested format."""
    table = layer_tables(spark, lake).get(args.table) or Table(
        spark, lake.path(args.table)
    )
    table.export(args.out, args.format)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> ArgumentParser:
    setting_kwargs = {
        "type": _parse_setting,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common_parser = ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--root",
        default="data",
        help="the folder that holds the layers (default: data)",
    )
    for option, help_text in LAKE_OPTIONS.items():
        common_parser.add_argument(f"--{option.replace('_', '-')}", help=help_text)
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser.add_argument("--conf", help="a Spark setting", **setting_kwargs)
    common_parser.add_argument(
        "--strict",
        action="store_true",
        help="exit with status 1 if a layer's input is missing",
    )

    parser = ArgumentParser(
        prog="civistrata",
        description="Layered analytics over a city's service requests.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Command) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            parents=[common_parser],
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(run=handler)
        return subparser

    rebuild_parser = add_command("rebuild", _run_rebuild)
    bronze_parser = add_command("bronze", _run_bronze)
    rebuild_parser.add_argument(
        "--run-id", help="names the run; started again with the same id, it resumes"
    )
    bronze_parser.add_argument(
        "--portal", action="store_true", help="the raw files are portal downloads"
    )
    for subparser in (rebuild_parser, bronze_parser):
        subparser.add_argument(
            "--csv-option", help="an option for Spark's CSV reader", **setting_kwargs
        )
    for subparser in (rebuild_parser, add_command("silver", _run_silver)):
        subparser.add_argument(
            "--require",
            help="an SQL condition; a silver row that fails it stops the job",
        )
    add_command("gold", _run_gold)
    report_parser = add_command("report", _run_report)
    report_parser.add_argument(
        "--places", type=int, default=3, help="leaders per year (default: 3)"
    )
    report_parser.add_argument(
        "--known-only",
        action="store_true",
        help="a missing borough doesn't use up a place",
    )
    report_parser.add_argument("--out", help="a folder for the CSV files")
    add_command("preview", _run_preview).add_argument("--rows", type=int, default=10)
    sample_parser = add_command("sample", _run_sample)
    sample_parser.add_argument("out", help="a new folder")
    sample_parser.add_argument(
        "--rows",
        type=int,
        default=1000,
        help="take so many bronze rows (default: 1000)",
    )
    sample_parser.add_argument(
        "--one-in",
        type=int,
        help="instead take one in so many requests of each type and year",
    )
    add_command("quarantine", _run_quarantine)
    add_command("append", _run_append)
    watch_parser = add_command("watch", _run_watch)
    follow_parser = add_command("follow", _run_follow)
    follow_parser.add_argument("job", choices=CHANGE_FEED_JOBS)
    follow_parser.add_argument(
        "updates", help="the folder in which the feed's Parquet files arrive"
    )
    for subparser in (watch_parser, follow_parser):
        subparser.add_argument(
            "--every", help="keep running at this interval, such as '5 minutes'"
        )
    add_command("refresh", _run_refresh)
    add_command("star", _run_star)
    upsert_parser = add_command("upsert", _run_upsert)
    upsert_parser.add_argument("updates", help="Parquet files of the change feed")
    upsert_parser.add_argument(
        "--replay",
        action="store_true",
        help="also apply updates merged before the last rebuild",
    )
    add_command("backfill", _run_backfill).add_argument("year", type=int)
    add_command("compact", _run_compact)
    add_command("reconcile", _run_reconcile)
    add_command("analyse", _run_analyse).add_argument(
        "names", nargs="+", choices=ANALYSES, metavar="NAME", help="%(choices)s"
    )
    export_parser = add_command("export", _run_export)
    export_parser.add_argument(
        "table", help="bronze, silver, top_complaints, by_borough, or a path below ROOT"
    )
    export_parser.add_argument("out", help="a new folder")
    export_parser.add_argument(
        "--format", default="parquet", help="any format that the session can write"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("civistrata").setLevel(logging.INFO)
    lake = Lake.under(
        args.root,
        **{
            option: value for option in LAKE_OPTIONS if (value := getattr(args, option))
        },
    )
    return (
        args.run(get_spark(master=args.master, settings=dict(args.conf)), lake, args)
        or 0
    )
