"""Seismic event ETL and analytics on Apache Spark."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tremorline.analytics.summary import DASHBOARD_ROWS, compute_statistics
from tremorline.functions.snapshot_names import snapshot_name_for
from tremorline.functions.times import RELOAD_DAYS, ReloadWindow
from tremorline.plans import daily, extract, load, raw_upkeep, transform, upkeep
from tremorline.queries import QUERIES, STREAMS
from tremorline.session import build_session
from tremorline.sources.files import Location
from tremorline.sources.geojson import read_documents
from tremorline.sources.inputs import read_table, stream_table
from tremorline.sources.warehouse import IMPORTABLE_TABLES, Warehouse, import_tables

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> None:
    options = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tremorline").setLevel(logging.INFO)
    if options.command is _list_queries:
        _list_queries()
    else:
        options.command(build_session(options.master), options)


def parse_arguments(argv: Sequence[str] | None) -> Options:
    """Parse the command-line arguments, setting `command` to the subcommand's handler."""
    parser = argparse.ArgumentParser(prog="tremorline", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("prepare", _prepare, _add_warehouse_option)
    import_parser = add_command(
        "import", _import, _add_warehouse_option, _add_data_dir_option
    )
    import_parser.add_argument("tables", nargs="+", choices=IMPORTABLE_TABLES)
    add_command(
        "take-over", _migrate_raw_table, _add_warehouse_option, _add_data_dir_option
    )

    add_command(
        "extract", _extract, _add_warehouse_option, _add_date_option, _add_feed_options
    )
    validate_parser = add_command(
        "validate",
        _validate,
        _add_warehouse_option,
        _add_days_option,
        _add_feed_options,
    )
    validate_parser.add_argument(
        "--date", type=date.fromisoformat, help="default: all landed days"
    )
    folder_group = add_command(
        "load", _load, _add_warehouse_option, _add_date_option
    ).add_mutually_exclusive_group()
    folder_group.add_argument(
        "--latest-in", metavar="FOLDER", help="its last modified CSV snapshot"
    )
    folder_group.add_argument(
        "--all-in", metavar="FOLDER", help="all of its CSV snapshots"
    )
    add_command(
        "transform",
        _transform,
        _add_warehouse_option,
        _add_date_option,
        _add_days_option,
        _add_dedup_option,
    )
    limit_group = add_command(
        "dashboard", _publish_dashboard, _add_warehouse_option
    ).add_mutually_exclusive_group()
    limit_group.add_argument(
        "--rows", type=int, default=DASHBOARD_ROWS, help="default: %(default)s"
    )
    limit_group.add_argument(
        "--all-rows", action="store_true", help="the whole stage table"
    )

    pipeline_options = (_add_warehouse_option, _add_days_option, _add_retry_option)
    add_command(
        "daily",
        _run_daily,
        *pipeline_options,
        _add_date_option,
        _add_feed_options,
        _add_dedup_option,
    )
    add_command("catch-up", _catch_up, *pipeline_options, _add_data_dir_option)
    add_command("backfill", _backfill, _add_warehouse_option)
    add_command("compact", _compact, _add_warehouse_option)
    add_command("retire", _archive_withdrawn, _add_warehouse_option, _add_days_option)
    add_command("repair", _repair, _add_warehouse_option, _add_days_option)

    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("job", choices=STREAMS)
    _add_data_dir_option(stream_parser)
    stream_parser.add_argument(
        "folder", help="where the job keeps its tables and checkpoints"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep running, as in '1 minute'"
    )

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the command 'list'"
    )
    _add_data_dir_option(query_parser)
    query_parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the whole result"
    )
    add_command("list", _list_queries)
    return parser.parse_args(argv)


def _add_warehouse_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("warehouse", help="the folder of the stored tables")


def _add_data_dir_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("data_dir", help="a folder that holds tables as <name>.parquet")


def _add_date_option(parser: argparse.ArgumentParser) -> None:
    today = datetime.now(UTC).date()
    parser.add_argument(
        "--date", type=date.fromisoformat, default=today, help="default: today"
    )


def _add_days_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--days", type=int, default=RELOAD_DAYS, help="how far a run looks back"
    )


def _add_dedup_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--dedup", action="store_true", help="stage each event only once"
    )


def _add_retry_option(parser: argparse.ArgumentParser) -> None:
    default_pause = daily.SCHEDULED_RETRY.pause_seconds
    parser.add_argument(
        "--retry-pause", type=float, default=default_pause, metavar="SECONDS"
    )


def _add_feed_options(parser: argparse.ArgumentParser) -> None:
    feed_group = parser.add_mutually_exclusive_group(required=True)
    feed_group.add_argument(
        "--responses", metavar="DATA_DIR", help="holds feed_responses.parquet"
    )
    feed_group.add_argument(
        "--geojson", metavar="PATH", help="the run's downloaded GeoJSON files"
    )


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(Location(spark, options.warehouse))


def _get_reload_window(options: Options) -> ReloadWindow:
    return ReloadWindow(options.date, options.days)


def _read_responses(spark: SparkSession, options: Options) -> DataFrame:
    if options.geojson:
        return read_documents(
            spark, options.geojson, options.date or datetime.now(UTC).date()
        )
    return read_table(spark, options.responses, "feed_responses")


def _prepare(spark: SparkSession, options: Options) -> None:
    """Create the raw and stage tables, or migrate them to the current schema."""
    _get_warehouse(spark, options).prepare()


def _import(spark: SparkSession, options: Options) -> None:
    """Import existing raw or stage rows into a warehouse."""
    import_tables(_get_warehouse(spark, options), options.data_dir, *options.tables)


def _migrate_raw_table(spark: SparkSession, options: Options) -> None:
    """Import a raw table, normalizing file paths to base names so that reloads replace their rows."""
    legacy_df = read_table(spark, options.data_dir, "raw_quakes")
    raw_upkeep.import_by_base_name(_get_warehouse(spark, options), legacy_df)


def _extract(spark: SparkSession, options: Options) -> None:
    """Extract one day's feed responses into a CSV snapshot."""
    extract.extract(
        _get_warehouse(spark, options), _read_responses(spark, options), [options.date]
    )


def _validate(spark: SparkSession, options: Options) -> None:
    """Run strict validation on feed responses and store the result for each."""
    warehouse = _get_warehouse(spark, options)
    responses = _read_responses(spark, options)
    if options.date:
        responses = responses.filter(responses.run_date == options.date)
    extract.write_validation_results(warehouse, responses, options.days)
    warehouse.verdicts.read(options.date and [str(options.date)]).groupBy(
        "verdict"
    ).count().show()


def _load(spark: SparkSession, options: Options) -> None:
    """Load one day's extracted snapshot, or the snapshots in a folder, into the raw table."""
    warehouse = _get_warehouse(spark, options)
    folder = options.latest_in or options.all_in
    if not folder:
        load.load_extracted(warehouse, snapshot_name_for(options.date))
        return
    load_reports = load.load_folder(
        warehouse, Location(spark, folder), bool(options.latest_in)
    )
    if not load_reports:
        raise SystemExit(f"there is no snapshot in {folder}")
    if rejected_files := [
        report.file_name for report in load_reports if report.status == "rejected"
    ]:
        raise SystemExit(
            f"rejected {', '.join(rejected_files)}; see {warehouse.quarantine.path}"
        )


def _transform(spark: SparkSession, options: Options) -> None:
    """Recompute the trailing window of the stage table from the raw table."""
    warehouse = _get_warehouse(spark, options)
    if transform.restate_window(
        warehouse, _get_reload_window(options), dedup=options.dedup
    ).inserted:
        compute_statistics(warehouse.stage.read()).show(truncate=False)


def _publish_dashboard(spark: SparkSession, options: Options) -> None:
    """Publish the dashboard datasets for the latest stage rows."""
    row_limit = None if options.all_rows else options.rows
    daily.refresh_dashboard(_get_warehouse(spark, options), row_limit)["summary"].show(
        truncate=False
    )


def _run_daily(spark: SparkSession, options: Options) -> None:
    """Run extract, load, transform, report and publish for one day, retrying a failed step once."""
    retry_policy = daily.RetryPolicy(pause_seconds=options.retry_pause)
    warehouse = _get_warehouse(spark, options)
    responses = _read_responses(spark, options)
    datasets = daily.run_scheduled(
        warehouse, responses, _get_reload_window(options), retry_policy, options.dedup
    )
    datasets["report"].show(vertical=True, truncate=False)
    datasets["summary"].show(truncate=False)


def _catch_up(spark: SparkSession, options: Options) -> None:
    """Process every day that has landed responses but no completed run, oldest first."""
    retry_policy = daily.RetryPolicy(pause_seconds=options.retry_pause)
    responses = read_table(spark, options.data_dir, "feed_responses")
    daily.catch_up(
        _get_warehouse(spark, options), responses, options.days, retry_policy
    )


def _backfill(spark: SparkSession, options: Options) -> None:
    """Rebuild the stage table from the full raw table, deduplicating by event."""
    transform.backfill(_get_warehouse(spark, options))


def _compact(spark: SparkSession, options: Options) -> None:
    """Deduplicate the stage table, keeping the latest report of each event."""
    upkeep.compact(_get_warehouse(spark, options))


def _archive_withdrawn(spark: SparkSession, options: Options) -> None:
    """Move the reports of events that the feed has withdrawn from the raw table to an archive."""
    raw_upkeep.archive_withdrawn_reports(_get_warehouse(spark, options), options.days)


def _repair(spark: SparkSession, options: Options) -> None:
    """Repair raw reports with a wrong time unit or misplaced coordinates, keeping the originals."""
    raw_upkeep.repair_reports(_get_warehouse(spark, options), options.days)


def _run_stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the data that has landed since its last run."""
    job = STREAMS[options.job](Location(spark, options.folder))
    job.run(stream_table(spark, options.data_dir, job.source), options.every).show(
        truncate=False
    )


def _run_query(spark: SparkSession, options: Options) -> None:
    """Run a read-only query against a warehouse or data folder."""
    result = QUERIES[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _list_queries() -> None:
    """List the available queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name}: {query.__doc__.splitlines()[0]}")
