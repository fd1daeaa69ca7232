"""Command-line interface with one subcommand per job. Exits with status 1 on `SlotflowError`."""

import argparse
import datetime
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from slotflow.errors import SlotflowError
from slotflow.functions.congestion import Thresholds
from slotflow.operators import days, traffic
from slotflow.operators.cleaning import filter_valid_dates
from slotflow.plans import (
    bronze,
    checks,
    compaction,
    gold,
    layers,
    replay,
    retention,
    serving,
    silver,
)
from slotflow.plans.backfill import Backfill
from slotflow.queries import catalog
from slotflow.schema import FEED_SCHEMA, RAW_SCHEMA, REGISTER_SCHEMA, RELOAD_SCHEMA
from slotflow.session import build_session
from slotflow.sources.csv_files import read_inferred
from slotflow.sources.datasets import stream_parquet
from slotflow.sources.exports import export_by_month
from slotflow.sources.warehouse import FORMAT_OPTIONS, Warehouse, scratch_scope
from slotflow.streaming import closing, daily, live
from slotflow.streaming.batches import drain
from slotflow.tables import FACT, RAW

Options = argparse.Namespace

_CSV_STREAMS = {"bronze": daily.ingest_files, "files": daily.load_files}

# Streaming jobs whose only input is a Parquet directory, each paired with its input schema.
_PARQUET_STREAMS = {
    "all-facts": (daily.append_facts, RAW_SCHEMA),
    "silver": (daily.append_distinct_facts, RAW_SCHEMA),
    "layers": (daily.maintain_layers, RAW_SCHEMA),
    "reloads": (daily.apply_reloads, RELOAD_SCHEMA),
    "closed-days": (closing.publish_closed_days, RAW_SCHEMA),
    "facts": (live.upsert_facts, FEED_SCHEMA),
    "monitor": (live.monitor_regions, FEED_SCHEMA),
    "episodes": (live.track_episodes, FEED_SCHEMA),
    "status": (live.track_status, FEED_SCHEMA),
    "silence": (live.report_silence, FEED_SCHEMA),
    "deviations": (live.watch_deviations, FEED_SCHEMA),
}


def _get_warehouse(options: Options) -> Warehouse:
    spark = build_session(options.master)
    return Warehouse(spark, options.database, options.location, options.table_format)


def _register(warehouse: Warehouse, path: str) -> DataFrame:
    return warehouse.spark.read.schema(REGISTER_SCHEMA).parquet(path)


def _show_report(report: DataFrame) -> None:
    report.show(50, truncate=False)


def _print_load_summary(warehouse: Warehouse, result: bronze.LoadResult) -> None:
    bronze.create_day_views(warehouse, only=result.dates)
    print(
        f"{result.accepted} rows on {len(result.dates)} dates, {result.quarantined} quarantined"
    )


def _run_bronze(options: Options) -> None:
    """land a CSV file or folder in the raw table, replacing the dates that it holds"""
    warehouse = _get_warehouse(options)
    if options.infer:
        raw_df = read_inferred(warehouse.spark, options.path)
        result = bronze.load_rows(
            warehouse, raw_df, bronze.derive_load_id(options.path), options.strict
        )
    else:
        result = bronze.ingest_csv(warehouse, options.path, options.strict)
    _print_load_summary(warehouse, result)


def _run_silver(options: Options) -> None:
    """build the fact table and the four dimensions from a raw table"""
    if options.rebuild:
        _show_report(checks.rebuild_silver(_get_warehouse(options), options.raw_table))
    elif options.changed:
        layers.update_silver(_get_warehouse(options))
    else:
        silver.build_silver(_get_warehouse(options), options.raw_table)


def _run_gold(options: Options) -> None:
    """build the four reporting tables from a fact table"""
    warehouse = _get_warehouse(options)
    if options.rebuild:
        _show_report(
            checks.rebuild_gold(
                warehouse, options.fact_table, thresholds=options.thresholds
            )
        )
    elif options.changed:
        layers.update_gold(warehouse)
    else:
        gold.build_gold(warehouse, options.fact_table, options.thresholds)


def _run_build(options: Options) -> None:
    """land a CSV file or folder, then rebuild Silver and Gold entirely"""
    warehouse = _get_warehouse(options)
    result = layers.build_from_csv(
        warehouse, options.path, options.strict, options.thresholds
    )
    _print_load_summary(warehouse, result)


def _run_load(options: Options) -> None:
    """land a CSV file or folder, and bring only its dates up to date in all layers"""
    warehouse = _get_warehouse(options)
    result = layers.load_csv_days(
        warehouse, options.path, options.strict, options.thresholds
    )
    _print_load_summary(warehouse, result)


def _run_backfill(options: Options) -> None:
    """load a history of raw rows in Parquet month by month, resuming where it last stopped"""
    warehouse = _get_warehouse(options)
    history_df = warehouse.spark.read.parquet(options.path)
    backfill = Backfill(
        warehouse, history_df, bronze.derive_load_id(options.path), options.thresholds
    )
    for step in backfill.run(options.max_steps):
        print(f"finished {step.layer} of {step.year}-{step.month:02d}")
    bronze.create_day_views(warehouse)


def _run_expect(options: Options) -> None:
    """fail unless a raw table or day has the given numbers of rows and regions"""
    warehouse = _get_warehouse(options)
    report = checks.check_counts(
        warehouse, options.raw_table, options.rows, options.regions
    )
    _show_report(checks.enforce_checks(report))


def _run_quality(options: Options) -> None:
    """store and show how many rows of a raw table break each data-quality rule"""
    warehouse = _get_warehouse(options)
    raw_df = warehouse.read(RAW.named(options.raw_table))
    _show_report(checks.report_quality(warehouse, raw_df, options.strict))


def _run_reconcile(options: Options) -> None:
    """fail if any volume was lost or invented between the layers"""
    warehouse = _get_warehouse(options)
    report = checks.reconcile(warehouse, filter_valid_dates(warehouse.read(RAW)))
    checks.enforce_checks(report.withColumnRenamed("balanced", "passed"))


def _run_enrich(options: Options) -> None:
    """fill the detector dimension from a lane register in Parquet"""
    warehouse = _get_warehouse(options)
    silver.enrich_detector_dimension(warehouse, _register(warehouse, options.path))


def _run_zorder(options: Options) -> None:
    """rewrite some or all dates of the fact table in Z-order of site, detector and slot"""
    serving.zorder_facts(
        _get_warehouse(options), options.dates and {(day,) for day in options.dates}
    )


def _run_compact(options: Options) -> None:
    """merge the small files that a stream's batches have left in a table"""
    compacted_count = compaction.compact(
        _get_warehouse(options), options.table, options.rows_per_file
    )
    print(f"{compacted_count} dates merged")


def _run_replay(options: Options) -> None:
    """carry quarantined rows whose day is merely written in another form into all layers"""
    print(f"{replay.replay_quarantine(_get_warehouse(options))} rows recovered")


def _run_expire(options: Options) -> None:
    """drop the lane-level data before a date for good, keeping the reports by region"""
    retention.expire_before(_get_warehouse(options), options.cutoff)


def _run_export(options: Options) -> None:
    """write the volumes by region, date and clock hour into a folder, for dashboard tools"""
    matrix = traffic.build_region_hour_matrix(
        filter_valid_dates(_get_warehouse(options).read(RAW))
    )
    export_by_month(matrix, options.path, "region_hour_matrix", options.file_format)


def _run_baselines(options: Options) -> None:
    """store each lane's usual volumes, against which the 'deviations' stream compares"""
    warehouse = _get_warehouse(options)
    live.store_baselines(
        warehouse, days.get_valid_readings(filter_valid_dates(warehouse.read(RAW)))
    )


def _build_stream_writer(warehouse: Warehouse, options: Options) -> DataStreamWriter:
    if options.job in _CSV_STREAMS:
        return _CSV_STREAMS[options.job](warehouse, options.path)
    if options.job == "alerts":
        if not options.register:
            raise SlotflowError(
                "alerts are labelled from the lane register; give --register"
            )
        messages = stream_parquet(warehouse.spark, options.path, FEED_SCHEMA)
        return live.write_congestion_alerts(
            warehouse, messages, _register(warehouse, options.register)
        )
    job, schema = _PARQUET_STREAMS[options.job]
    return job(warehouse, stream_parquet(warehouse.spark, options.path, schema))


def _stream(options: Options) -> None:
    """run a streaming job on the files in a folder, from where it last stopped"""
    writer = _build_stream_writer(_get_warehouse(options), options)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        drain(writer)


def _run_query(options: Options) -> None:
    """run a named query on a data folder, and show or save its result"""
    spark = build_session(options.master)
    with scratch_scope(spark):
        result = catalog.QUERIES[options.name](spark, options.path)
        if options.output:
            result.write.parquet(options.output)
        else:
            _show_report(result)


def _list_queries(_: Options) -> None:
    """list the named queries"""
    for name in catalog.QUERIES:
        print(f"{name:28} {catalog.get_description(name)}")


def _parse_thresholds(text: str) -> Thresholds:
    low, medium, high = map(int, text.split(","))
    return Thresholds(low, medium, high)


_ARGUMENTS = {
    "path": {"help": "the file or folder"},
    "rows": {"type": int, "help": "the expected number of rows"},
    "name": {
        "choices": catalog.QUERIES,
        "metavar": "name",
        "help": "one of those in 'list'",
    },
    "job": {"choices": [*_CSV_STREAMS, *_PARQUET_STREAMS, "alerts"]},
    "cutoff": {"type": datetime.date.fromisoformat, "help": "the first date to keep"},
    "--dates": {
        "type": datetime.date.fromisoformat,
        "nargs": "+",
        "help": "by default all",
    },
    "--table": {"default": FACT.name},
    "--rows-per-file": {"type": int, "default": compaction.ROWS_PER_FILE},
    "--strict": {
        "action": "store_true",
        "help": "fail on bad rows instead of reporting them",
    },
    "--infer": {
        "action": "store_true",
        "help": "infer types; all files must share one header",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "drop the tables first and check them after",
    },
    "--changed": {
        "action": "store_true",
        "help": "only the dates that the layer before changed",
    },
    "--raw-table": {"default": RAW.name, "help": "the raw table, or one day of it"},
    "--fact-table": {"default": FACT.name},
    "--thresholds": {"type": _parse_thresholds, "metavar": "LOW,MEDIUM,HIGH"},
    "--regions": {"type": int, "default": bronze.DEFAULT_REGION_COUNT},
    "--max-steps": {"type": int, "help": "stop after so many steps"},
    "--file-format": {"default": "csv"},
    "--register": {"help": "the lane register in Parquet"},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '30 seconds'",
    },
    "--output": {"help": "a new folder for the whole result, in Parquet"},
}

_COMMANDS: dict[str, tuple[Callable[[Options], None], str]] = {
    "bronze": (_run_bronze, "path --strict --infer"),
    "silver": (_run_silver, "--raw-table --rebuild --changed"),
    "gold": (_run_gold, "--fact-table --rebuild --changed --thresholds"),
    "build": (_run_build, "path --strict --thresholds"),
    "load": (_run_load, "path --strict --thresholds"),
    "backfill": (_run_backfill, "path --max-steps --thresholds"),
    "expect": (_run_expect, "rows --regions --raw-table"),
    "quality": (_run_quality, "--raw-table --strict"),
    "reconcile": (_run_reconcile, ""),
    "enrich": (_run_enrich, "path"),
    "zorder": (_run_zorder, "--dates"),
    "compact": (_run_compact, "--table --rows-per-file"),
    "replay": (_run_replay, ""),
    "expire": (_run_expire, "cutoff"),
    "export": (_run_export, "path --file-format"),
    "baselines": (_run_baselines, ""),
    "stream": (_stream, "job path --register --every"),
    "query": (_run_query, "name path --output"),
    "list": (_list_queries, ""),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "slotflow", description="Spark jobs for road detector counts"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--database", default="traffic", help="the database that holds the tables"
    )
    parser.add_argument("--location", help="the folder that holds the tables")
    parser.add_argument("--table-format", default="parquet", choices=FORMAT_OPTIONS)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the requested command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("slotflow").setLevel(logging.INFO)
    try:
        options.run(options)
    except SlotflowError as error:
        print(f"slotflow: {error}", file=sys.stderr)
        return 1
    return 0
