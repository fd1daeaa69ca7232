"""Data quality checks on tables. Each returns a report whose ``passed`` column can be enforced."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from slotflow.errors import CheckFailedError
from slotflow.functions.congestion import Thresholds
from slotflow.operators.gold import build_monthly_from_hourly
from slotflow.operators.quality import build_quality_report, reconcile_layers
from slotflow.operators.relational import union_all
from slotflow.plans.bronze import DEFAULT_REGION_COUNT
from slotflow.plans.gold import build_gold, stored_thresholds
from slotflow.plans.retention import read_expired_rows
from slotflow.plans.silver import build_silver
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import (
    DETECTOR_HOURLY,
    FACT,
    GOLD,
    QUALITY_REPORT,
    RAW,
    REGION_HOURLY,
    REGION_MONTHLY,
    SILVER,
    Table,
)

_MAX_REPORTED_FAILURES = 20

_COUNT_CHECKS_SQL = """
    SELECT :name AS table_name, check_name, expected, actual, actual = expected AS passed
    FROM (
        SELECT count(*) AS row_count, count(DISTINCT nm_region) AS region_count
        FROM IDENTIFIER(:qualified)
    )
    LATERAL VIEW stack(
        2, 'row_count', bigint(:rows), row_count, 'region_count', bigint(:regions), region_count
    ) AS check_name, expected, actual
"""


def enforce_checks(report: DataFrame, strict: bool = True) -> DataFrame:
    """Return the report, or raise `CheckFailedError` if `strict` is set and any check failed."""
    failures = report.filter("NOT passed").drop("passed")
    if strict and (total := failures.count()):
        details = "; ".join(
            str(failure.asDict()) for failure in failures.take(_MAX_REPORTED_FAILURES)
        )
        suffix = (
            f"; and {total - _MAX_REPORTED_FAILURES} more"
            if total > _MAX_REPORTED_FAILURES
            else ""
        )
        raise CheckFailedError(f"{total} failed: {details}{suffix}")
    return report


def check_tables(warehouse: Warehouse, *tables: Table) -> DataFrame:
    """Report whether each table exists, its row count and any ``missing`` required columns."""

    def check_table(table: Table) -> DataFrame:
        exists = warehouse.exists(table)
        df = warehouse.read(table) if exists else warehouse.spark.range(0).select()
        actual_columns = {name.lower() for name in df.columns}
        missing_columns = [name for name in table.columns if name not in actual_columns]
        return df.agg(
            lit(table.name).alias("table_name"),
            lit(exists).alias("table_exists"),
            count("*").alias("row_count"),
            lit(missing_columns).cast("array<string>").alias("missing"),
            ((count("*") > 0) & lit(not missing_columns)).alias("passed"),
        )

    return union_all(*map(check_table, tables))


def check_counts(
    warehouse: Warehouse,
    table_name: str,
    expected_rows: int,
    regions: int = DEFAULT_REGION_COUNT,
) -> DataFrame:
    """Check that a raw table or day view has the expected row and distinct region counts."""
    warehouse.require(RAW.named(table_name))
    table_params = {"name": table_name, "qualified": warehouse.qualified(table_name)}
    return warehouse.spark.sql(
        _COUNT_CHECKS_SQL, {**table_params, "rows": expected_rows, "regions": regions}
    )


def rebuild_silver(
    warehouse: Warehouse, raw_table: str = RAW.name, strict: bool = True
) -> DataFrame:
    """Drop, fully rebuild and validate the Silver tables.

    Nothing is dropped if the raw table is missing.
    """
    warehouse.require(RAW.named(raw_table))
    warehouse.drop(*SILVER)
    build_silver(warehouse, raw_table)
    return enforce_checks(check_tables(warehouse, *SILVER), strict)


def rebuild_gold(
    warehouse: Warehouse,
    fact_table: str = FACT.name,
    strict: bool = True,
    thresholds: Thresholds | None = None,
) -> DataFrame:
    """Drop, fully rebuild and validate the Gold tables.

    Nothing is dropped if the fact table is missing, or if the Gold tables hold the only remaining
    data for expired dates.
    """
    warehouse.require(FACT.named(fact_table))
    if read_expired_rows(warehouse, REGION_HOURLY) is not None:
        raise CheckFailedError(
            "dropping the reporting tables would lose the expired days"
        )
    thresholds = thresholds or stored_thresholds(warehouse)
    warehouse.drop(*GOLD)
    build_gold(warehouse, fact_table, thresholds)
    return enforce_checks(check_tables(warehouse, *GOLD), strict)


def report_quality(
    warehouse: Warehouse, raw_df: DataFrame, strict: bool = False
) -> DataFrame:
    """Write the number of raw rows violating each rule. The report is saved even if `strict` raises."""
    warehouse.overwrite(QUALITY_REPORT, build_quality_report(raw_df))
    return enforce_checks(warehouse.read(QUALITY_REPORT), strict)


def reconcile(warehouse: Warehouse, raw_df: DataFrame) -> DataFrame:
    """Reconcile the totals of dated raw rows against the stored fact and reporting tables.

    Expired dates are excluded from the region-level totals.
    """
    facts, region_hourly, detector_hourly, region_monthly = map(
        warehouse.read, (FACT, REGION_HOURLY, DETECTOR_HOURLY, REGION_MONTHLY)
    )
    if (expired := read_expired_rows(warehouse, REGION_HOURLY)) is not None:
        reversals = expired.withColumn("hourly_volume", -col("hourly_volume"))
        region_hourly = region_hourly.unionByName(reversals)
        region_monthly = region_monthly.unionByName(
            build_monthly_from_hourly(reversals)
        )
    return reconcile_layers(
        raw_df, facts, region_hourly, detector_hourly, region_monthly
    )
