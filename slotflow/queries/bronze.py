"""Queries that ingest delivered files or inspect them before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from slotflow.operators import deliveries, quality
from slotflow.operators.cleaning import pack_slots
from slotflow.plans import bronze, checks
from slotflow.queries import sql_terms as sql
from slotflow.queries.inputs import (
    PACKED_ROW_COLUMNS,
    read_dated_counts,
    read_packed_raw_rows,
    restore_deliveries,
    read_table_or_empty,
)
from slotflow.schema import DATE, OPTIONAL_TYPES, REGION
from slotflow.sources.datasets import COUNTS, DELIVERY_LINES, DELIVERY_LOG, RELOADS
from slotflow.sources.warehouse import Warehouse
from slotflow.tables import BAD_DATES, CHECKED_DELIVERIES, RAW


def bronze_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered CSV files in a single load and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    bronze.ingest_csv(warehouse, restore_deliveries(warehouse, data_dir))
    return read_packed_raw_rows(warehouse)


BRONZE_INGEST_CSV_SQL = f"""
WITH {sql.CSV_ROWS}
SELECT file_id, nb_scats_site, qt_interval_count, nb_detector, {sql.pack_counts("counts")} AS volumes,
       nm_region, date
FROM accepted
"""


def bronze_ingest_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each file under its first date and validate its declared row and region counts."""
    warehouse = Warehouse.scratch(spark)
    log_df = DELIVERY_LOG.read(spark, data_dir)
    lines_df = DELIVERY_LINES.read(spark, data_dir)
    report_df = bronze.ingest_checked(warehouse, log_df, lines_df)
    bronze.create_day_views(warehouse, CHECKED_DELIVERIES, temporary=True)
    return report_df


BRONZE_INGEST_CHECKED_SQL = f"""
WITH {sql.CSV_LINES}, files AS (
    SELECT file_id, first({sql.parse_date("required[2]")} ORDER BY line_no) AS date,
           count(*) AS row_count, count(DISTINCT required[100]) AS region_count
    FROM data_lines GROUP BY file_id HAVING date IS NOT NULL
)
SELECT file_id,
       CASE WHEN date IS NULL THEN 'skipped'
            WHEN row_count = declared_rows AND region_count = coalesce(declared_regions, 2)
            THEN 'passed' ELSE 'failed' END AS status,
       'raw_traffic_' || replace(date::VARCHAR, '-', '_') AS table_name, row_count, region_count
FROM csv_files LEFT JOIN files USING (file_id)
"""


def bronze_replace_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the counts, apply each reload as a separate write, and return the raw table."""
    warehouse = Warehouse.scratch(spark)
    bronze.load_rows(warehouse, COUNTS.read(spark, data_dir), "initial")
    for df, load_id in bronze.iter_loads(RELOADS.read(spark, data_dir)):
        bronze.load_rows(warehouse, df, load_id)
    df = pack_slots(read_table_or_empty(warehouse, RAW))
    return df.select(DATE, "load_no", *PACKED_ROW_COLUMNS, *OPTIONAL_TYPES)


BRONZE_REPLACE_DAYS_SQL = f"""
WITH {sql.ROWS_AFTER_RELOADS}
SELECT date, load_no, nb_scats_site, qt_interval_count, nb_detector, {sql.pack_counts()} AS volumes,
       nm_region, ct_alarms, ds_remark
FROM surviving
"""


def csv_latest_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the latest delivery per file name and summarize the stored rows."""
    log_df = DELIVERY_LOG.read(spark, data_dir)
    lines_df = DELIVERY_LINES.read(spark, data_dir)
    return bronze.ingest_latest(Warehouse.scratch(spark), log_df, lines_df)


CSV_LATEST_DELIVERY_SQL = f"""
WITH {sql.CSV_ROWS}, latest AS (
    SELECT file_name, last(file_id ORDER BY received_at, file_id) AS file_id, count(*) AS deliveries
    FROM csv_files GROUP BY file_name
)
SELECT file_name, file_id, deliveries, count(date) AS row_count,
       sum(list_sum([{sql.clamp_volume("v")} FOR v IN counts]))::BIGINT AS total_volume
FROM latest LEFT JOIN accepted USING (file_id) GROUP BY ALL
"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and reordered columns in each delivered file."""
    log_df = DELIVERY_LOG.read(spark, data_dir)
    lines_df = DELIVERY_LINES.read(spark, data_dir)
    return deliveries.header_drift(log_df, lines_df)


CSV_HEADER_DRIFT_SQL = f"""
WITH {sql.CSV_LINES}, files AS (
    SELECT file_id, {sql.REQUIRED_NAMES} AS wanted,
           coalesce([n FOR n, i IN names IF n <> '' AND list_position(names, n) = i], []) AS found
    FROM csv_files LEFT JOIN headers USING (file_id)
)
SELECT file_id,
       array_to_string([n FOR n IN wanted IF n NOT IN found], ',') AS missing_names,
       array_to_string([n FOR n IN found IF n NOT IN wanted], ',') AS extra_names,
       [n FOR n IN found IF n IN wanted] <> [n FOR n IN wanted IF n IN found] AS reordered,
       list_has_all(found, wanted) AS loadable
FROM files
"""


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from its values."""
    return deliveries.inferred_types(DELIVERY_LINES.read(spark, data_dir))


CSV_INFERRED_TYPES_SQL = rf"""
WITH {sql.CSV_LINES}, named AS (
    SELECT file_id, generate_subscripts(names, 1)::INT AS column_position,
           unnest(names) AS column_name
    FROM headers WHERE header <> ''
), found AS (
    SELECT file_id, column_position, count(*) AS value_count,
           CASE WHEN count({sql.parse_integer("v")}) = count(*) THEN 'int'
                WHEN count({sql.parse_integer("v", "BIGINT")}) = count(*) THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, '[+-]?(\d+\.?\d*|\.\d+)')) THEN 'double'
                WHEN bool_and(regexp_full_match(v, '\d\d\d\d-\d\d-\d\d') AND v NOT LIKE '0000%'
                              AND try_cast(v AS DATE) IS NOT NULL) THEN 'date' END AS kind
    FROM (
        SELECT file_id, generate_subscripts(fields, 1) AS column_position, unnest(fields) AS v
        FROM data_lines
    )
    WHERE v <> '' GROUP BY ALL
)
SELECT named.*, coalesce(value_count, 0) AS value_count, coalesce(kind, 'string') AS inferred_type
FROM named LEFT JOIN found USING (file_id, column_position)
"""


def raw_day_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days in the raw data and register each as a temp view under its ``table_name``."""
    warehouse = Warehouse.scratch(spark)
    raw_df = COUNTS.read(spark, data_dir)
    bronze.load_rows(warehouse, raw_df, "initial")
    bronze.create_day_views(warehouse, temporary=True)
    return quality.build_day_catalog(raw_df)


RAW_DAY_CATALOG_SQL = f"""
SELECT date, 'raw_traffic_' || replace(date::VARCHAR, '-', '_') AS table_name,
       count(*) AS row_count, count(DISTINCT nm_region) AS region_count,
       count(DISTINCT nb_scats_site) AS site_count
FROM (SELECT *, {sql.parse_date("qt_interval_count")} AS date FROM detector_counts)
GROUP BY date
"""


def raw_count_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the counts and check in SQL that the raw row and region counts match the source."""
    warehouse = Warehouse.scratch(spark)
    load_result = bronze.load_rows(warehouse, COUNTS.read(spark, data_dir), "initial")
    warehouse.prepare(RAW, read_table_or_empty(warehouse, RAW))
    region_count = (
        read_dated_counts(spark, data_dir).agg(count_distinct(REGION)).first()[0]
    )
    return checks.check_counts(warehouse, RAW.name, load_result.accepted, region_count)


RAW_COUNT_CHECKS_SQL = f"""
WITH {sql.DATED}, sent(check_name, expected) AS (
    SELECT 'row_count', count(*) FROM dated
    UNION ALL SELECT 'region_count', count(DISTINCT nm_region) FROM dated
)
SELECT 'raw_traffic' AS table_name, *, expected AS actual, true AS passed FROM sent
"""


def bad_date_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the counts and return the rows quarantined for an invalid date, with the reason."""
    warehouse = Warehouse.scratch(spark)
    bronze.load_rows(warehouse, COUNTS.read(spark, data_dir), "initial")
    quarantined_df = pack_slots(read_table_or_empty(warehouse, BAD_DATES))
    return quarantined_df.select(*PACKED_ROW_COLUMNS, *OPTIONAL_TYPES, "reason")


BAD_DATE_QUARANTINE_SQL = rf"""
SELECT nb_scats_site, qt_interval_count, nb_detector, {sql.pack_counts()} AS volumes, nm_region,
       ct_alarms, ds_remark,
       CASE WHEN coalesce(qt_interval_count, '') = '' THEN 'missing'
            WHEN regexp_full_match(qt_interval_count, '\d\d?/\d\d?/\d\d\d\d') THEN 'impossible'
            ELSE 'format' END AS reason
FROM detector_counts WHERE {sql.parse_date("qt_interval_count")} IS NULL
"""
