"""SQL fragments shared by the queries, mostly common table expressions (CTEs)."""

from slotflow.schema import REQUIRED_TYPES, SLOT_COLUMNS

SLOT_LIST = f"[{', '.join(SLOT_COLUMNS)}]"
REQUIRED_NAMES = str(list(REQUIRED_TYPES))
YEAR_MONTH = "year(date)::INT AS year, month(date)::INT AS month"
FACT_ID = "sha256(concat_ws('-', nb_scats_site, date, nb_detector, hour))"


def parse_date(expr: str) -> str:
    """Return SQL that parses a ``d/M/yyyy`` string to a date, or null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
        AND {expr} NOT LIKE '%/0000' THEN try_strptime({expr}, '%d/%m/%Y')::DATE END"""


def slot_label(slot: str) -> str:
    """Return SQL that formats a slot's start time as ``HH:MM``."""
    return f"printf('%02d:%02d', ({slot}) // 4, ({slot}) % 4 * 15)"


def clamp_volume(volume: str) -> str:
    """Return SQL that replaces a negative volume (a fault code) with 0."""
    return f"CASE WHEN {volume} < 0 THEN 0 ELSE {volume} END"


def level(volume: str) -> str:
    """Return SQL that maps a volume to its congestion level."""
    return f"""CASE WHEN {volume} > 100 THEN 'High' WHEN {volume} > 75 THEN 'Medium'
        WHEN {volume} > 50 THEN 'Low' ELSE 'Normal' END"""


def pack_counts(counts: str = SLOT_LIST) -> str:
    """Return SQL that joins a list of counts into a comma-separated string."""
    return f"array_to_string([coalesce(v::VARCHAR, '') FOR v IN {counts}], ',')"


def normalize_label(expr: str) -> str:
    """Return SQL that trims and lowercases a manually entered label, mapping blanks to null."""
    return f"nullif(lower(trim({expr}, ' ')), '')"


def parse_integer(expr: str, data_type: str = "INT") -> str:
    """Return SQL that parses a CSV field to an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def select_dated_rows(table: str) -> str:
    """Return SQL that selects raw rows with a valid date, adding ``date`` and a ``counts`` list."""
    return f"""SELECT * FROM (
        SELECT *, {parse_date("qt_interval_count")} AS date, {SLOT_LIST} AS counts FROM {table}
    ) WHERE date IS NOT NULL"""


def build_facts_cte(dated_table: str) -> str:
    """Return the ``facts`` CTE: 96 slots per input row, with raw (``sent``) and cleaned volumes."""
    return f"""facts AS (
        SELECT *, {clamp_volume("sent")} AS volume, {slot_label("hour")} AS time_label
        FROM (
            SELECT nb_scats_site, date, nb_detector, nm_region,
                   unnest(range(96))::INT AS hour, unnest(counts) AS sent
            FROM {dated_table}
        )
    )"""


DATED = f"dated AS ({select_dated_rows('detector_counts')})"

FACTS = f"{DATED}, {build_facts_cte('dated')}"

CELLS = f"""{FACTS}, cells AS (
    SELECT nm_region, nb_scats_site, nb_detector, date, hour, time_label,
           sum(volume)::BIGINT AS volume
    FROM facts GROUP BY ALL
)"""

READINGS = f"""{FACTS}, readings AS (
    SELECT nb_scats_site, nb_detector, date, hour, max(sent) AS volume
    FROM facts WHERE sent >= 0 AND nb_scats_site IS NOT NULL AND nb_detector IS NOT NULL
    GROUP BY ALL
)"""

# Use 0001-01-01 as the epoch so that the index is never negative.
QUARTER_HOUR_INDEX = "((date - DATE '0001-01-01') * 96 + hour)"

LATEST_RELOADS = f"""winning AS (
    SELECT * FROM ({select_dated_rows("count_reloads")})
    QUALIFY load_no = max(load_no) OVER (PARTITION BY date)
)"""

ROWS_AFTER_RELOADS = f"""{DATED}, {LATEST_RELOADS}, surviving AS (
    SELECT * FROM winning
    UNION ALL BY NAME
    SELECT * FROM dated WHERE date NOT IN (SELECT date FROM winning)
)"""

CSV_LINES = f"""split AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
           [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines
), headers AS (
    SELECT file_id, line_text AS header, [lower(f) FOR f IN fields] AS names
    FROM split WHERE is_header
), data_lines AS (
    SELECT file_id, line_no, fields, list_has_all(names, {REQUIRED_NAMES}) AS loadable,
           [nullif(fields[list_position(names, n)], '') FOR n IN {REQUIRED_NAMES}] AS required
    FROM split JOIN headers USING (file_id)
    WHERE NOT is_header AND line_text <> ''
)"""

CSV_ROWS = f"""{CSV_LINES}, accepted AS (
    SELECT file_id, {parse_integer("required[1]", "BIGINT")} AS nb_scats_site,
           required[2] AS qt_interval_count, {parse_integer("required[3]")} AS nb_detector,
           [{parse_integer("f")} FOR f IN required[4:99]] AS counts, required[100] AS nm_region,
           {parse_date("required[2]")} AS date
    FROM data_lines WHERE loadable AND date IS NOT NULL
)"""

MESSAGES = """messages AS (
    SELECT *, window_start::DATE AS date,
           (hour(window_start) * 4 + minute(window_start) // 15)::INT AS hour
    FROM (
        SELECT DISTINCT *, epoch_us(received_at) - epoch_us(interval_start) AS delay_us,
               time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(interval_start)))
                   AS window_start
        FROM live_readings
        WHERE nb_scats_site IS NOT NULL AND nb_detector IS NOT NULL AND interval_start IS NOT NULL
    )
)"""

IS_LATEST_MESSAGE = """row_number() OVER (
    PARTITION BY nb_scats_site, nb_detector, window_start
    ORDER BY received_at DESC, message_id DESC
) = 1"""

LATEST_MESSAGES = (
    f"{MESSAGES}, newest AS (SELECT * FROM messages QUALIFY {IS_LATEST_MESSAGE})"
)

DAILY_RECORDS = f"""records AS (
    SELECT nb_scats_site, nb_detector, valid_from, record_id, {normalize_label("lane_type")} AS lane_type,
           {normalize_label("movement_direction")} AS movement_direction, description
    FROM lane_records
    QUALIFY record_id = max(record_id) OVER (PARTITION BY nb_scats_site, nb_detector, valid_from)
)"""
