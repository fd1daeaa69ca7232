"""Column names, keys and schemas for all external inputs.

A region contains sites (junctions) and a site contains detectors, one per lane. A raw row is one
detector-day: 96 quarter-hour *slots* in the columns ``v00`` to ``v95``, in which a negative
count is a fault code and null is a missing count.

Three column names are misleading, but are kept because dashboards depend on them:

* ``qt_interval_count`` is the date, as a ``d/M/yyyy`` string.
* ``hour`` is the slot index from 0 to 95. The hour of day is ``clock_hour``.
* ``hourly_volume`` is the volume of one 15-minute slot.
"""

SLOTS_PER_HOUR = 4
HOURS_PER_DAY = 24
SLOTS_PER_DAY = SLOTS_PER_HOUR * HOURS_PER_DAY
SLOT_MINUTES = 60 // SLOTS_PER_HOUR
SLOT_COLUMNS = tuple(f"v{slot:02d}" for slot in range(SLOTS_PER_DAY))

SITE = "nb_scats_site"
DETECTOR = "nb_detector"
REGION = "nm_region"
DAY_TEXT = "qt_interval_count"
DATE = "date"
SLOT = "hour"

LANE = (SITE, DETECTOR)
LANE_DAY = (*LANE, DATE)
REGION_LANE = (REGION, *LANE)
REGION_LANE_DAY = (*REGION_LANE, DATE)
MONTH = ("year", "month")

# Required delivery columns in their usual order, followed by the optional columns.
REQUIRED_TYPES = {
    SITE: "bigint",
    DAY_TEXT: "string",
    DETECTOR: "int",
    **dict.fromkeys(SLOT_COLUMNS, "int"),
    REGION: "string",
}
OPTIONAL_TYPES = {"ct_alarms": "int", "ds_remark": "string"}
RAW_TYPES = REQUIRED_TYPES | OPTIONAL_TYPES

# Lineage columns for stored raw rows. Each is null unless the row's source type provides it.
ORIGIN_TYPES = {"load_no": "int", "file_id": "bigint", "source_file": "string"}

RAW_SCHEMA = ", ".join(f"{name} {data_type}" for name, data_type in RAW_TYPES.items())
RELOAD_SCHEMA = f"load_no int, {RAW_SCHEMA}"
ARRIVAL_SCHEMA = f"batch_no int, received_at timestamp, {RAW_SCHEMA}"
DELIVERY_LOG_SCHEMA = (
    "file_id bigint, file_name string, received_at timestamp, "
    "declared_rows int, declared_regions int"
)
DELIVERY_LINE_SCHEMA = "file_id bigint, line_no bigint, line_text string"
FEED_SCHEMA = (
    "message_id bigint, nb_scats_site bigint, nb_detector int, nm_region string, "
    "interval_start timestamp, volume int, received_at timestamp"
)
REGISTER_SCHEMA = (
    "record_id bigint, nb_scats_site bigint, nb_detector int, valid_from date, "
    "lane_type string, movement_direction string, description string"
)
MAINTENANCE_SCHEMA = (
    "entry_id bigint, nb_scats_site bigint, nb_detector int, count_date date, faulty boolean, "
    "note string"
)
