"""Tests comparing reports with hand-computed values on small inputs with gaps, duplicates and ties."""

import datetime
import tempfile

import pytest

from slotflow.queries.catalog import QUERIES
from slotflow.sources.datasets import (
    COUNTS,
    DELIVERY_LINES,
    DELIVERY_LOG,
    FEED,
    MAINTENANCE_LOG,
    REGISTER,
    RELOADS,
)
from tests.builders import (
    MONDAY,
    make_csv_lines,
    day,
    add_days,
    make_message,
    tuples,
    write_datasets,
)

WEEK = [add_days(MONDAY, offset) for offset in range(8)]
TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY = WEEK[1:6]
DECEMBER = [datetime.date(2024, 12, day_of_month) for day_of_month in (2, 3, 4)]
NOON = datetime.datetime(2025, 1, 7, 12, tzinfo=datetime.UTC)
AFTER_NOON = NOON + datetime.timedelta(seconds=1)


def make_lane(detector, **extra_fields):
    return {"nb_scats_site": 100, "nb_detector": detector, **extra_fields}


def to_local_time(timestamp):
    return timestamp.astimezone().replace(tzinfo=None)


def make_delivery_lines(file_id, *rows):
    lines = enumerate(make_csv_lines(rows), 1)
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in lines
    ]


# Query name -> (input, expected rows, optional filter when only some output rows are checked).
CASES = {
    # Two lanes at 5 per slot total 40 per hour. On Wednesday, one has gaps in every hour but the last.
    "site_design_hour": (
        [day(5, date, detector=n) for date in (MONDAY, MONDAY, TUESDAY) for n in (1, 2)]
        + [
            day(5, WEDNESDAY),
            day([None, 5, -1, 5] * 23 + [5] * 4, WEDNESDAY, detector=2),
        ]
        + [day(-1, TUESDAY, detector=3), day(9, site=2)],
        [(100, 2025, 49, 49 / 72, 40, 40, 960, 1 / 24)],
    ),
    "site_tidal_flow": (
        {
            COUNTS: [day([3] * 48 + [1] * 48)] * 2
            + [day(1, detector=2), day(50, SATURDAY), day({28: 50}, TUESDAY)],
            REGISTER: [
                make_lane(
                    n, record_id=n, valid_from=MONDAY, movement_direction=direction
                )
                for n, direction in ((1, "northbound"), (2, " Southbound"))
            ],
        },
        [(100, "north-south", 32, 16, 0.75, 0.5, 0.25)],
    ),
    "like_for_like_growth": (
        [day(2, date) for date in DECEMBER]
        + [day(3, date, detector=n) for date in (*WEEK[:3], MONDAY) for n in (1, 2)]
        + [day({0: 900}, THURSDAY), day(9, SATURDAY)],
        [(2025, 1, 1, 288, 192, 0.5)],
    ),
    "congestion_threshold_sweep": (
        [day({0: 25, 1: 40, 2: -1, 3: 200}), day({1: 35})],
        [
            ("NORTH", threshold, flagged, 4, flagged / 4)
            for threshold, flagged in {
                25: 2,
                50: 2,
                75: 1,
                100: 1,
                150: 1,
                200: 0,
            }.items()
        ],
    ),
    "region_delivery_gaps": (
        [
            day(1, date, detector=n, region=region)
            for date, lane_count in {
                MONDAY: 4,
                TUESDAY: 1,
                THURSDAY: 2,
                FRIDAY: 4,
            }.items()
            for n in range(lane_count)
            for region in ("NORTH", " north")
        ],
        [("NORTH", TUESDAY, 1, 4), ("NORTH", WEDNESDAY, 0, 4)],
    ),
    "delivery_punctuality": (
        {
            DELIVERY_LINES: make_delivery_lines(1, day(), day(date="never"))
            + make_delivery_lines(2, day(), day()),
            DELIVERY_LOG: [
                {"file_id": file_id, "received_at": received_at}
                for file_id, received_at in enumerate((NOON, AFTER_NOON, AFTER_NOON), 1)
            ],
        },
        [(MONDAY, 2, 3, 2, to_local_time(NOON), to_local_time(AFTER_NOON))],
    ),
    "feed_delay_profile": (
        {
            FEED: [
                make_message(n, "2025-01-31 08:00", 1, n)
                for n in (20, 21, 61, 61, 2_000)
            ]
            + [make_message(0, None, 1)]
        },
        [
            ("NORTH", minutes, late_count, 4, late_count / 4)
            for minutes, late_count in {
                20: 3,
                30: 2,
                60: 2,
                120: 1,
                360: 1,
                1440: 1,
            }.items()
        ],
    ),
    "peak_slot_by_region": (
        [day({4: 2, 9: 4, 10: -9}), day({4: 2}, TUESDAY), day(None, region="SOUTH")],
        [("NORTH", "01:00", 4, 0.5)],
    ),
    "region_monthly_trend": (
        [day({0: 5}, "1/10/2024"), day({0: 10}, DECEMBER[0])]
        + [day({0: 5}, date) for date in (MONDAY, MONDAY, TUESDAY)],
        [
            ("NORTH", 2024, 10, 5, 1, 5, None, None),
            ("NORTH", 2024, 12, 10, 1, 10, None, None),
            ("NORTH", 2025, 1, 15, 2, 7.5, 10, 0.5),
        ],
    ),
    "detector_number_rank": (
        [day({0: 4, 1: 2}), day({0: 4, 2: 2}, detector=2), day({0: 1}, detector=3)],
        [(1, 6, 1, 2), (2, 6, 1, 2), (3, 1, 3, 0)],
    ),
    "weekday_weekend_profile": (
        [day(2), day(2), day(8, TUESDAY), day(None, FRIDAY), day(None, SATURDAY)],
        [("NORTH", False, "00:00", 0, None, None), ("NORTH", True, "00:00", 2, 6, 8)],
        "time_label = '00:00'",
    ),
    "top_sites_by_region": (
        [day({0: 1}, site=site) for site in (1, 2, 3, 4, 5, 6, 7, 7, None)],
        [("NORTH", 2025, 1, 1, 7, 2, 0.25)]
        + [("NORTH", 2025, 1, site + 1, site, 1, 0.125) for site in (1, 2, 3, 4)],
    ),
    "site_peak_hour": (
        [day({8: 2, 11: 4, 50: 8}), day({8: 2}, detector=2), day(0, TUESDAY)],
        [(100, MONDAY, 16, "02:00", 8, 0.5)],
    ),
    "site_lane_imbalance": (
        [
            day({0: count}, detector=n)
            for n, count in ((1, 2), (2, 4), (3, 2), (3, 2), (4, 0))
        ],
        [(100, 2025, 1, 3, 10, 2, 0.4, 1.2)],
    ),
    "site_daily_trend": (
        [day({0: 10}), day({0: 1}, TUESDAY), day(None, FRIDAY), day({0: 15}, WEEK[7])],
        [
            (100, MONDAY, 10, 1, 10, None, None),
            (100, TUESDAY, 1, 2, 5.5, None, None),
            (100, WEEK[7], 15, 2, 8, 10, 0.5),
        ],
    ),
    "detector_volume_percentiles": (
        [day({slot: 5 * slot for slot in range(1, 21)})] * 2 + [day(-1, TUESDAY)],
        [(100, 1, True, 20, 50, 85, 95, 100, 0.5)],
    ),
    "region_congestion_rank": (
        [day({0: 30, 1: 25})] * 2
        + [day({0: 101}, region="SOUTH"), day(None, region=None)],
        [
            (None, 0, 0, 0, None, 3),
            ("NORTH", 2, 1, 0, 0.5, 1),
            ("SOUTH", 1, 1, 1, 1, 1),
        ],
    ),
    "congestion_by_slot": (
        [day({0: 75, 1: 50, 2: 101}), day({0: 76, 2: 100}, site=2)],
        [
            ("00:00", 0, 1, 1, 0, 2, 1),
            ("00:15", 2, 0, 0, 0, 0, 3),
            ("00:30", 0, 0, 1, 1, 2, 1),
        ],
        "time_label <= '00:30'",
    ),
    "congestion_heatmap": (
        [day({0: 40, 1: 40, 3: 51}), day({0: -1}, WEEK[7])],
        [("NORTH", "Monday", 0, 4, 1, 0.25), ("NORTH", "Monday", 1, 0, 0, None)],
        "clock_hour < 2",
    ),
    "congestion_episodes": (
        [day({95: 60}), day({0: 40, 1: 25}, TUESDAY), day({0: 40, 1: 25}, TUESDAY)],
        [("NORTH", 100, 1, MONDAY, "23:45", TUESDAY, "00:00", 2, 140, 80, "Medium")],
    ),
    "recurring_bottlenecks": (
        [day({0: 60, 1: 60}, date) for date in (*WEEK[:4], SATURDAY)]
        + [day({0: 10}, FRIDAY)],
        [("NORTH", 100, 1, "00:00", 5, 4, 50)],
    ),
    "repeated_detector_days": (
        [day({0: 3})] * 2 + [day({0: 5, 1: -2}, "06/01/2025"), day(1, TUESDAY)],
        [(100, 1, MONDAY, 3, 2, 11, 6)],
    ),
    "detector_completeness": (
        [day(0), day({0: -1, 1: -1}, TUESDAY), day({0: 7}, TUESDAY)],
        [(100, 1, 2025, 1, 2, 97, 1, 94, 1, 1, 97 / 96 / 31)],
    ),
    "detector_outages": (
        [day(0), day(-1, TUESDAY), day(1, FRIDAY), day(1, WEDNESDAY, detector=2)],
        [(100, 1, TUESDAY, THURSDAY, 3, 1)],
    ),
    "stuck_detector_runs": (
        [day([4] * 7 + [0] * 86 + [9] * 3)] * 2
        + [day(dict.fromkeys(range(5), 9), TUESDAY)],
        [(100, 1, MONDAY, "23:15", 8, 9)],
    ),
    "short_gap_fill": (
        [day({88: 1, 94: 10, 95: -1}), day({1: 16}, TUESDAY), day({1: 2}, TUESDAY)],
        [(100, 1, MONDAY, 95, 2, 12), (100, 1, TUESDAY, 0, 2, 14)],
    ),
    "reload_change_audit": (
        {
            COUNTS: [day({0: 2}, detector=n) for n in (1, 2, 3)] + [day(1, TUESDAY)],
            RELOADS: [day({0: 1}, detector=n, load_no=2) for n in (1, 1, 2, 4)]
            + [day(load_no=1)],
        },
        [
            (MONDAY, 100, 2, "changed", 1, 2, 1),
            (MONDAY, 100, 3, "removed", None, 2, None),
            (MONDAY, 100, 4, "added", None, None, 1),
        ],
    ),
    # Lanes 1 and 2 report only fault codes. A later maintenance entry marks lane 2 as not faulty.
    "fault_visit_yield": (
        {
            COUNTS: [day(-1, detector=n) for n in (1, 2, 4)]
            + [day([3, 4] * 48, detector=3)],
            MAINTENANCE_LOG: [
                make_lane(n, entry_id=entry_id, count_date=MONDAY, faulty=is_faulty)
                for entry_id, (n, is_faulty) in enumerate(
                    [(1, True), (1, None), (2, True), (2, False), (3, True), (9, True)]
                )
            ],
        },
        [(0.5, 3, 2, 1, 0.5, 0.5)],
        "cutoff = 0.5",
    ),
}


def run_case(spark, folders, query_name):
    inputs, _, *filters = CASES[query_name]
    with tempfile.TemporaryDirectory() as folder:
        write_datasets(folder, inputs if isinstance(inputs, dict) else {COUNTS: inputs})
        return tuples(QUERIES[query_name](spark, folder).filter(*filters or ["true"]))


@pytest.mark.parametrize("case", CASES)
def test_report_matches_hand_computed_values(started, case):
    def with_float_tolerance(row):
        return tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )

    assert list(map(with_float_tolerance, started[case].result())) == CASES[case][1]
