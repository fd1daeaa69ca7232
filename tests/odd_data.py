"""Test data for a small road network, covering every known data quality issue in deliveries.

All data is synthetic, including the corrupted lines and the remarks.
"""

import datetime
import itertools
import random

import numpy as np

from slotflow.schema import RAW_TYPES, REQUIRED_TYPES, SLOTS_PER_DAY
from slotflow.sources.datasets import (
    COUNTS,
    DELIVERY_LINES,
    DELIVERY_LOG,
    FEED,
    REGISTER,
    RELOADS,
)
from tests.builders import make_csv_lines, day, add_days, make_message

MAX_COUNT = 2**31 - 1
SITE_REGIONS = {
    100: "NORTH",
    101: "NORTH",
    102: "SOUTH",
    -7: "Süd/Ost=1",
    2**40 + 1: "SOUTH",
}
DATES = [
    *(add_days(datetime.date(2024, 12, 27), offset) for offset in (0, 1, 3, 4, 5)),
    *(
        add_days(datetime.date(2025, 1, 20), offset)
        for offset in (0, 1, 2, 3, 4, 5, 7, 11)
    ),
]
INVALID_DATES = [
    None,
    "",
    "2025-01-20",
    "31/02/2025",
    "0/1/2025",
    "1/1/0000",
    "2/1/2025 ",
    "٢/1/2025",
]


def generate_daily_counts(
    rng: np.random.Generator, scale: float, peak_slot: int
) -> list[int]:
    """Generate one day of Poisson-distributed counts with a single peak."""
    profile = 0.15 + np.exp(-(((np.arange(SLOTS_PER_DAY) - peak_slot) / 12) ** 2))
    return rng.poisson(scale * profile).tolist()


def _make_counts() -> list[dict]:
    rng = np.random.default_rng(1)
    rows = []
    for (site, region), detector, date in itertools.product(
        SITE_REGIONS.items(), (1, 2, 3), DATES
    ):
        counts = generate_daily_counts(
            rng, 130 / detector, 20 + 16 * detector + site % 5
        )
        if rng.random() < 0.2:
            start = rng.integers(90)
            length = rng.integers(1, 7)
            counts[start : start + length] = [
                [None, -1, 0, 3000][rng.integers(4)]
            ] * length
        if rng.random() < 0.95:
            rows.append(day(counts, date, site, detector, region, ct_alarms=-detector))
    rows += [
        *(day(60, date_str, site=900, region="UNDATED") for date_str in INVALID_DATES),
        *(day(55, "20/01/2025", region=name) for name in (None, "", " NORTH", "north")),
        *(
            day(70, DATES[6], *detector_key)
            for detector_key in [(None, 1), (101, None), (None, None)] * 2
        ),
        *(
            day(80, date_str, site=5)
            for date_str in ("1/1/0001", "10/10/1582", "31/12/9999")
        ),
        *(day(MAX_COUNT, DATES[7], 6, detector) for detector in (1, 1, 2)),
        day([MAX_COUNT - slot for slot in range(SLOTS_PER_DAY)], DATES[8], 6, 1),
        day([slot * 20_000_000 for slot in range(SLOTS_PER_DAY)], DATES[8], 6, 2),
        *(
            day(count, date, 7, region="IDLE")
            for count, date in zip((0, None, -9, 0), DATES[5:])
        ),
        day(
            None, DATES[0], 8, region="BLANK", ds_remark='cut, "twice"\n' + "ü" * 20_000
        ),
        day(dict.fromkeys(range(91, 96), 52), DATES[3], 9, -40),
        day({0: 52, 1: 52, 2: 52, 3: 101, 94: 10}, DATES[4], 9, -40),
        day({94: 10}, DATES[5], 9, 70),
        day({1: 40, 6: 0, 12: 5}, DATES[6], 9, 70),
        *rows[:5],
    ]
    rows += [day(3, DATES[9], site=10)] * (len(rows) // 2)
    random.Random(1).shuffle(rows)
    return rows


def _make_reloads() -> list[dict]:
    return [
        day(11, "20/1/2025", load_no=1),
        day(12, "21/1/2025", region="GONE", load_no=1),
        day(13, "1/2/2025", site=300, region="NEW", load_no=1),
        *[day({0: -4, 5: 60}, "21/01/2025", load_no=4)] * 2,
        *[day(70, "21/1/2025", site=None, detector=None, region=None, load_no=4)] * 2,
        day(None, "01/02/2025", site=301, load_no=4),
        day(14, "30/2/2025", load_no=9),
    ]


def _files() -> list[list[str]]:
    clean_rows = [
        day(n * 20, "20/01/2025", detector=n, region=f"R{n % 2}") for n in range(1, 5)
    ]
    edge_case_rows = [
        day(-3, "1/2/2025", ds_remark='a, "b"'),
        day({3: 7}, "20/1/2025", region=" R1 "),
    ]
    malformed_ints = ["x", "1.5", "99999999999", " 4", "+6", "007", "1-2", "1,2"]
    header, line = make_csv_lines([day(9, "21/1/2025")])
    return [
        make_csv_lines(clean_rows),
        make_csv_lines(clean_rows[:3]),
        make_csv_lines(edge_case_rows, [*reversed(RAW_TYPES), "weather", "v00"]),
        make_csv_lines(clean_rows, [name for name in REQUIRED_TYPES if name != "v50"]),
        make_csv_lines([day(1, "2025-01-20"), *edge_case_rows]),
        make_csv_lines([day(1, "2025-01-20", site=2**40)]),
        make_csv_lines(day(2, v00=value, detector=value) for value in malformed_ints),
        [
            header,
            line[:40],
            "",
            line + ",1,2,3",
            header,
            line,
            line,
            "garbage",
            "garbage",
        ],
        [",".join(f'"{name}"' for name in RAW_TYPES), line.replace("NORTH", '""')],
        [header],
        ["", line],
        [line, line],
        [],
    ]


def _make_delivery_log() -> list[dict]:
    base_time = datetime.datetime(2025, 1, 21, 6, tzinfo=datetime.UTC)
    return [
        {
            "file_id": file_id,
            "file_name": f"counts_{file_id % 7}.csv",
            "received_at": base_time + datetime.timedelta(hours=6 * (file_id % 3)),
            "declared_rows": None if file_id == 2 else len(lines) - 1,
            "declared_regions": None if file_id % 2 else 2,
        }
        for file_id, lines in enumerate(FILES)
    ]


def _make_feed() -> list[dict]:
    choose = random.Random(2).choice
    message_ids = itertools.count()
    base_time = datetime.datetime(2025, 1, 31, 22)
    slot_starts = [
        base_time + datetime.timedelta(minutes=15 * n)
        for n in (*range(-56, -48), *range(16))
    ]
    rows = [
        make_message(
            next(message_ids),
            (slot_start + datetime.timedelta(seconds=choose([0, 0, 40]))).isoformat(),
            choose([60, 60, 80, 80, 120, 120, 400, 51, 50, 5, -2, None]),
            choose([16, 16, 16, 16, 17, 0, -5, 120, 120.01, 900]),
            nb_scats_site=site,
            nb_detector=detector,
            nm_region=choose(["NORTH", "NORTH", "north", None]),
        )
        for site, detector in [(100, 1), (100, 2), (101, 1), (404, 1)]
        for slot_start in slot_starts[: 24 - detector * (site % 7)]
        for _ in range(choose([1, 1, 1, 2]))
    ]
    rows += [
        make_message(next(message_ids), None, 99),
        make_message(next(message_ids), "2025-01-31 08:00", 99, nb_scats_site=None),
        make_message(next(message_ids), "2025-01-31 08:00", 99, nb_detector=None),
        make_message(
            next(message_ids), "1969-12-31 23:59:59", 99, delay_minutes=28_971_000
        ),
    ]
    return rows + rows[::5]


def _register() -> list[dict]:
    entries = [
        (100, 1, "2020-01-01", "turn", "eastbound"),
        (100, 1, "2025-01-01", "bus", None),
        (100, 1, "2025-01-01", " Through ", "NORTHBOUND"),
        (100, 1, "2025-01-22", "through", "northbound"),
        (100, 1, "2025-02-01", "", "southbound"),
        (100, 2, "2020-01-01", "turn", "southbound"),
        (101, 1, "2025-01-23", "through", "westbound"),
        (101, 1, "2021-06-01", None, None),
        (101, 3, "2020-01-01", "cycle", "eastbound"),
        (102, 2, "2020-01-01", "turn", "sideways"),
        (555, 1, "2020-01-01", "ramp", "westbound"),
    ]
    return [
        {
            "record_id": record_id,
            "nb_scats_site": site,
            "nb_detector": detector,
            "valid_from": datetime.date.fromisoformat(valid_from),
            "lane_type": lane_type,
            "movement_direction": direction,
            "description": f"entry\n№ {record_id}" if record_id % 2 else None,
        }
        for record_id, (site, detector, valid_from, lane_type, direction) in enumerate(
            entries
        )
    ]


FILES = _files()

DATASETS = {
    COUNTS: _make_counts(),
    RELOADS: _make_reloads(),
    DELIVERY_LOG: _make_delivery_log(),
    DELIVERY_LINES: [
        {
            "file_id": file_id,
            "line_no": file_id % 3 + 1 + line_index * 3_000,
            "line_text": line,
        }
        for file_id, lines in enumerate(FILES)
        for line_index, line in enumerate(lines)
    ],
    FEED: _make_feed(),
    REGISTER: _register(),
}
