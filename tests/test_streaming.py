"""Tests for streaming jobs: multiple micro-batches, out-of-order data and crash recovery."""

import datetime
import random
from typing import NamedTuple

import pytest

from slotflow.operators import days
from slotflow.operators.cleaning import filter_valid_dates
from slotflow.sources.datasets import Dataset
from slotflow.streaming import closing
from slotflow.tables import (
    CONGESTION_FLAGS,
    FACT,
    Table,
)
from tests.builders import (
    day,
)
from tests.comparison import connect

pytestmark = pytest.mark.usefixtures("side_by_side")


class ReplayCase(NamedTuple):
    """A job's input dataset and its output tables, keyed by the query that defines each table."""

    dataset: Dataset
    tables: dict[str, Table]


@pytest.mark.parametrize(
    ("reached", "lanes", "expected"),
    [
        (None, {}, None),
        (None, {-9_000: 2, 1: 100, 2: 90, 366: 1}, 2),
        (2, {2: 100, 3: 24, 5: 3}, 2),
        (2, {2: 100, 4: 25}, 4),
        (2, {2: 100, 40: 100, 41: 100}, 2),
        (2, {2: 100, 40: 100, 41: 100, 43: 100}, 43),
    ],
)
def test_watermark_advances_only_when_enough_lanes_report(reached, lanes, expected):
    assert closing.compute_watermark_day(reached, lanes) == expected
