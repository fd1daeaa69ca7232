"""Tests for the physical plan properties that queries need to perform at scale."""

import re

import pytest

from slotflow.operators import cleaning, days, dimensions, gold
from slotflow.queries.catalog import QUERIES
from slotflow.queries.inputs import read_dated_counts
from slotflow.sources.datasets import COUNTS
from tests.plans import get_physical_plan, session_settings

# Expected shuffle count for each query that runs as a single plan from file scan to result.
EXPECTED_SHUFFLE_COUNTS = {
    "clean_wide_negatives": 0,
    "unpivot_slots": 0,
    "silver_fact": 0,
    "peak_slot_by_region": 1,
    "site_peak_hour": 1,
    "weekday_weekend_profile": 2,
    "volume_drilldown_totals": 2,
    "site_lane_imbalance": 2,
    "site_daily_trend": 2,
    "detector_volume_percentiles": 2,
    "approx_volume_quantiles": 2,
    "congestion_heatmap": 2,
    "congestion_episodes": 2,
    "congestion_threshold_sweep": 2,
    "recurring_bottlenecks": 2,
    "detector_completeness": 2,
    "stuck_detector_runs": 2,
    "short_gap_fill": 2,
    "volume_anomalies": 2,
    "clipped_hour_baseline": 2,
    "detector_level_shifts": 2,
    "missing_volume_imputation": 2,
    "feed_delay_profile": 2,
    "region_monthly_trend": 3,
    "site_region_history": 3,
    "site_design_hour": 3,
    "region_delivery_gaps": 3,
    "lane_type_volume_asof": 4,
    "like_for_like_growth": 4,
    "site_tidal_flow": 4,
}

# The JVM never JIT-compiles larger methods, and interpreting them is about 30x slower.
MAX_COMPILED_METHOD_BYTES = 8000


def get_plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names, ordered from scan to result."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_query_stays_distributed_and_jit_compilable(spark, folders, name):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = QUERIES[name](spark, folders["small"])
        plan = get_physical_plan(result_df)
        generated_code = get_physical_plan(result_df, "codegen")
    assert get_plan_operators(plan).count("Exchange") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not re.search("SinglePartition|Cartesian|NestedLoop|BatchEvalPython", plan)
    method_sizes = map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))
    assert max(method_sizes, default=0) <= MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "name", [name for name, shuffles in EXPECTED_SHUFFLE_COUNTS.items() if shuffles]
)
def test_partial_aggregation_precedes_first_shuffle(spark, folders, name):
    operators = get_plan_operators(
        get_physical_plan(QUERIES[name](spark, folders["small"]))
    )
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_unpivot_runs_after_last_shuffle(spark, folders):
    counts_df = read_dated_counts(spark, folders["small"])
    for result_df in (
        cleaning.unpivot_to_facts(days.partition_by_date(counts_df)),
        gold.build_congestion_flags(
            days.partition_by_date(days.aggregate_cells(counts_df))
        ),
    ):
        operators = get_plan_operators(get_physical_plan(result_df))
        assert "Exchange" not in operators[operators.index("Generate") :]


def test_dimension_scans_prune_unused_columns(spark, folders):
    region_dim_df = dimensions.regions(COUNTS.read(spark, folders["small"]))
    time_dim_df = dimensions.build_time_dimension(
        read_dated_counts(spark, folders["small"])
    )
    assert "ReadSchema: struct<nm_region:string>" in get_physical_plan(region_dim_df)
    assert "ReadSchema: struct<qt_interval_count:string>" in get_physical_plan(
        time_dim_df
    )


@pytest.mark.parametrize("buckets", [1, 4])
def test_fact_aggregation_and_write_share_a_shuffle(spark, folders, buckets):
    facts_df = cleaning.unpivot_to_facts(read_dated_counts(spark, folders["small"]))
    assert (
        get_plan_operators(
            get_physical_plan(days.aggregate_cells_from_facts(facts_df, buckets))
        ).count("Exchange")
        == 2
    )
