"""Tests comparing each catalog query with its reference SQL on sample, edge-case and empty data."""

import pytest

from slotflow.queries.catalog import QUERIES, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def run_case(spark, folders, case):
    query_name, dataset = case.split("-")
    result_df = QUERIES[query_name](spark, folders[dataset])
    if query_name in QUERIES_WITH_SQL:
        return assert_matches_sql(
            result_df, get_reference_sql(query_name), folders[dataset]
        )
    return result_df.collect()


@pytest.mark.parametrize(
    "case",
    [
        f"{name}-{dataset}"
        for dataset in ("odd", "small", "empty")
        for name in QUERIES_WITH_SQL
    ],
)
def test_query_matches_reference_sql(started, case):
    started[case].result()


@pytest.mark.parametrize(
    "case", [f"{name}-empty" for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_no_rows_for_empty_input(started, case):
    assert started[case].result() == []
