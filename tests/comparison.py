"""Helpers for comparing a DataFrame with a DuckDB query over the same files."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each dataset in `data_dir`."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def _sort_table(table: pa.Table) -> pa.Table:
    def normalize_field(field: pa.Field) -> pa.Field:
        data_type = (
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        return pa.field(field.name, data_type)

    table = table.cast(pa.schema(map(normalize_field, table.schema)))
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_matches_sql(result_df: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = _sort_table(result_df.toArrow())
    expected = _sort_table(connect(data_dir).sql(query).to_arrow_table())
    assert actual.schema == expected.schema, f"{actual.schema}\n--\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls of {name}"
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        elif not actual[name].equals(expected[name]):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                pair for pair in pairs if pair[0][name] != pair[1][name]
            )
            raise AssertionError(
                f"{name} differs: got {actual_row}, expected {expected_row}"
            )
