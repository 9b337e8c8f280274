"""Helpers for comparing job output with expected results, ignoring row order."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstream.schemas import INPUT_TABLES


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_normalized_arrow(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    types = (
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types)))


def records(result: DataFrame | pa.Table) -> list[dict]:
    return to_normalized_arrow(result).to_pylist()


def to_row_counts(result: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each distinct row."""
    return Counter(tuple(row.values()) for row in records(result))


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, comparing floating-point columns with a relative tolerance."""
    actual, expected = to_normalized_arrow(actual), to_normalized_arrow(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\n-- expected --\n{expected.schema}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual_counts = to_row_counts(actual.drop_columns(float_cols))
    expected_counts = to_row_counts(expected.drop_columns(float_cols))
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra, as {extra[:3]}; {len(missing)} missing, as {missing[:3]}"
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_cols
    ]
    for name in float_cols:
        for left, right in zip(
            actual.sort_by(sort_keys)[name].to_pylist(),
            expected.sort_by(sort_keys)[name].to_pylist(),
        ):
            assert left == right or math.isclose(
                left, right, rel_tol=1e-9
            ), f"{name}: {left} is not {right}"
