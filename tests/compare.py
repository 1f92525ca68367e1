"""Helpers for comparing tables regardless of row order."""

import math

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from logtally.sources.datasets import SCHEMAS, table_path

# A mean or ratio of sums can land on a rounding tie, where summation order decides the last digit.
ROUNDING_TOLERANCES = {"avg_latency_ms": 0.01, "unit_cost_per_1k_req_usd": 0.0001}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return pa.table(connection.sql(statement))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns and rows, including duplicate counts."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    actual, expected = _sort_for_comparison(actual, float_cols), _sort_for_comparison(
        expected, float_cols
    )
    for name in actual.column_names:
        if name not in float_cols:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
            continue
        assert actual[name].is_null().equals(expected[name].is_null()), name
        actual_values = actual[name].to_numpy()
        expected_values = expected[name].to_numpy()
        is_close = np.isclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-13, equal_nan=True
        )
        if name in ROUNDING_TOLERANCES:
            is_close |= np.isclose(
                np.abs(actual_values - expected_values),
                ROUNDING_TOLERANCES[name],
                rtol=1e-6,
                atol=0,
            )
        assert is_close.all(), (
            name,
            actual_values[~is_close][:5],
            expected_values[~is_close][:5],
        )


def _sort_for_comparison(table: pa.Table, float_cols: list[str]) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to ignore rounding noise."""
    keys = {name: table[name] for name in table.column_names if name not in float_cols}
    keys |= {name: table[name].cast(pa.float32()) for name in float_cols}
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def assert_within_rank_error(
    estimate: float, values, quantile: float, error: float
) -> None:
    """Assert that the estimate lies between the exact values at ranks ``quantile +/- error``."""
    sorted_values = np.sort(values)
    max_rank = len(sorted_values) - 1
    low = math.floor((quantile - error) * max_rank)
    high = math.ceil((quantile + error) * max_rank)
    assert sorted_values[low] <= estimate <= sorted_values[high]


def group_by_service(pdf: pd.DataFrame) -> dict[str | None, pd.DataFrame]:
    """Group a pandas DataFrame by service, using ``None`` as the key for null service names."""
    groups = pdf.groupby("service_name", dropna=False)
    return {None if pd.isna(name) else name: group for name, group in groups}


def connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components
