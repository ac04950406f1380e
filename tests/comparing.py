"""Helpers for order-insensitive table comparison and for running SQL on the input tables."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from fleetlife.sources.tables import SCHEMAS


def run_sql(query: str, input_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{input_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_same_rows(
    actual: DataFrame,
    expected: pa.Table | pd.DataFrame | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, nulls and values match, comparing floats within `tolerance`."""
    actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, pd.DataFrame):
        assert actual.column_names == list(expected.columns)
        expected = pa.Table.from_pandas(expected, actual.schema, preserve_index=False)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows

    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        _assert_same_values(name, actual[name], expected[name], tolerance)


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns in order."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    fields_floats_last = sorted(
        sortable_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields_floats_last])


def _assert_same_values(name: str, actual, expected, tolerance: float) -> None:
    assert actual.is_null().equals(expected.is_null()), f"The nulls of {name} differ"
    if pa.types.is_list(actual.type):
        lengths = pc.list_value_length(actual), pc.list_value_length(expected)
        _assert_same_values(f"the lengths of {name}", *lengths, tolerance)
        _assert_same_values(
            name, pc.list_flatten(actual), pc.list_flatten(expected), tolerance
        )
        return
    assert (
        actual.type.id == expected.type.id
    ), f"{name} is {actual.type}, not {expected.type}"
    values = actual.drop_null().to_numpy(), expected.drop_null().to_numpy()
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(*values, rtol=1e-9, atol=tolerance, err_msg=name)
    else:
        np.testing.assert_array_equal(*values, err_msg=name)
