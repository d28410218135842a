"""Test helpers for building input tables and comparing results."""

import io
import math
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from keepline.schemas import TABLE_SCHEMAS


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[name]))


def add_file(data_dir, name, rows):
    """Append a Parquet part file to the input table ``name``."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet",
    )


def write_tables(data_dir, n_files=1, **tables):
    for name, rows in tables.items():
        for file_index in range(n_files):
            add_file(data_dir, name, rows[file_index::n_files])
    return str(data_dir)


def timestamp_for_day(day):
    """Return the timestamp ``day`` days after 2024-01-01."""
    return datetime(2024, 1, 1) + timedelta(days=day)


def make_update_feed(*changes, first_id=0):
    """Build update records from (customer ID, day, overrides) tuples, with no arrival delay unless overridden."""
    return [
        dict(
            update_id=update_id,
            customerid=customer_id,
            changed_at=timestamp_for_day(day),
            received_at=timestamp_for_day(day),
            is_delete=False,
        )
        | overrides
        for update_id, (customer_id, day, overrides) in enumerate(changes, first_id)
    ]


def read_arrow_table(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet")


def read_usable_customers(
    data_dir, numeric_columns=("tenure", "monthlycharges"), table="subscriber_silver"
):
    customers = read_arrow_table(data_dir, table).to_pandas()
    return customers[
        np.isfinite(customers[list(numeric_columns)]).all(axis=1)
    ].reset_index(drop=True)


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            if (Path(data_dir) / f"{name}.parquet").exists():
                connection.from_arrow(read_arrow_table(data_dir, name)).create(name)
        return pa.table(connection.sql(sql))


def to_pandas(df):
    """Convert a Spark DataFrame to pandas via Arrow."""
    return df.toArrow().to_pandas()


def get_physical_plan(df):
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def _sort_key(value):
    if isinstance(value, float):
        return f"{0.0 if abs(value) < 1e-9 else value:.5e}"
    if isinstance(value, list):
        return repr([_sort_key(item) for item in value])
    return repr(value)


def _equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_equal, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows within float tolerance, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    sorted_rows = [
        sorted((list(row.values()) for row in table.to_pylist()), key=_sort_key)
        for table in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert _equal(actual_row, expected_row), f"{actual_row} != {expected_row}"


def roc_area(labels, scores):
    """Compute ROC AUC using the Mann-Whitney rank-sum formula."""
    labels = np.asarray(labels) == 1
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_positive = labels.sum()
    n_negative = (~labels).sum()
    return (ranks[labels].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def build_dense_features(data, columns, train_data=None):
    """Build a matrix of one-hot encoded categories in code point order, followed by standardised numeric features."""
    fit_data = data if train_data is None else train_data
    one_hot_features = [
        data[name] == value
        for name in columns.categories
        for value in sorted(fit_data[name].dropna().unique())
    ]
    scaled_features = [
        (data[name] - fit_data[name].mean()) / (fit_data[name].std(ddof=0) or 1)
        for name in columns.numbers
    ]
    return np.column_stack(one_hot_features + scaled_features).astype(float)
