"""Helpers for building small tables and comparing results."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from starlex.sources.tables import SCHEMAS, table_path


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def count_calls(monkeypatch, target, name, fail_on_call=None):
    """Patch a function and return a list that records the positional arguments of each call.

    If ``fail_on_call`` is set, that call (counting from 1) raises ``SimulatedJobFailure``.
    """
    calls, original = [], getattr(target, name)

    def spy(*args, **kwargs):
        calls.append(args)
        if len(calls) == fail_on_call:
            raise SimulatedJobFailure
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, spy)
    return calls


def read_rows(folder, table_name):
    """Read a table's rows as dicts without using Spark."""
    return pq.read_table(table_path(folder, table_name)).to_pylist()


def rows_of(df, *sort_columns):
    """Collect a DataFrame's rows as dicts, sorted by the given columns."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: [row[name] for name in sort_columns]
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql, folder):
    """Run a DuckDB query against the tables in a folder and return the result as an Arrow table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{table_path(folder, name)}')"
        )
    return pa.table(connection.sql(sql))


def assert_same_table(actual, expected, tolerance=1e-9):
    """Assert that two Arrow tables have the same schema and rows, ignoring row order and comparing floats within ``tolerance``."""
    assert [(f.name, _normalize_type_name(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type_name(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        f.name
        for f in actual.schema
        if "double" not in _normalize_type_name(f.type)
        and "float" not in _normalize_type_name(f.type)
    ]
    sorted_tables = (
        sorted(
            table.to_pylist(), key=lambda row: repr([row[n] for n in non_float_columns])
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_tables):
        assert _is_close(
            list(actual_row.values()), list(expected_row.values()), tolerance
        ), f"{actual_row} != {expected_row}"


def _normalize_type_name(data_type):
    if pa.types.is_list(data_type) or pa.types.is_large_list(data_type):
        return f"list<{_normalize_type_name(data_type.value_type)}>"
    return str(data_type).replace("large_", "").replace("_view", "")


def _is_close(left, right, tolerance):
    if left == right:
        return True
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    both_floats = isinstance(left, float) and isinstance(right, float)
    return both_floats and math.isclose(
        left, right, rel_tol=tolerance, abs_tol=tolerance
    )
