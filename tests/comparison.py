"""Helpers for comparing a Spark result with the reference SQL query of the same name."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from panelflow.plans import plain_sql
from panelflow.sources.tables import SCHEMAS


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(plain_sql.build_statement(query_name)).to_arrow_table()


def _normalize_table(table: pa.Table) -> pa.Table:
    """Cast timestamps to epoch microseconds and sort by all columns, floating-point columns last."""
    fields = [
        (f.name, pa.int64() if pa.types.is_timestamp(f.type) else f.type)
        for f in table.schema
    ]
    sort_fields = sorted(fields, key=lambda field: pa.types.is_floating(field[1]))
    return table.cast(pa.schema(fields)).sort_by(
        [(name, "ascending") for name, _ in sort_fields]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match. Floats use a 1e-9 relative tolerance, since sums are order-dependent."""
    actual = _normalize_table(actual)
    expected = _normalize_table(expected)
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            matches = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-14, equal_nan=True
            )
            matches &= left.is_null().to_numpy() == right.is_null().to_numpy()
        elif left.equals(right):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)
                ]
            )
        if not matches.all():
            first_mismatch = int(np.argmin(matches))
            raise AssertionError(
                f"{name} differs in {np.sum(~matches)} rows, first in\n"
                f"{actual.slice(first_mismatch, 1).to_pylist()}, expected\n{expected.slice(first_mismatch, 1).to_pylist()}"
            )


def assert_matches_sql(result: DataFrame, query_name: str, data_dir: str) -> None:
    """Assert that a Spark result matches the output of the named reference query."""
    assert_same_rows(result.toArrow(), run_reference_sql(query_name, data_dir))
