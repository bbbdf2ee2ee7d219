"""Helpers shared by the tests."""

import math
import re
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mirqam.sources.catalog import SCHEMAS, table_path


def write_parquet(path: Path | str, rows: Iterable[tuple], schema: str) -> None:
    """Write rows as a single Parquet file."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path)


def read_records(data_dir: str, table_name: str) -> list[dict]:
    """Read a catalog table as a list of dictionaries without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query against the catalog tables in DuckDB."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table_name)).create_view(
                table_name
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows of a DataFrame or Arrow table as plain tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    actual, expected = (
        sorted(
            collect_tuples(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, integer and float types, and rows match the DuckDB result."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        if pa.types.is_integer(actual_field.type) or pa.types.is_floating(
            actual_field.type
        ):
            assert actual_field.type == expected_field.type, (
                actual_field,
                expected_field,
            )
    assert_rows_equal(collect_tuples(actual), collect_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df: DataFrame) -> int:
    """Count the hash- and range-partitioning exchanges in the physical plan."""
    return len(
        re.findall(r"Exchange (?:hash|range)partitioning", get_physical_plan(df))
    )


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_equal(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
