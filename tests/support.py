"""Helpers for building small test tables and comparing results with their SQL definitions."""

from contextlib import contextmanager
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rungwise.definitions import definition
from rungwise.sources.tables import SCHEMAS


def _to_arrow_table(schema, rows):
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(rows, schema)


def make_df(spark, schema, rows):
    """Create a DataFrame from dicts or tuples. ``schema`` is a table name or a DDL string."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_input_files(data_dir, **tables):
    """Append one Parquet file of rows to each named table under ``data_dir``."""
    for table_name, rows in tables.items():
        table_dir = data_dir / f"{table_name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(table_name, rows), table_dir / f"{uuid4().hex}.parquet"
        )


def commit_rows(warehouse, plan_write, **tables):
    """Commit rows using ``plan_write``, either ``warehouse.replacing`` or ``warehouse.appending``."""
    warehouse.commit(
        *(
            plan_write(name, make_df(warehouse.spark, name, rows))
            for name, rows in tables.items()
        )
    )


def read_stored_rows(data_dir, table_name):
    return pq.read_table(data_dir / f"{table_name}.parquet").to_pylist()


def values(df, *columns):
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def evaluate(spark, column_fn, *texts):
    """Apply a column function to each input string and return the results."""
    df = make_df(spark, "text string", [(text,) for text in texts])
    return [value for (value,) in df.select(column_fn("text")).collect()]


def count_scanned_rows(df):
    """Return the number of rows read by the DataFrame's single file scan, before filtering."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in data_dir.glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return connection.sql(statement).to_arrow_table()


def _sorted_rows(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    rows = zip(*(table[field.name].to_pylist() for field in fields_floats_last))
    return sorted(rows, key=repr)


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order."""
    assert actual.schema.names == expected.schema.names
    for left, right in zip(actual.schema, expected.schema):
        assert left.type.id == right.type.id, f"{left} differs from {right}"
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if left != right:
            approx_row = (
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in right
            )
            assert left == tuple(approx_row), f"{left} differs from {right}"


def assert_matches_sql_definition(df, name, data_dir):
    assert_same_rows(df.toArrow(), run_sql(data_dir, definition(name)))
