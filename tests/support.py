"""Helpers for building small test tables and comparing results."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fleetgauge.plans import expected_sql
from fleetgauge.schemas import TABLE_SCHEMAS

# Falls in the daylight saving time gap of the test session's time zone.
START = datetime(2024, 3, 31, 2, 0)

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def ts_at(seconds):
    return START + timedelta(seconds=seconds)


def sample(seconds, net_in=None, net_out=None, host="a", landed=None, **overrides):
    """Build a ``raw_metrics`` row, with event and landing times given in seconds after ``START``."""
    return {
        "host": host,
        "ts_text": ts_at(seconds).isoformat(),
        "net_in_total_mb": net_in,
        "net_out_total_mb": net_out,
        "landed_at": ts_at(seconds if landed is None else landed),
        **overrides,
    }


def make_record(offset, value, **overrides):
    """Build a ``metric_messages`` row."""
    value = value.encode() if isinstance(value, str) else value
    metadata = {
        "topic": "system-metrics",
        "msg_partition": 0,
        "msg_offset": offset,
        "broker_ts": ts_at(offset),
    }
    return {**metadata, "host": "a", "msg_value": value, **overrides}


def make_arrow_table(schema, rows):
    """Build an Arrow table from dicts or tuples. ``schema`` is an input table name or a DDL string."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def make_df(spark, schema, rows):
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder, **tables):
    """Write every input table to ``folder`` as Parquet; omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_stored_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


class Inbox:
    """A source directory that tests write Parquet files to as input for a file stream."""

    def __init__(self, folder, table):
        self.path = Path(folder) / table
        self._table = table
        self.path.mkdir()

    def drop(self, rows):
        pq.write_table(make_arrow_table(self._table, rows), self.path / "_unfinished")
        (self.path / "_unfinished").rename(self.path / f"{uuid.uuid4().hex}.parquet")

    def stream(self, spark):
        return spark.readStream.schema(TABLE_SCHEMAS[self._table]).parquet(
            str(self.path)
        )


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or ["*"])).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables are equal, ignoring row order and allowing for floating-point error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: f.type == pa.float64())
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in actual.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if field.type == pa.float64():
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), field.name


def assert_matches_sql(df, plan_name, data_dir):
    assert_same_rows(df.toArrow(), run_sql(data_dir, expected_sql(plan_name)))
