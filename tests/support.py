"""Helpers for building and comparing tables."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from tidemark.session import build_session
from tidemark.sources.inputs import INPUT_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_local_session() -> SparkSession:
    """Create a local session in a non-UTC time zone to expose time-zone-dependent results."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    spark = build_session("local[*]", conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def day(day_of_year: int) -> date:
    """Return the date for a 1-based day of 2024."""
    return date(2023, 12, 31) + timedelta(days=int(day_of_year))


def minute(offset: int) -> datetime:
    """Return the timestamp `offset` minutes after the start of 2024."""
    return datetime(2024, 1, 1) + timedelta(minutes=int(offset))


def fred_payload(*observations: tuple[object, object]) -> str:
    """Build a FRED JSON response from (date, value) pairs."""
    records = [
        {"date": str(obs_date), "value": str(value)} for obs_date, value in observations
    ]
    return json.dumps({"observations": records})


def data_dir(name: str) -> str:
    """Return the path to a shared test dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_sql(sql: str, input_dir: str | Path) -> pa.Table:
    """Run DuckDB SQL over the input tables in `input_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(input_dir) / f"{name}.parquet"
            if path.exists():
                connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def _arrow_type(dtype: str) -> pa.DataType:
    if dtype.startswith("array<"):
        return pa.list_(_arrow_type(dtype.removeprefix("array<")[:-1]))
    return _ARROW_TYPES[dtype]


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from dicts using the named input schema. Omitted columns are null."""
    schema = pa.schema(
        {column: _arrow_type(dtype) for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_inputs(input_dir: Path, **tables: list[dict]) -> str:
    """Write or overwrite input tables as Parquet and return their directory."""
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(make_input_table(name, rows), input_dir / f"{name}.parquet")
    return str(input_dir)


def read_input(input_dir: str, name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(Path(input_dir) / f"{name}.parquet").to_pylist()


def _sort_table(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def assert_tables_equal(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that two tables have the same columns, types and rows, ignoring row order."""
    actual, expected = _sort_table(actual), _sort_table(expected)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"{name} has other nulls"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-12,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def evaluate_column_function(
    spark: SparkSession, function, values, dtype: str = "string"
) -> dict:
    """Apply a column function to `values` and return a mapping of input to result."""
    df = spark.createDataFrame([(value,) for value in values], f"value {dtype}")
    return dict(df.select("value", function(df.value)).collect())


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    selected_cols = list(columns) or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_cols).orderBy(*selected_cols).collect()
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config values."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of shuffle records written."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        context.listenerBus().waitUntilEmpty()
        return set(tracker.getJobIdsForGroup())

    prior_job_ids = get_job_ids()
    action()
    stages = {
        stage
        for job in get_job_ids() - prior_job_ids
        for stage in tracker.getJobInfo(job).stageIds
    }
    total = 0
    for stage in stages:
        # In a long-running session, the status store evicts skipped stages immediately.
        with suppress(Py4JJavaError):
            total += context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
    assert total, "no shuffle was recorded"
    return total
