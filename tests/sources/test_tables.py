from pathlib import Path

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tests.support import collect_sorted_rows, settings
from tidemark.errors import IncompleteTableError, InputError
from tidemark.sources import tables
from tidemark.sources.tables import KeyedTable, Table

SCHEMA = {"series": "string", "day": "int", "value": "int"}
STORED_ROWS = [("a", 1, 10), ("a", 2, 20), ("b", 1, 30)]


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.sql(
        f"values {', '.join(map(str, rows))} as t(series, day, value)"
    )


@pytest.fixture
def reopen(spark, tmp_path):
    path = str(tmp_path / "table")
    return lambda **options: KeyedTable(
        spark, path, SCHEMA, ["series", "day"], **options
    )


@pytest.fixture
def table(reopen, frame):
    table = reopen()
    table.overwrite(frame(*STORED_ROWS))
    return table


def failing(rows):
    """Return a version of `rows` that raises at execution time, to simulate a mid-write failure."""
    return rows.repartition(2).withColumn("value", raise_error("series").cast("int"))


def get_data_file_mtimes(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).glob("*.parquet")
    }


def test_batch_writes_are_readable_as_plain_parquet(spark, table, frame):
    mtimes_before = get_data_file_mtimes(table)
    table.insert(frame(("b", 3, 50)))
    assert mtimes_before.items() < get_data_file_mtimes(table).items()
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [
        *STORED_ROWS,
        ("b", 3, 50),
    ]

    table.add_change(frame(("a", 1, 11)))
    table.upsert(frame(("a", 2, 5), ("b", 2, 40)))
    table.replace(frame(("b", 9, 90)), frame(("b", 0, 0)).select("series"))
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [
        ("a", 1, 11),
        ("a", 2, 5),
        ("b", 9, 90),
    ]


def test_changes_apply_in_order_without_rewriting_data_files(table, frame):
    mtimes_before = get_data_file_mtimes(table)
    table.add_change(frame(("a", 2, 21), ("b", 2, 40)))
    table.add_change(frame(("a", 2, 5), ("b", 1, 31)))
    assert collect_sorted_rows(table.read()) == [
        ("a", 1, 10),
        ("a", 2, 5),
        ("b", 1, 31),
        ("b", 2, 40),
    ]
    assert get_data_file_mtimes(table) == mtimes_before


def test_filter_on_leading_sort_column_skips_files(spark, reopen):
    table = reopen(order=["series", "day"])
    df = spark.range(4000).selectExpr(
        "string(id % 40) as series", "id as day", "0 as value"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        table.overwrite(df)
        table.upsert(df.filter("day < 100"))
    files = list(ds.dataset(table.path).get_fragments())
    matching_files = [
        file for file in files if file.split_by_row_group(ds.field("series") == "17")
    ]
    assert len(matching_files) == 1 < len(files)


def test_precedence_column_overrides_change_order(table, reopen, frame):
    precedence_table = reopen(precedence="value")
    precedence_table.add_change(frame(("a", 1, 9), ("a", 2, 21)))
    assert collect_sorted_rows(precedence_table.read(), "value") == [
        (10,),
        (21,),
        (30,),
    ]
    assert precedence_table.versions().count() == 5


def test_compacted_table_is_readable_as_plain_parquet(spark, table, frame):
    table.add_change(frame(("a", 1, 11)))
    assert [table.compact(min_changes=2), table.compact(), table.compact()] == [0, 1, 0]
    assert collect_sorted_rows(spark.read.parquet(table.path)) == [
        ("a", 1, 11),
        *STORED_ROWS[1:],
    ]


@pytest.mark.parametrize("write", ["add_change", "insert", "upsert", "overwrite"])
def test_failed_write_preserves_existing_rows(spark, table, frame, write):
    with pytest.raises(PySparkException):
        getattr(table, write)(failing(frame(("z", 1, 0))))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.path))
        == STORED_ROWS
    )
    table.add_change(frame(("c", 1, 1)))
    assert collect_sorted_rows(table.read()) == [*STORED_ROWS, ("c", 1, 1)]


def test_rewrite_failure_during_staging_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.rewrite(failing)
    assert collect_sorted_rows(table.read()) == STORED_ROWS


def test_rewrite_failure_after_truncation_loses_no_data(
    table, reopen, frame, monkeypatch
):
    original_write = tables.write_parquet

    def fail_on_table_path(rows, path, *args):
        original_write(failing(rows) if path == table.path else rows, path, *args)

    table.add_change(frame(("c", 1, 1)))
    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(tables, "write_parquet", fail_on_table_path)
        table.compact()
    assert not get_data_file_mtimes(table)
    assert collect_sorted_rows(reopen().read()) == [*STORED_ROWS, ("c", 1, 1)]

    reopen().insert(frame(("d", 1, 1)))
    assert get_data_file_mtimes(table)
    assert collect_sorted_rows(reopen().read()) == [
        *STORED_ROWS,
        ("c", 1, 1),
        ("d", 1, 1),
    ]


def test_read_raises_on_partially_written_table(reopen, frame):
    table = reopen()
    with pytest.raises(PySparkException):
        table.overwrite(failing(frame(*STORED_ROWS)))
    with pytest.raises(IncompleteTableError):
        table.read()


def test_read_raises_on_missing_table_or_column(spark, table, tmp_path):
    missing_table = Table(spark, str(tmp_path / "missing"), SCHEMA)
    assert missing_table.read_or_empty().columns == list(SCHEMA)
    with pytest.raises(InputError, match="does not exist"):
        missing_table.read()
    with pytest.raises(InputError, match="lacks the columns other"):
        Table(spark, table.path, SCHEMA | {"other": "int"}).read()
