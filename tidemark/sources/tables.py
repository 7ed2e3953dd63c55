"""Crash-safe Parquet tables that do not lose data when a write is interrupted.

Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from tidemark.errors import IncompleteTableError, InputError
from tidemark.operators.history import keep_latest_per_key
from tidemark.operators.joins import MAX_BROADCAST_BYTES, materialize_keys
from tidemark.operators.windows import get_latest_rows
from tidemark.session import get_repartition_args
from tidemark.sources.files import SUCCESS_MARKER, UNCOMMITTED_DIR, Folder
from tidemark.sources.schemas import (
    BUCKET,
    Schema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
    require_columns,
)

Transform = Callable[[DataFrame], DataFrame]

CHANGE_NO = "change_no"

_PENDING_DIR = "pending"
_STAGED_ROWS_DIR = "rows"


def write_parquet(
    rows: DataFrame,
    path: str,
    schema: Schema,
    mode: str = "overwrite",
    folders: Sequence[str] = (),
) -> None:
    """Write the schema's columns to `path`, partitioned by the columns in `folders`."""
    # Measurements have high cardinality, so dictionary encoding only adds overhead.
    double_columns = [name for name, dtype in schema.items() if dtype == "double"]
    options = {f"parquet.enable.dictionary#{name}": "false" for name in double_columns}
    options["mapreduce.fileoutputcommitter.marksuccessfuljobs"] = "true"
    writer = conform_to_schema(rows, schema).write.options(
        **options, compression="zstd"
    )
    writer.parquet(path, mode, partitionBy=list(folders) or None)


class Table:
    """A Parquet table with a fixed schema, partitioned by `BUCKET` if it has that column.

    If `order` is set, rows are range-partitioned and sorted so that filters on the leading columns
    can skip most files. Rows that differ only in the last sort column go to the same file.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, order: Sequence[str] = ()
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._order = order
        self._folders = [BUCKET] if BUCKET in schema else []
        self._folder = Folder(spark, path)
        self._staging = Folder(spark, f"{path}_staging")
        self._columns_checked = bool(self._folders)

    def exists(self) -> bool:
        """Return whether a fully written table is available to read."""
        return self._folder.has(SUCCESS_MARKER) or self._is_being_rewritten()

    def is_absent(self) -> bool:
        """Return whether the table has never been written, even partially."""
        return not self._folder.has() and not self._is_being_rewritten()

    def is_plain(self) -> bool:
        """Return whether the files can be read directly, with no pending changes to merge."""
        return True

    def read(self) -> DataFrame:
        """Read the table. Raise if it does not exist, is partially written or lacks a column."""
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            self._readable_path()
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has not been written yet."""
        return (
            self.read() if self.exists() else create_empty_df(self.spark, self.schema)
        )

    def overwrite(
        self,
        rows: DataFrame,
        n_rows: int = 0,
        partition_transform: Transform = lambda rows: rows,
    ) -> None:
        """Overwrite the table with rows that do not depend on it. A failure preserves the old data.

        `n_rows` is an estimate used to size partitions. `partition_transform` can reduce their rows.
        """
        self._replace(lambda: self._in_order(rows, n_rows, partition_transform))

    def rewrite(self, transform: Transform) -> None:
        """Rewrite the table by applying `transform` to it. A failure preserves the old data."""
        self._replace(lambda: self._in_order(transform(self.read_or_empty())))

    def overwrite_directly(self, rows: DataFrame) -> None:
        """Overwrite without staging, for intermediate tables whose old data is disposable."""
        self._write(self._in_order(rows), self.path)

    def _replace(self, build_df: Callable[[], DataFrame]) -> None:
        """Replace the data via a staging directory, since an overwrite first deletes the target.

        Reads use the staged data until it has been copied to the target. If the copy is
        interrupted, the next writer retries it.
        """
        if not self.exists():
            self._write(build_df(), self.path)
            return
        self._finish_rewrite()
        self._write(build_df(), self._staging / _STAGED_ROWS_DIR)
        self._staging.write_text(_PENDING_DIR, _STAGED_ROWS_DIR)
        self._finish_rewrite()

    def _in_order(
        self,
        rows: DataFrame,
        n_rows: int = 0,
        partition_transform: Transform = lambda rows: rows,
    ) -> DataFrame:
        """Range-partition and sort rows. `partition_transform` can group by key without reshuffling."""
        if not self._order:
            return partition_transform(rows)
        partitioned_df = rows.repartitionByRange(
            *get_repartition_args(self.spark, n_rows, self._order[:-1])
        )
        return partition_transform(partitioned_df).sortWithinPartitions(*self._order)

    def _write(self, rows: DataFrame, path: str, mode: str = "overwrite") -> None:
        write_parquet(rows, path, self.schema, mode, self._folders)
        self._columns_checked |= mode == "overwrite"

    def _is_being_rewritten(self) -> bool:
        return bool(self._staging.read_text(_PENDING_DIR))

    def _finish_rewrite(self) -> None:
        if self._is_being_rewritten():
            self._write(Table.read(self), self.path)
            self._staging.write_text(_PENDING_DIR, "")

    def _readable_path(self) -> str:
        if self._is_being_rewritten():
            return self._staging / _STAGED_ROWS_DIR
        if not self._folder.has():
            raise InputError(f"the table {self.path} does not exist")
        if not self._folder.has(SUCCESS_MARKER):
            raise IncompleteTableError(
                f"{self.path} is only partly written; rerun its job"
            )
        if not self._columns_checked:
            require_columns(
                self.spark.read.parquet(self.path).columns, self.schema, self.path
            )
            self._columns_checked = True
        return self.path


class KeyedTable(Table):
    """A table that is unique on `key`. Between jobs it is plain Parquet with only current rows.

    Rewriting it for every micro-batch is too expensive, so streams add numbered change sets under
    `_changes` and compact periodically. A change set becomes visible once fully written. For
    duplicate keys, the row with the highest `precedence` is kept (by default, the latest change).
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        precedence: str = CHANGE_NO,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, order)
        self.key = list(key)
        self._sorted_key = sorted(key, key=[*order, *key].index)
        self._precedence = precedence
        self._changes = Folder(spark, f"{path}/_changes")
        self._numbered_schema = {**schema, CHANGE_NO: "int"}

    def insert(self, rows: DataFrame) -> None:
        """Append rows whose keys are known to be new, or upsert them if appending is unsafe."""
        no_pending_write = not (
            self._is_being_rewritten() or self._folder.has(UNCOMMITTED_DIR)
        )
        if self.exists() and no_pending_write and not self._change_paths():
            self._write(self._in_order(rows), self.path, "append")
        else:
            self.upsert(rows)

    def upsert(self, rows: DataFrame) -> None:
        """Insert rows, replacing any existing rows with the same key."""
        if self._order:
            self._replace(lambda: self._sorted_in(conform_to_schema(rows, self.schema)))
        else:
            self.replace(rows, rows.select(*self.key))

    def replace(self, rows: DataFrame, scope: DataFrame) -> None:
        """Delete existing rows that match `scope` on its columns, and insert `rows`.

        If `scope` has only range-partitioning columns and can be broadcast, the remaining rows are
        copied without a shuffle. The new rows are then written to separate files, as with `insert`.
        """
        new_df = conform_to_schema(rows, self.schema)
        if (
            set(scope.columns) <= set(self._order[:-1])
            and self.exists()
            and self.is_plain()
        ):
            scope, size_in_bytes = materialize_keys(scope, "replaced-keys")
            if size_in_bytes <= MAX_BROADCAST_BYTES:
                self._replace(lambda: self._beside_the_rest(new_df, scope))
                return
        self.rewrite(
            lambda existing_df: existing_df.join(
                scope, scope.columns, "left_anti"
            ).unionByName(new_df)
        )

    def add_change(self, rows: DataFrame) -> DataFrame:
        """Upsert rows as a change set, avoiding a table rewrite, and return the persisted rows."""
        if not self.exists():
            self.overwrite(rows)
            return self.read()
        self._finish_rewrite()
        change_no = len(self._change_paths()) + 1
        path = self._changes / f"{change_no:06d}"
        write_parquet(
            rows.withColumn(CHANGE_NO, lit(change_no)), path, self._numbered_schema
        )
        return self._scan([path]).drop(CHANGE_NO)

    def compact(self, min_changes: int = 1) -> int:
        """Compact if at least `min_changes` change sets are pending, and return the number merged."""
        self._finish_rewrite()
        change_paths = self._change_paths()
        if len(change_paths) < min_changes or not self.exists():
            return 0
        versions_df = self._numbered(change_paths)
        if self._order:
            self._replace(
                lambda: self._in_order(
                    versions_df, versions_df.count(), self._last_of_sorted
                )
            )
        else:
            self._replace(lambda: self._last_versions(versions_df))
        return len(change_paths)

    def is_plain(self) -> bool:
        """Return whether the table has no change sets pending compaction."""
        return not self._change_paths()

    def read(self) -> DataFrame:
        """Return the current row for each key, merging any pending changes."""
        if change_paths := self._change_paths():
            return self._last_versions(self._numbered(change_paths))
        return super().read()

    def versions(self) -> DataFrame:
        """Return both current and superseded rows, for callers that already group by key."""
        if change_paths := self._change_paths():
            return self._numbered(change_paths).drop(CHANGE_NO)
        return self.read_or_empty()

    def _sorted_in(self, new_df: DataFrame) -> DataFrame:
        """Merge new and existing rows in the range-partitioning shuffle to avoid a join."""

        def drop_superseded(rows: DataFrame) -> DataFrame:
            latest_change_no = F.max(CHANGE_NO).over(
                Window.partitionBy(*self._sorted_key)
            )
            # Follow join semantics: a key containing a null never matches another key.
            has_null_key = expr(" or ".join(f"`{name}` is null" for name in self.key))
            return rows.withColumn(
                "_kept", (col(CHANGE_NO) == latest_change_no) | has_null_key
            ).filter("_kept")

        existing_df = self.read_or_empty().withColumn(CHANGE_NO, lit(0))
        combined_df = existing_df.unionByName(new_df.withColumn(CHANGE_NO, lit(1)))
        return self._in_order(combined_df, combined_df.count(), drop_superseded)

    def _beside_the_rest(self, new_df: DataFrame, scope: DataFrame) -> DataFrame:
        retained_df = self.read().join(broadcast(scope), scope.columns, "left_anti")
        return retained_df.unionByName(self._in_order(new_df, new_df.count()))

    def _change_paths(self) -> list[str]:
        names = (
            [] if self._is_being_rewritten() else self._changes.finished_subfolders()
        )
        return [self._changes / name for name in names]

    def _scan(self, change_paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(to_ddl(self._numbered_schema)).parquet(
            *change_paths
        )

    def _numbered(self, change_paths: Sequence[str]) -> DataFrame:
        base_df = super().read().withColumn(CHANGE_NO, lit(0))
        return (
            base_df.unionByName(self._scan(change_paths)) if change_paths else base_df
        )

    def _last_versions(self, versions_df: DataFrame) -> DataFrame:
        return keep_latest_per_key(versions_df, self.key, self._precedence).drop(
            CHANGE_NO
        )

    def _last_of_sorted(self, versions_df: DataFrame) -> DataFrame:
        """Deduplicate like `_last_versions`, reusing the write sort instead of hash aggregation."""
        return get_latest_rows(versions_df, self._sorted_key, self._precedence, 1)
