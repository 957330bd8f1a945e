"""Named Parquet tables with atomic multi-table commits.

Plain Parquet has no transactions, and an overwrite deletes a directory before its replacement
exists. Instead, each change is written to a new directory, and a single manifest lists every
table's current directories. A load can therefore commit its data, rejected records and metadata
atomically, making reruns and restarts safe. Nothing is ever deleted; see ``retired_folders``.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit
from pyspark.sql.types import StructType

from rungwise.concurrency import run_concurrently
from rungwise.operators.keyed import find_new_rows
from rungwise.operators.skew import filter_by_keys
from rungwise.sources.manifests import Manifests
from rungwise.sources.scratch import checkpoint, new_scratch_path

# Holds a row's partition value, which is stored in the directory name rather than the data files.
PARTITION_COLUMN = "_part"


@dataclass(frozen=True)
class Write:
    """A pending write: new rows for a table and the existing directories to retain."""

    table: str
    rows: DataFrame
    kept_folders: Sequence[str] = ()
    part_by: str | None = None


class Warehouse:
    """The tables under one root directory, at the latest or a specified version.

    Methods such as ``replacing`` and ``appending`` plan writes, and ``commit`` executes them. A
    table can be partitioned by a low-cardinality SQL expression ``part_by``, such as a date. If
    ``part_by`` is ``PARTITION_COLUMN``, the input rows supply their own partition values. Merges
    rewrite only the affected partitions.
    """

    def __init__(self, spark: SparkSession, root: str, version: int | None = None):
        self.spark = spark
        self._manifests = Manifests(spark, root)
        self.root = self._manifests.root
        self.version = self._manifests.latest_version() if version is None else version
        manifest = self._manifests.load(self.version) if self.version else {}
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict[str, int | str] = manifest.get("notes", {})

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __iter__(self) -> Iterator[str]:
        return iter(self._tables)

    def as_of(self, version: int) -> "Warehouse":
        """Return a snapshot of this warehouse at an earlier version."""
        return Warehouse(self.spark, self.root, version)

    def folders(self, table: str) -> list[str]:
        """Return a table's current directories relative to the root, oldest first."""
        return self._tables[table]["folders"] if table in self else []

    def part_by(self, table: str) -> str | None:
        """Return a table's partition expression, or None if it is unpartitioned."""
        return self._tables[table]["part_by"]

    def read(self, table: str, parts: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions."""
        return self._scan(table, self._folders_of_parts(table, parts))

    def read_near(self, table: str, df: DataFrame) -> DataFrame:
        """Read only the partitions that the rows of ``df`` map to."""
        return self.read(table, self._parts_of(table, df))

    def read_onward(self, table: str, df: DataFrame) -> DataFrame:
        """Read a date-partitioned table, starting at the earliest partition ``df`` maps to."""
        min_partition = min(self._parts_of(table, df), default=None)
        return self._scan(
            table,
            [
                f
                for f in self.folders(table)
                if min_partition and _parse_partition_value(f) >= min_partition
            ],
        )

    def read_new(self, table: str, since: int) -> DataFrame:
        """Read the rows written to a table after version ``since``."""
        previous_folders = set(self.as_of(since).folders(table))
        return self._scan(
            table,
            [
                folder
                for folder in self.folders(table)
                if folder not in previous_folders
            ],
        )

    def read_newest_first(self, table: str) -> Iterator[DataFrame]:
        """Yield one DataFrame per table directory, in reverse write order."""
        return (self._scan(table, [folder]) for folder in reversed(self.folders(table)))

    def retired_folders(self) -> list[str]:
        """List directories the current version does not reference, for retention cleanup."""
        referenced = {
            folder.split(f"/{PARTITION_COLUMN}=")[0]
            for table in self
            for folder in self.folders(table)
        }
        all_folders = (
            f"{table}/{name}"
            for table in self
            for name in self._manifests.names_in(table)
        )
        return [
            f"{self.root}/{folder}"
            for folder in all_folders
            if folder not in referenced
        ]

    def replacing(self, table: str, df: DataFrame, part_by: str | None = None) -> Write:
        """Plan a full overwrite of the table with ``df``."""
        return Write(table, df, part_by=part_by)

    def appending(self, table: str, df: DataFrame, part_by: str | None = None) -> Write:
        """Plan an append. Columns missing from either the table or ``df`` are read as null."""
        part_by = self.part_by(table) if table in self else part_by
        return Write(table, df, self.folders(table), part_by)

    def unseen(self, table: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose keys are not already in the table."""
        return find_new_rows(self.read(table), df, keys) if table in self else df

    def inserting(self, table: str, df: DataFrame, keys: Sequence[str]) -> Write:
        """Plan an insert of the rows whose keys are not already in the table."""
        return self.appending(table, self.unseen(table, df, keys))

    def merging(
        self,
        table: str,
        df: DataFrame,
        delete_keys: DataFrame,
        part_by: str,
        same_parts: bool = False,
    ) -> Write:
        """Plan a merge that deletes existing rows matching ``delete_keys`` and inserts ``df``.

        ``delete_keys`` should be cheap to compute and must contain the columns used by ``part_by``.
        An existing table keeps its original ``part_by``. ``df`` is checkpointed and scanned to find
        its partitions, unless ``same_parts`` indicates that ``delete_keys`` covers them all.
        """
        if table not in self:
            return self.replacing(table, df, part_by)
        df = df if same_parts else checkpoint(df)
        return self._merge(table, df, delete_keys, part_by, same_parts)

    def upserting(
        self, table: str, df: DataFrame, keys: Sequence[str], part_by: str
    ) -> Write:
        """Plan an upsert of ``df``, replacing existing rows with the same keys."""
        if table not in self:
            return self.replacing(table, df, part_by)
        df = checkpoint(df)
        return self._merge(table, df, df.select(*keys), part_by)

    def commit(
        self, *writes: Write, notes: Mapping[str, int | str] | None = None
    ) -> None:
        """Execute the writes concurrently, then publish them and ``notes`` as a single version."""
        table_names = [write.table for write in writes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"a commit may write each table once, not {table_names}")
        entries = run_concurrently(
            self.spark, *(partial(self._carry_out, write) for write in writes)
        )
        tables = self._tables | dict(zip(table_names, entries))
        notes = self.notes | dict(notes or {})
        self._manifests.publish(self.version + 1, {"tables": tables, "notes": notes})
        self.version, self._tables, self.notes = self.version + 1, tables, notes

    def _merge(
        self,
        table: str,
        df: DataFrame,
        delete_keys: DataFrame,
        part_by: str,
        same_parts: bool = False,
    ) -> Write:
        affected_keys = (
            delete_keys
            if same_parts
            else delete_keys.unionByName(df.select(*delete_keys.columns))
        )
        affected_partitions = self._parts_of(table, affected_keys)
        rewritten_folders = set(self._folders_of_parts(table, affected_partitions))
        read_partitions = (
            self._read_with_parts if part_by == PARTITION_COLUMN else self.read
        )
        retained_rows = filter_by_keys(
            read_partitions(table, affected_partitions), delete_keys, "anti"
        )
        return Write(
            table,
            retained_rows.unionByName(df),
            [
                folder
                for folder in self.folders(table)
                if folder not in rewritten_folders
            ],
            self.part_by(table) or part_by,
        )

    def _read_with_parts(self, table: str, parts: Collection[str] | None) -> DataFrame:
        """Read partitions with ``PARTITION_COLUMN``. Partitions written together share a scan."""
        if self.part_by(table) != PARTITION_COLUMN:
            raise ValueError(f"{table} was not written with the parts of its rows")
        reader = self.spark.read.schema(
            self._schema(table).add(PARTITION_COLUMN, "string")
        )
        paths = [
            f"{self.root}/{folder}" for folder in self._folders_of_parts(table, parts)
        ]
        paths_by_base = groupby(paths, lambda path: path.rpartition("/")[0])
        scans = [
            reader.option("basePath", base).parquet(*group)
            for base, group in paths_by_base
        ]
        return reduce(DataFrame.union, scans) if scans else reader.parquet()

    def _parts_of(self, table: str, df: DataFrame) -> set[str] | None:
        """Return the partition values for ``df``, or None if the table is unpartitioned."""
        part_by = self.part_by(table)
        if part_by is None:
            return None
        return {
            value
            for (value,) in df.select(_partition_expr(part_by)).distinct().collect()
        }

    def _folders_of_parts(self, table: str, parts: Collection[str] | None) -> list[str]:
        return [
            f
            for f in self.folders(table)
            if parts is None or _parse_partition_value(f) in parts
        ]

    def _carry_out(self, write: Write) -> dict:
        output_folder = f"{write.table}/{self.version + 1:012d}-{uuid4().hex[:8]}"
        if write.part_by:
            df = write.rows.withColumn(PARTITION_COLUMN, _partition_expr(write.part_by))
            writer = df.hint("rebalance", PARTITION_COLUMN).write.partitionBy(
                PARTITION_COLUMN
            )
            writer.parquet(f"{self.root}/{output_folder}")
            names = self._manifests.names_in(output_folder)
            new_folders = [
                f"{output_folder}/{name}"
                for name in names
                if name.startswith(PARTITION_COLUMN)
            ]
        else:
            write.rows.write.parquet(f"{self.root}/{output_folder}")
            new_folders = [output_folder]
        fields = list(self._schema(write.table)) if write.kept_folders else []
        known_cols = {PARTITION_COLUMN, *(field.name for field in fields)}
        fields += [field for field in write.rows.schema if field.name not in known_cols]
        return {
            "schema": StructType(fields).jsonValue(),
            "part_by": write.part_by,
            "folders": [*write.kept_folders, *new_folders],
        }

    def _schema(self, table: str) -> StructType:
        return StructType.fromJson(self._tables[table]["schema"])

    def _scan(self, table: str, folders: Sequence[str]) -> DataFrame:
        paths = [f"{self.root}/{folder}" for folder in folders]
        return self.spark.read.schema(self._schema(table)).parquet(*paths)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in shared storage, for jobs that must not modify their input."""
    return Warehouse(spark, new_scratch_path(spark))


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _partition_expr(part_by: str) -> Column:
    return coalesce(expr(part_by).cast("string"), lit("none"))
