"""Parquet tables with atomic commits, so that an interrupted job can safely be rerun.

Plain Parquet has no transactions: a failed overwrite loses both the old and the new rows. Here,
every write goes to a new folder and is then committed by a small numbered manifest in `commits/`,
which lists the table's active folders and the last applied batch. Uncommitted writes are never
visible to readers. Nothing is overwritten or deleted. Concurrent writers are not supported.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Collection, Mapping, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastleg.sources.files import create_text, exists, list_names, read_text

# Tiered compaction: every 8th commit compacts the last 8 commits' appends, every 64th the last 64,
# and so on. Folder count and write amplification both grow logarithmically with the commit count.
MERGE_EVERY = 8

CommitMetadata = Mapping[str, int | str]
MergeFunction = Callable[[DataFrame], DataFrame]


class Commit(NamedTuple):
    """A table snapshot. Commit 0 is the empty state before the first write.

    `notes` is writer-supplied metadata about the input applied to the table.
    """

    number: int = 0
    batch: int | None = None
    folders: Sequence[str] = ()
    notes: CommitMetadata = {}

    def holds(self, batch: int) -> bool:
        """Return whether `batch` was already applied. Batches are applied in ascending order."""
        return self.batch is not None and batch <= self.batch


class Table:
    """A Parquet table that supports atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = as_schema(schema)

    def current(self) -> Commit:
        """Return the latest commit.

        Commit numbers are contiguous, so a binary search avoids listing the directory.
        """

        def is_uncommitted(number: int) -> bool:
            return not exists(self.spark, self._commit_file(number))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        latest_number = bisect_left(range(1, upper_bound), True, key=is_uncommitted)
        if latest_number == 0:
            return Commit()
        return Commit(
            **json.loads(read_text(self.spark, self._commit_file(latest_number)))
        )

    def exists(self) -> bool:
        return exists(self.spark, self._commit_file(1))

    def holds(self, batch: int) -> bool:
        return self.current().holds(batch)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        return self.scan(self.current().folders)

    def read_since(self, number: int) -> DataFrame:
        """Read the rows written after commit `number`, without scanning older files."""
        return self.scan(
            [f for f in self.current().folders if _parse_commit_number(f) > number]
        )

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read the given subset of a commit's data folders."""
        if not folders:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(1).select(*columns).limit(0)
        return self.spark.read.schema(self.schema).parquet(*map(self.locate, folders))

    def replace(
        self, rows: DataFrame, batch: int | None = None, notes: CommitMetadata = {}
    ) -> None:
        """Overwrite the table with `rows` and record `batch` as the last applied batch."""
        number = self.current().number + 1
        self._commit(Commit(number, batch, self._store(rows, number, "whole"), notes))

    def append(
        self,
        rows: DataFrame,
        batch: int | None = None,
        notes: CommitMetadata = {},
        merge: MergeFunction | None = None,
    ) -> None:
        """Append rows and update the commit metadata, unless `batch` was already applied.

        If `merge` is given, appended folders are periodically compacted using that function.
        """
        previous_commit = self.current()
        if batch is not None and previous_commit.holds(batch):
            return
        number = previous_commit.number + 1
        folders = [*previous_commit.folders, *self._store(rows, number, "added")]
        if merge is not None and (
            to_compact := _select_compaction_candidates(folders, number)
        ):
            folders = [folder for folder in folders if folder not in to_compact]
            folders += self._store(merge(self.scan(to_compact)), number, "added")
        latest_batch = previous_commit.batch if batch is None else batch
        self._commit(
            Commit(number, latest_batch, folders, {**previous_commit.notes, **notes})
        )

    def compact(self) -> None:
        """Rewrite the current snapshot into a single folder."""
        commit = self.current()
        self.replace(self.scan(commit.folders), commit.batch, commit.notes)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data folders for an external retention policy to expire."""
        active_folders = {folder.split("/")[0] for folder in self.current().folders}
        names = list_names(self.spark, f"{self.path}/data")
        return [self.locate(name) for name in names if name not in active_folders]

    def locate(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _commit_file(self, number: int) -> str:
        return f"{self.path}/commits/{number:010d}.json"

    def _store(self, rows: DataFrame, number: int, kind: str) -> list[str]:
        casts = [
            f"cast(`{f.name}` AS {f.dataType.simpleString()})" for f in self.schema
        ]
        return self._write(
            rows.selectExpr(*casts), f"{number:010d}-{kind}-{uuid4().hex[:8]}"
        )

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        rows.write.parquet(self.locate(folder))
        return [folder]

    def _commit(self, commit: Commit) -> None:
        create_text(
            self.spark, self._commit_file(commit.number), json.dumps(commit._asdict())
        )


class PartitionedTable(Table):
    """A table whose partitions can be read and overwritten independently.

    `part` is the partition expression. It must have low cardinality, with values containing only
    letters, digits, `-` and `_`. `rebalance` adds a shuffle so that small partitions are written
    as one file and large ones as multiple evenly sized files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        part: Column,
        rebalance: bool = False,
    ):
        super().__init__(spark, path, schema)
        self.part = part
        self.rebalance = rebalance

    def parts(self) -> set[str]:
        return set(map(_parse_partition_name, self.current().folders))

    def folders_of(self, parts: Collection[str]) -> list[str]:
        return [
            folder
            for folder in self.current().folders
            if _parse_partition_name(folder) in parts
        ]

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        return self.scan(self.folders_of(parts))

    def replace_parts(
        self,
        rows: DataFrame,
        parts: Collection[str],
        batch: int | None = None,
        notes: CommitMetadata = {},
    ) -> None:
        """Overwrite the partitions in `parts` with `rows`."""
        previous_commit = self.current()
        number = previous_commit.number + 1
        retained_folders = [
            f for f in previous_commit.folders if _parse_partition_name(f) not in parts
        ]
        self._commit(
            Commit(
                number,
                batch,
                [*retained_folders, *self._store(rows, number, "whole")],
                notes,
            )
        )

    def _write(self, rows: DataFrame, folder: str) -> list[str]:
        self._write_parts(rows.withColumn("part", self.part), self.locate(folder))
        names = list_names(self.spark, self.locate(folder))
        return [f"{folder}/{name}" for name in names if name.startswith("part=")]

    def _write_parts(self, rows: DataFrame, path: str) -> None:
        output_df = rows.hint("rebalance", "part") if self.rebalance else rows
        output_df.write.partitionBy("part").parquet(path)


def unchanged(rows: DataFrame) -> DataFrame:
    """Return `rows` as is: the identity merge function for tables that keep every appended row."""
    return rows


def as_schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def _select_compaction_candidates(folders: Sequence[str], number: int) -> list[str]:
    lookback = 1
    while number % (lookback * MERGE_EVERY) == 0:
        lookback *= MERGE_EVERY
    recent_appends = [
        f
        for f in folders
        if "-added-" in f and _parse_commit_number(f) > number - lookback
    ]
    folders_per_partition = Counter(map(_parse_partition_name, recent_appends))
    return [
        folder
        for folder in recent_appends
        if folders_per_partition[_parse_partition_name(folder)] > 1
    ]


def _parse_commit_number(folder: str) -> int:
    return int(folder.partition("-")[0])


def _parse_partition_name(folder: str) -> str:
    return folder.partition("=")[2]
