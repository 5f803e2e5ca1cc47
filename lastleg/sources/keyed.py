"""Merge-on-read tables with one row per key, where each batch writes only the changed keys.

Rows for the same key from different batches are merged on read or during compaction. Null is a
valid key value.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastleg.sources.tables import CommitMetadata, PartitionedTable, Table, as_schema


class KeyedTable:
    """A table that keeps the latest row per key.

    `part` is an optional partition expression and must depend only on the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        part: Column | None = None,
    ):
        fields = list(as_schema(schema))
        self.key = list(key)
        self.columns = [field.name for field in fields]
        table_args = (
            spark,
            path,
            StructType(fields).add("version", "long").add("deleted", "boolean"),
        )
        self.versions = (
            Table(*table_args) if part is None else PartitionedTable(*table_args, part)
        )

    def holds(self, batch: int) -> bool:
        return self.versions.holds(batch)

    def read(self) -> DataFrame:
        return self._present(self.versions.current().folders)

    def read_parts(self, parts: Collection[str]) -> DataFrame:
        return self._present(self.versions.folders_of(parts))

    def upsert(
        self,
        rows: DataFrame,
        batch: int,
        delete_where: Column | None = None,
        notes: CommitMetadata = {},
    ) -> None:
        """Insert, update or delete rows by key, unless the batch was already applied."""
        is_deleted = F.lit(False) if delete_where is None else delete_where
        metadata_columns = {
            "version": F.lit(self.versions.current().number + 1),
            "deleted": is_deleted,
        }
        self.versions.append(
            rows.withColumns(metadata_columns), batch, notes, merge=self._newest
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(*self.key).orderBy(F.desc("version"))
        )
        return (
            versions.withColumn("age", version_rank)
            .where(F.col("age") == 1)
            .drop("age")
        )

    def _present(self, folders: Sequence[str]) -> DataFrame:
        rows = self.versions.scan(folders)
        latest_rows = self._newest(rows) if len(folders) > 1 else rows
        return latest_rows.where(~F.col("deleted")).select(*self.columns)


class SummaryTable:
    """A table that merges rows with the same key using `aggregates`.

    The aggregates must support re-aggregating their own output, as `sum` does. A batch can then
    update a row without reading it, so its cost is independent of table size.
    """

    def __init__(
        self, versions: Table, key: Sequence[str], aggregates: Sequence[Column]
    ):
        self.versions = versions
        self.key = key
        self.aggregates = aggregates

    def holds(self, batch: int) -> bool:
        return self.versions.holds(batch)

    def read(self) -> DataFrame:
        return self._combine(self.versions.read())

    def upsert(self, rows: DataFrame, batch: int, notes: CommitMetadata = {}) -> None:
        """Merge rows into the stored aggregates, unless the batch was already applied."""
        self.versions.append(rows, batch, notes, merge=self._combine)

    def _combine(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.key).agg(*self.aggregates)
