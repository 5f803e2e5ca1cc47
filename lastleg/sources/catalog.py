"""Register tables in the Spark catalog to enable SQL access and bucketed reads."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lastleg.sources.files import create_text, exists, read_text
from lastleg.sources.tables import PartitionedTable, Table
from lastleg.sources.warehouse import Warehouse

# Bucket count for new tables. Defaults to one bucket per application core.
BUCKETS_SETTING = "spark.lastleg.buckets"

# Maximum concurrent file writers per task. Beyond this, the task sorts its remaining rows by file.
MAX_OPEN_FILES = 32

# These aren't available as writer options. The first avoids a sort on write, which would spill.
# The second forces bucketed scans, so that rewriting a bucketed table produces few files.
_WRITE_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(MAX_OPEN_FILES),
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def catalog_name(warehouse: Warehouse, name: str) -> str:
    return f"`{warehouse.namespace}`.{name}"


def create_namespace(warehouse: Warehouse) -> None:
    warehouse.spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{warehouse.namespace}` LOCATION {_quote_sql_string(warehouse.root)}"
    )


def register_partitions(
    table: Table,
    name: str,
    columns_ddl: str,
    folders: Sequence[str],
    extra_clauses: str = "",
) -> str:
    """Register folders as catalog table partitions and return a `FROM` clause filtered to them.

    Creates the table if it doesn't exist. Partitions are append-only, so the returned clause
    always reads the same snapshot.
    """
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}, folder string) USING parquet "
        f"PARTITIONED BY (folder) {extra_clauses} LOCATION {_quote_sql_string(table.path)}"
    )
    if not folders:
        return f"FROM {name} WHERE false"
    partition_specs = (
        f"PARTITION (folder = '{f}') LOCATION {_quote_sql_string(table.locate(f))}"
        for f in folders
    )
    table.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_specs)}")
    return f"FROM {name} WHERE folder IN ({', '.join(map(_quote_sql_string, folders))})"


class BucketedTable(PartitionedTable):
    """A table bucketed on `bucket_by`, so joins and aggregations on that column avoid a shuffle."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType | str,
        bucket_by: str,
        part: Column | None = None,
    ):
        part = F.lit("all") if part is None else part
        super().__init__(warehouse.spark, warehouse.path(name), schema, part)
        self.warehouse = warehouse
        self.bucket_by = bucket_by
        self._name = catalog_name(warehouse, name)
        self._shuffles = True

    def unshuffled(self) -> "BucketedTable":
        """Return a handle to the same table that skips the shuffle before writing.

        Each task writes one file per bucket and partition in its input, so this suits large
        writes in which each task touches only a few of them.
        """
        table = copy(self)
        table._shuffles = False
        return table

    def by_bucket(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows by bucket, keeping small buckets in one task and splitting large ones."""
        bucket_id = F.pmod(F.hash(self.bucket_by), F.lit(self.buckets()))
        return (
            rows.withColumn("bucket", bucket_id)
            .hint("rebalance", "bucket")
            .drop("bucket")
        )

    def buckets(self) -> int:
        """Return the bucket count, which is persisted on first access and never changes."""
        bucket_count_path = f"{self.path}/buckets"
        if not exists(self.spark, bucket_count_path):
            default_buckets = str(self.spark.sparkContext.defaultParallelism)
            create_text(
                self.spark,
                bucket_count_path,
                self.spark.conf.get(BUCKETS_SETTING, default_buckets),
            )
        return int(read_text(self.spark, bucket_count_path))

    def scan(self, folders: Sequence[str]) -> DataFrame:
        create_namespace(self.warehouse)
        columns_ddl = ", ".join(
            f"`{f.name}` {f.dataType.simpleString()}" for f in self.schema
        )
        num_buckets = self.buckets()
        bucket_clause = f"CLUSTERED BY ({self.bucket_by}) INTO {num_buckets} BUCKETS"
        name = f"{self._name}_by_{self.bucket_by}_in_{num_buckets}"
        from_clause = register_partitions(
            self, name, columns_ddl, folders, bucket_clause
        )
        return self.spark.sql(f"SELECT * EXCEPT (folder) {from_clause}")

    def _write_parts(self, rows: DataFrame, path: str) -> None:
        # Bucketed writes require a catalog table. It is external, so dropping it keeps the files.
        create_namespace(self.warehouse)
        temp_table = f"{self._name}_{uuid4().hex}"
        num_buckets = self.buckets()
        output_df = self.by_bucket(rows) if self._shuffles else rows
        writer = output_df.write.partitionBy("part").bucketBy(
            num_buckets, self.bucket_by
        )
        with _write_settings(rows.sparkSession):
            writer.saveAsTable(temp_table, "parquet", path=path, compression="zstd")
        self.spark.sql(f"DROP TABLE {temp_table}")


@contextmanager
def _write_settings(spark: SparkSession) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in _WRITE_SETTINGS}
    for name, value in _WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
