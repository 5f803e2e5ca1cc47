"""The persisted staging table, written by loads, merges and archiving, and readable by reports.

Each step is one commit that also records the input it consumed, so failures and reruns never lose
or duplicate events. The table is bucketed by a hash of order, requestor and day, which is also the
merge join key. This co-locates an order's events for efficient compression and aggregation, while
spreading events with a placeholder id across all buckets.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.functions.columns import min_columns
from lastleg.functions.events import event_count
from lastleg.functions.times import calendar_day, month_start
from lastleg.operators.lineage import written
from lastleg.schema import EVENT_COLUMNS, EVENT_SCHEMA
from lastleg.sources.batches import BatchSizes
from lastleg.sources.catalog import MAX_OPEN_FILES, BucketedTable
from lastleg.sources.inputs import read_events
from lastleg.sources.tables import CommitMetadata, as_schema, unchanged
from lastleg.sources.warehouse import Warehouse
from lastleg.staging.archive import ARCHIVE, STAGING, assign_stores
from lastleg.staging.intake import IngestionTable

INPUT_SOURCE = "input"

# Maximum arrivals per bucket for an in-memory hash join, which avoids sorting the stored rows.
_HASHED_ARRIVALS = 5_000_000
_INITIAL_LOG_MARKER = "initial log"


class StagedLog:
    def __init__(self, warehouse: Warehouse):
        store = F.col("store_name")
        event_time = F.col("event_time")
        month_partition = F.concat_ws(
            "_", store, F.year(event_time), F.month(event_time)
        )
        self.table = BucketedTable(
            warehouse,
            "staged_log",
            f"{EVENT_SCHEMA}, batch_no int, store_name string, order_hash bigint",
            bucket_by="order_hash",
            part=F.when(store == ARCHIVE, month_partition).otherwise(STAGING),
        )

    def events(self, *extra_columns: str) -> DataFrame:
        """Return all staged and archived events, optionally with `batch_no` or `store_name`."""
        return self.table.read().select(*EVENT_COLUMNS, *extra_columns)

    def start_from(self, events: DataFrame) -> None:
        """Initialize the table from the existing event log. Later calls are no-ops."""
        if _INITIAL_LOG_MARKER not in self.table.current().notes:
            df = _with_staging_columns(events, F.lit(None))
            if self.table.buckets() >= MAX_OPEN_FILES:
                # Without a shuffle, every task would write one small file per bucket.
                df = self.table.by_bucket(df)
            self._replace([], df, {_INITIAL_LOG_MARKER: 1})

    def take_loads(self, ingestion: IngestionTable) -> None:
        """Append the valid events from loads not yet applied to the table, keeping duplicates."""
        applied_loads = self.table.current().notes.get(ingestion.name, 0)
        if (total_loads := ingestion.load_count()) > applied_loads:
            events = _with_staging_columns(
                ingestion.staged(first_load=applied_loads), F.lit(None)
            )
            self.table.append(
                events, notes={ingestion.name: total_loads}, merge=unchanged
            )

    def merge(self, arrivals: DataFrame) -> None:
        """Insert distinct arrivals not already in the table, each under its earliest batch.

        One table scan covers all pending batches, and only those batches are shuffled. A batch
        that has grown since it was applied is reprocessed.
        """
        batch_sizes = BatchSizes(arrivals)
        if not (batch_ids := batch_sizes.unsettled(self.table.current())):
            return
        self._fill_order_hashes()
        incoming = arrivals.where(F.col("batch_no").isin(batch_ids)).select(
            *EVENT_COLUMNS, "batch_no"
        )
        num_buckets = self.table.buckets()
        hashes = (
            incoming.select(_order_hash())
            .distinct()
            .repartition(num_buckets, "order_hash")
        )
        if batch_sizes.row_count(batch_ids) <= num_buckets * _HASHED_ARRIVALS:
            hashes = hashes.hint("shuffle_hash")
        existing = (
            self.table.read()
            .join(hashes, "order_hash", "left_semi")
            .select(*incoming.columns)
        )
        new_events = written(
            incoming.withColumn("held", F.lit(False))
            .unionByName(existing.withColumn("held", F.lit(True)))
            .groupBy(*EVENT_COLUMNS)
            .agg(*min_columns("batch_no"), F.bool_or("held").alias("held"))
            .where(~F.col("held"))
        )
        for batch_id in batch_ids:
            events = _with_staging_columns(
                new_events.where(F.col("batch_no") == batch_id), F.lit(batch_id)
            )
            self.table.append(events, notes=batch_sizes.receipt(batch_id))

    def archive(self, cutoff: datetime) -> None:
        """Archive all events of the orders whose last event is before the cutoff.

        An archived order that has received a new event is re-evaluated and may return to staging.
        Archive partitions are rewritten only if they lose an order. No event changes bucket, so
        the rewrite needs no shuffle.
        """
        regular_events, joined_events = assign_stores(self.table.read(), cutoff)
        needs_move = F.col("due_store") != F.col("store_name")
        affected = (
            regular_events.unionByName(joined_events)
            .where(needs_move)
            .select(self.table.part)
            .distinct()
        )
        if parts := [part for (part,) in affected.collect()]:
            assigned = regular_events.unionByName(self.table.by_bucket(joined_events))
            rewritten = assigned.where(self.table.part.isin(parts))
            self._replace(parts, rewritten.withColumn("store_name", F.col("due_store")))

    def contents(self) -> DataFrame:
        """Return event and order counts per store and month, computed from the data files."""
        by_store_month = self.table.read().groupBy(
            "store_name", month_start("event_time")
        )
        return by_store_month.agg(
            event_count(),
            F.count_if(F.col("partner_id") == "").alias("blank_partner_events"),
            F.count_distinct("order_id").alias("order_count"),
        )

    def _replace(
        self, parts: list[str], df: DataFrame, notes: CommitMetadata = {}
    ) -> None:
        notes = {**self.table.current().notes, **notes}
        self.table.unshuffled().replace_parts(df, parts, notes=notes)

    def _fill_order_hashes(self) -> None:
        """Backfill `order_hash` in a table bucketed by another column, so merges can match rows."""
        existing = self.table.read()
        if not existing.where(F.col("order_hash").isNull()).isEmpty():
            rebucketed = self.table.by_bucket(
                existing.withColumn("order_hash", _order_hash())
            )
            self._replace(list(self.table.parts()), rebucketed)


def open_log(
    spark: SparkSession, data_dir: str, source: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read events from `input`, a warehouse's `staging` (archive included), or a catalog table."""
    if source == INPUT_SOURCE:
        return read_events(spark, data_dir)
    if source != STAGING or warehouse is None:
        typed_columns = (
            F.col(f.name).cast(f.dataType).alias(f.name)
            for f in as_schema(EVENT_SCHEMA)
        )
        return spark.table(source).select(*typed_columns)
    log = StagedLog(warehouse)
    if not log.table.exists():
        raise ValueError(f"nothing has been staged in {warehouse.root}")
    return log.events()


def _order_hash() -> Column:
    return F.xxhash64("order_id", "requestor_id", calendar_day("event_time")).alias(
        "order_hash"
    )


def _with_staging_columns(events: DataFrame, batch_id: Column) -> DataFrame:
    store = F.lit(STAGING).alias("store_name")
    return events.select(
        *EVENT_COLUMNS, batch_id.alias("batch_no"), store, _order_hash()
    )
