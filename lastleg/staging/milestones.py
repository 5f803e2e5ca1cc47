"""A persisted table of order milestones, updated incrementally by batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import min_columns, sum_columns
from lastleg.plans.orders import order_milestones
from lastleg.schema import MILESTONES
from lastleg.sources.batches import BatchSizes
from lastleg.sources.catalog import BucketedTable
from lastleg.sources.keyed import SummaryTable
from lastleg.sources.warehouse import Warehouse


def upsert_milestones(
    warehouse: Warehouse, events: DataFrame, arrivals: DataFrame
) -> SummaryTable:
    """Upsert each pending batch as one commit; `events` is read only to initialize the table.

    A batch writes one row per order without reading existing rows. An order's rows share a
    bucket, so they are merged on read without a shuffle.
    """
    initial = order_milestones(events).withColumn(
        "last_batch_no", F.lit(None).cast("int")
    )
    base_table = BucketedTable(
        warehouse, "order_milestones", initial.schema, bucket_by="order_id"
    )
    last_batch = F.max("last_batch_no").alias("last_batch_no")
    table = SummaryTable(
        base_table,
        ["order_id"],
        [*min_columns(*MILESTONES), *sum_columns("event_count"), last_batch],
    )
    if not base_table.exists():
        base_table.replace(initial)
    batch_sizes = BatchSizes(arrivals)
    for batch_id in batch_sizes.open(base_table.current()):
        updates = order_milestones(arrivals.where(F.col("batch_no") == batch_id))
        table.upsert(
            updates.withColumn("last_batch_no", F.lit(batch_id)),
            batch_id,
            batch_sizes.receipt(batch_id),
        )
    return table
