"""Partner and requestor report metrics, updated incrementally from an event stream.

Each micro-batch derives its changes from streaming state alone, without reading the output table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import sum_columns
from lastleg.functions.events import has_status
from lastleg.functions.times import month_start
from lastleg.operators.lineage import written
from lastleg.reports import partner, requestor
from lastleg.reports.updates import compute_volume_deltas
from lastleg.schema import CANCELLED, FAILED, PENDING, STATUS_TOTALS
from lastleg.sources.keyed import SummaryTable
from lastleg.sources.tables import Table
from lastleg.sources.warehouse import Warehouse
from lastleg.streaming.novelty import count_occurrences
from lastleg.streaming.runner import run_stream, skip_committed_batches


def track_partner_counts(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain and return the partner report's exact order and status counts.

    The state has one small entry per report key and order, and one per report key and status.
    Order entries detect orders that are new to a report row; status entries hold running counts.
    """
    name = "live_partner_counts"
    report_key = partner.KEY
    base_table = Table(
        warehouse.spark,
        warehouse.path(name),
        partner.compute_status_counts(events).schema,
    )
    # Running counts never decrease, so the maximum is the latest value.
    latest_counts = [F.max(total).alias(total) for total in STATUS_TOTALS]
    table = SummaryTable(
        base_table, report_key, [*sum_columns("total_orders"), *latest_counts]
    )
    null_string = F.lit(None).cast("string")
    entries = F.array(
        F.struct("order_id", null_string.alias("status")),
        F.struct(null_string.alias("order_id"), "status"),
    )
    state = count_occurrences(events.select(*partner.event_key(), F.inline(entries)))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders = F.count(F.when(F.col("is_new"), F.col("order_id"))).alias(
            "total_orders"
        )
        running_counts = [
            F.max(
                F.when(F.col("status") == status, F.col("sightings")).otherwise(0)
            ).alias(total)
            for total, status in STATUS_TOTALS.items()
        ]
        table.upsert(
            batch_df.groupBy(*report_key).agg(new_orders, *running_counts), batch_id
        )

    run_stream(state, warehouse, name, skip_committed_batches(table, write_batch))
    return table.read()


def track_requestor_rates(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Maintain and return requestor volumes and rates.

    A late pending event moves its order out of months in which it was already counted, and a
    streaming aggregation can't retract rows. The state therefore holds each order's facts: per
    month, whether it was pending, cancelled, failed or in another status. An extra entry per fact
    tracks whether it is new. Each micro-batch applies the delta between the contribution of an
    order's previous facts and that of all its facts.
    """
    name = "live_requestor_rates"
    report_key = requestor.KEY
    order_key = requestor.ORDER_KEY
    totals_schema = ", ".join(f"{total} bigint" for total in requestor.TOTALS)
    schema = (
        f"requestor_id string, month_of_order int, year_of_order int, {totals_schema}"
    )
    base_table = Table(warehouse.spark, warehouse.path(name), schema)
    table = SummaryTable(base_table, report_key, sum_columns(*requestor.TOTALS))

    status = F.when(has_status(PENDING, CANCELLED, FAILED), F.col("status"))
    fact = F.struct(
        month_start("event_time").alias("event_time"), status.alias("status")
    )
    entry = F.explode(F.array(fact, F.lit(None)))
    entries = events.select(*order_key, fact.alias("fact"), entry.alias("entry"))
    state = count_occurrences(
        entries, [*order_key, "entry"], [F.collect_set("fact").alias("facts")]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_new = F.bool_or(F.col("entry").isNotNull() & F.col("is_new"))
        facts = (
            batch_df.select(*order_key, "entry", "is_new", F.inline("facts"))
            .groupBy(*order_key, "event_time", "status")
            .agg(is_new.cast("int").alias("batch_no"))
        )
        activity = written(
            requestor.aggregate_order_activity(facts, "batch_no"),
            read_with=warehouse.spark,
        )
        has_changes = F.greatest(*(F.col(total) != 0 for total in requestor.TOTALS))
        table.upsert(
            compute_volume_deltas(activity, first_batch=1).where(has_changes), batch_id
        )

    run_stream(state, warehouse, name, skip_committed_batches(table, write_batch))
    return requestor.with_rates(
        table.read().where(F.col("event_count") > 0).drop("event_count")
    )
