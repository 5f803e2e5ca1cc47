"""Incremental report updates from newly arrived events.

A late event can affect rows other than its own: a first pending event moves its order to another
month, and an earlier milestone changes every row that the order contributes to. However, both
reports are additive over orders. Each batch therefore retracts its orders' previous contributions
and adds their new ones, without processing any other order.

`arrivals` always holds every batch received since `events` was staged, applied or not. Deltas for
all pending batches are computed in one scan of the log, and each batch then commits only the rows
that it changes. These revisions are compacted into the month partitions at the end of the run.

`origin` identifies `events`. A report that was built from a different log is rebuilt first.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import min_columns, sum_columns
from lastleg.functions.events import span_minutes
from lastleg.functions.times import month_start
from lastleg.operators.joins import join_null_safe, prefilter_by_keys
from lastleg.operators.lineage import written
from lastleg.operators.totals import sum_tables
from lastleg.plans.events import filter_not_null
from lastleg.reports import partner, requestor
from lastleg.reports.store import ReportTable
from lastleg.schema import EVENT_COLUMNS, MILESTONES, SPANS, STATUS_TOTALS
from lastleg.sources.batches import BatchSizes
from lastleg.sources.tables import CommitMetadata, Table

# Sentinel batch number that sorts staged events before all arrivals.
STAGED_BATCH_NO = -(2**63)


def update_partner_report(
    report: ReportTable, events: DataFrame, arrivals: DataFrame, origin: CommitMetadata
) -> None:
    """Apply pending batches to the stored partner report."""
    if not _matches_origin(report.table, origin):
        report.publish(partner.partner_rows(events), origin)
    batch_sizes = BatchSizes(arrivals)
    if batches := batch_sizes.open(report.table.current()):
        # Staged events with a null order id have no durations, so arrivals cannot affect them.
        history = _get_affected_order_history(
            filter_not_null(events, "order_id"), arrivals, ["order_id"], batches[0]
        )
        partials = written(partner.compute_order_partials(history, "batch_no"))
        deltas = written(compute_partner_deltas(partials, batches[0]))
        _apply_batch_deltas(
            report,
            batch_sizes,
            deltas,
            partner.TOTALS,
            lambda totals, _: partner.with_mean_durations(totals),
        )
    report.register()


def update_requestor_report(
    report: ReportTable, events: DataFrame, arrivals: DataFrame, origin: CommitMetadata
) -> None:
    """Apply pending batches to the stored requestor report.

    Most frequent values are not additive, so the staged usage counts are kept in a second table.
    """
    key = requestor.KEY
    staged_usage = requestor.compute_usage_counts(events)
    usage_table = Table(
        events.sparkSession,
        report.warehouse.path("requestor_usage"),
        staged_usage.schema,
    )
    if not _matches_origin(usage_table, origin):
        usage_table.replace(staged_usage, notes=origin)
    if not _matches_origin(report.table, origin):
        totals = requestor.compute_requestor_totals(
            requestor.aggregate_order_activity(events)
        )
        report.publish(
            requestor.with_rates_and_most_frequent(totals, usage_table.read()), origin
        )
    batch_sizes = BatchSizes(arrivals)
    if batches := batch_sizes.open(report.table.current()):
        history = _get_affected_order_history(
            events, arrivals, requestor.ORDER_KEY, batches[0]
        )
        volume_deltas = compute_volume_deltas(
            written(requestor.aggregate_order_activity(history, "batch_no")), batches[0]
        )
        arrival_usage = requestor.compute_usage_counts(
            arrivals.withColumnRenamed("batch_no", "batch"), "batch"
        )
        # A month's most frequent PIN or partner can change even if its volumes do not.
        zero_deltas = arrival_usage.where(F.col("batch") >= batches[0]).withColumns(
            dict.fromkeys(requestor.TOTALS, F.lit(0))
        )
        deltas = written(
            sum_tables([volume_deltas, zero_deltas], ["batch", *key], requestor.TOTALS)
        )
        all_usage = (
            usage_table.read()
            .withColumn("batch", F.lit(STAGED_BATCH_NO))
            .unionByName(arrival_usage)
        )
        affected_usage = written(prefilter_by_keys(all_usage, deltas, key))

        def finalize(totals: DataFrame, batch: int) -> DataFrame:
            usage_through_batch = [affected_usage.where(F.col("batch") <= batch)]
            usage_totals = sum_tables(
                usage_through_batch, [*key, "kind", "value"], ["event_count"]
            )
            return requestor.with_rates_and_most_frequent(totals, usage_totals)

        _apply_batch_deltas(
            report,
            batch_sizes,
            deltas,
            requestor.TOTALS,
            finalize,
            F.col("event_count") == 0,
        )
    report.register()


def _matches_origin(table: Table, origin: CommitMetadata) -> bool:
    return table.exists() and origin.items() <= table.current().notes.items()


def _apply_batch_deltas(
    report: ReportTable,
    batch_sizes: BatchSizes,
    deltas: DataFrame,
    total_cols: Sequence[str],
    finalize: Callable[[DataFrame, int], DataFrame],
    delete_where: Column | None = None,
) -> None:
    """Add each pending batch's deltas to the affected totals, then `finalize` and upsert them."""
    key = report.layout.key
    revisions = report.revisions()
    base_commit = report.table.current()
    revision_commit = revisions.versions.current()
    stored = join_null_safe(report.table.read(), deltas.select(*key), key, "left_semi")
    baseline = written(
        stored.select(F.lit(STAGED_BATCH_NO).alias("batch"), *key, *total_cols)
    )
    for batch in batch_sizes.open(
        revision_commit._replace(notes={**base_commit.notes, **revision_commit.notes})
    ):
        grouped = baseline.unionByName(deltas.where(F.col("batch") <= batch)).groupBy(
            *key
        )
        affected = grouped.agg(
            *sum_columns(*total_cols), (F.max("batch") == batch).alias("own")
        ).where("own")
        validated = report.layout.validate(finalize(affected, batch))
        revisions.upsert(validated, batch, delete_where, batch_sizes.receipt(batch))
    report.fold_revisions()


def compute_partner_deltas(partials: DataFrame, first_batch: int) -> DataFrame:
    """Compute partner deltas per `batch` from `first_batch` on, given partials by `batch_no`.

    A batch's own partials count in full. An order's earlier partials count only when the batch
    changes one of its milestones, and then contribute the resulting difference in durations.
    """
    batch_no = F.col("batch_no")
    batch = F.col("batch")
    # Both windows process one row per batch, regardless of the order's event count.
    running_window = Window.partitionBy("order_id").orderBy("batch")
    is_first_for_key = batch_no == F.min(batch_no).over(
        Window.partitionBy("order_id", *partner.KEY)
    )
    spans = F.struct(*(minutes.alias(name) for name, minutes in span_minutes().items()))
    span_changes = (
        partials.groupBy("order_id", batch_no.alias("batch"))
        .agg(*min_columns(*MILESTONES))
        .withColumns({name: F.min(name).over(running_window) for name in MILESTONES})
        .withColumn("new", F.when(F.col("order_id").isNotNull(), spans))
        .select(
            "order_id", batch, "new", F.lag("new").over(running_window).alias("old")
        )
        .where(batch >= first_batch)
    )
    is_revised = (batch_no < batch) & ~F.col("new").eqNullSafe(F.col("old"))
    affected = (
        join_null_safe(
            partials.withColumn("is_first", is_first_for_key),
            span_changes,
            ["order_id"],
            "inner",
        )
        .withColumn("own", batch_no == batch)
        .where(F.col("own") | is_revised)
    )
    delta_exprs = ["count(if(own AND is_first, order_id, NULL)) AS total_orders"]
    delta_exprs += [f"sum(if(own, {name}, 0)) AS {name}" for name in STATUS_TOTALS]
    for span in SPANS:
        new = f"new.{span.minutes}"
        old = f"if(own, NULL, old.{span.minutes})"
        delta_exprs.append(
            f"sum(weight * (nvl({new}, 0) - nvl({old}, 0))) AS {span.name}_sum"
        )
        count_delta = f"nvl2({new}, 1, 0) - nvl2({old}, 1, 0)"
        delta_exprs.append(f"sum(weight * ({count_delta})) AS {span.name}_weight")
    return affected.groupBy(batch, *partner.KEY).agg(*map(F.expr, delta_exprs))


def compute_volume_deltas(activity: DataFrame, first_batch: int) -> DataFrame:
    """Compute requestor deltas per `batch` from `first_batch` on, given activity by `batch_no`.

    Each order in a batch has its old state retracted (`sign` -1) and its new one added (`sign` 1).
    """
    batch_no = F.col("batch_no")
    batch = F.col("batch")
    order_key = requestor.ORDER_KEY
    order_batches = activity.where(batch_no >= first_batch).select(
        *order_key, batch_no.alias("batch")
    )
    history = join_null_safe(
        activity, order_batches.distinct(), order_key, "inner"
    ).where(batch_no <= batch)
    signs = F.when(batch_no < batch, F.lit([-1, 1])).otherwise(F.lit([1]))
    totals = requestor.compute_requestor_totals(
        history.withColumn("sign", F.explode(signs)), "batch", "sign"
    )
    signed_sums = [F.expr(f"sum(sign * {name}) AS {name}") for name in requestor.TOTALS]
    return totals.groupBy(batch, *requestor.KEY).agg(*signed_sums)


def restate_partner_month(report: ReportTable, events: DataFrame, month: date) -> None:
    """Recompute one month of the stored partner report from `events` and overwrite it.

    The month's orders are read with their full history, since durations can span months.
    """
    in_month = month_start("event_time").eqNullSafe(F.lit(month.replace(day=1)))
    month_events = events.where(in_month)
    other_month_events = written(
        prefilter_by_keys(
            filter_not_null(events, "order_id").where(~in_month),
            month_events,
            ["order_id"],
        )
    )
    report.restate_month(
        partner.partner_rows(month_events.unionByName(other_month_events)), month
    )


def compute_volume_restatements(events: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return old and new volumes for requestor rows the arrivals would insert, update or delete."""
    history = _get_affected_order_history(
        events, arrivals.withColumn("batch_no", F.lit(0)), requestor.ORDER_KEY, 0
    )
    deltas = compute_volume_deltas(
        written(requestor.aggregate_order_activity(history, "batch_no")), 0
    )
    old_totals = requestor.compute_requestor_totals(
        requestor.aggregate_order_activity(events)
    ).alias("old")
    joined = (
        filter_not_null(deltas, *requestor.KEY)
        .alias("change")
        .join(old_totals, requestor.KEY, "left")
    )

    def apply_delta(total: str) -> Column:
        return F.coalesce(F.col(f"old.{total}"), F.lit(0)) + F.col(f"change.{total}")

    has_events = apply_delta("event_count") > 0
    has_changed = F.greatest(
        *(F.col(f"change.{total}") != 0 for total in requestor.VOLUMES)
    )
    change_type = (
        F.when(F.col("old.event_count").isNull(), "inserted")
        .when(~has_events, "deleted")
        .when(has_changed, "updated")
    )
    count_cols = []
    for total, name in zip(requestor.VOLUMES, ("placed", "cancelled", "failed")):
        count_cols.append(F.col(f"old.{total}").alias(f"old_{name}"))
        count_cols.append(F.when(has_events, apply_delta(total)).alias(f"new_{name}"))
    restated = joined.select(
        *requestor.KEY, change_type.alias("change_type"), *count_cols
    )
    return filter_not_null(restated, "change_type")


def _get_affected_order_history(
    events: DataFrame, arrivals: DataFrame, order_key: list[str], first_batch: int
) -> DataFrame:
    """Return the full history, with `batch_no`, of orders in batches from `first_batch` on."""
    staged = events.select(*EVENT_COLUMNS, F.lit(STAGED_BATCH_NO).alias("batch_no"))
    all_events = staged.unionByName(arrivals.select(*staged.columns))
    return prefilter_by_keys(
        all_events, arrivals.where(F.col("batch_no") >= first_batch), order_key
    )
