"""Impute null and over-length ids from other events of the same order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import has_status
from lastleg.operators.groups import SkewAwareGroups
from lastleg.operators.joins import join_null_safe, lookup
from lastleg.operators.lineage import written
from lastleg.operators.windows import RunningTotal
from lastleg.plans.events import filter_not_null, filter_timeline_events
from lastleg.schema import EVENT_COLUMNS, ID_WIDTH, PENDING, PIN_WIDTH

WIDTHS = {"requestor_id": ID_WIDTH, "pin_code": PIN_WIDTH, "partner_id": ID_WIDTH}


def repair_keys(events: DataFrame) -> DataFrame:
    """Replace invalid ids with the order's nearest valid value in time, and add `repair_state`.

    Pending events have no partner, so their invalid partner ids become ''. The state is `unusable`
    if the event has no timestamp or still has an invalid id, and otherwise `repaired` or `sound`.
    """
    has_invalid_id = F.greatest(*map(_is_invalid_id, WIDTHS))
    joined = lookup(
        events, written(_find_nearest_valid_ids(events)), ["order_id", "event_time"]
    )
    replacements = {name: F.coalesce(f"donated_{name}", name) for name in WIDTHS}
    replacements["partner_id"] = F.when(has_status(PENDING), "").otherwise(
        replacements["partner_id"]
    )
    repaired = joined.withColumn("was_bad", has_invalid_id).withColumns(
        {
            name: F.when(_is_invalid_id(name), value).otherwise(F.col(name))
            for name, value in replacements.items()
        }
    )
    state = (
        F.when(
            F.col("event_time").isNull() | F.greatest(*map(_is_invalid_id, WIDTHS)),
            "unusable",
        )
        .when(F.col("was_bad"), "repaired")
        .otherwise("sound")
    )
    return repaired.select(*EVENT_COLUMNS, state.alias("repair_state"))


def _is_invalid_id(name: str) -> Column:
    return F.col(name).isNull() | (F.length(name) > WIDTHS[name])


def _find_nearest_valid_ids(events: DataFrame) -> DataFrame:
    """Find the nearest valid value, `donated_<column>`, per order and timestamp with an invalid id.

    Ties are broken by earliest timestamp, then by smallest value. Timestamps with a valid value
    (donors) are numbered in order, so the only candidates are the latest donor so far and the next.
    """
    timeline = filter_timeline_events(events).where(F.col("order_id") != "")
    orders_to_repair = written(
        timeline.where(F.greatest(*map(_is_invalid_id, WIDTHS)))
        .select("order_id")
        .distinct()
    )
    id_structs = [
        F.struct(
            F.lit(name).alias("column"),
            _is_invalid_id(name).alias("is_bad"),
            F.when(~_is_invalid_id(name) & (F.col(name) != ""), F.col(name)).alias(
                "value"
            ),
        )
        for name in WIDTHS
    ]
    values_by_time = written(
        join_null_safe(timeline, orders_to_repair, ["order_id"], "left_semi")
        .select("order_id", "event_time", F.inline(F.array(*id_structs)))
        .groupBy("order_id", "column", "event_time")
        .agg(F.bool_or("is_bad").alias("is_bad"), F.min("value").alias("value"))
    )
    groups = SkewAwareGroups.of(values_by_time, "order_id", "column").ordered_by(
        "event_time"
    )
    numbered = groups.with_windows(
        donor_no=RunningTotal(F.col("value").isNotNull())
    ).rows()
    join_keys = ["order_id", "column", "donor_no"]
    donors = filter_not_null(numbered, "value").select(
        *join_keys, "value", F.col("event_time").alias("given_at")
    )
    invalid_ids = (
        numbered.where("is_bad")
        .drop("value")
        .withColumn("donor_no", F.explode(F.array("donor_no", F.col("donor_no") + 1)))
    )
    sort_key = F.struct(
        F.abs(F.col("given_at") - F.col("event_time")), "given_at", "value"
    )
    nearest_values = [
        F.min(F.when(F.col("column") == name, sort_key))["value"].alias(
            f"donated_{name}"
        )
        for name in WIDTHS
    ]
    candidates = join_null_safe(invalid_ids, donors, join_keys, "inner")
    return candidates.groupBy("order_id", "event_time").agg(*nearest_values)
