"""Recommend new partners to each requestor.

Couriers work locally and turnover is high, so a requestor's next new partner is most likely one
who is currently active nearby. A partner's score is its highest share of recent deliveries across
three areas: the requestor's most frequent PIN, that PIN's postal zone and the whole network.

Partners are ranked once per area to avoid a cross join of requestors and partners. For a requestor
with k existing partners, the top n new ones must be in the first k + n, which are joined by rank.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import commonest, sum_columns
from lastleg.functions.times import calendar_day, timestamp_literal
from lastleg.operators.groups import SkewAwareGroups
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import checkpoint, written
from lastleg.operators.ranking import top_n_per_group
from lastleg.operators.windows import position
from lastleg.plans.events import filter_not_null
from lastleg.plans.ties import filter_identified_deliveries

HALF_LIFE_DAYS = 14

# PINs that share their first three digits are served by one sorting office.
ZONE_DIGITS = 3

# Use integer weights so that sums, and therefore ties, don't depend on row order.
FULL_WEIGHT = 1_000_000


def recommend_partners(
    events: DataFrame, cutoff: datetime, top_n: int = 5
) -> DataFrame:
    """Return each requestor's `top_n` partners that had not delivered for it before the cutoff."""
    age_days = F.datediff(
        calendar_day(timestamp_literal(cutoff)), calendar_day("event_time")
    )
    weight = F.ceil(FULL_WEIGHT * F.pow(0.5, age_days / HALF_LIFE_DAYS)) + 1
    history = written(
        filter_identified_deliveries(events)
        .where(F.col("event_time") < timestamp_literal(cutoff))
        .groupBy("requestor_id", "partner_id", "pin_code")
        .agg(F.count("*").alias("deliveries"), F.sum(weight).alias("weight"))
    )
    primary_pins = (
        history.groupBy("requestor_id", "pin_code")
        .agg(*sum_columns("deliveries"))
        .groupBy("requestor_id")
        .agg(
            commonest("pin_code", "deliveries", F.col("pin_code").isNotNull()).alias(
                "pin_code"
            )
        )
    )
    existing_pairs = checkpoint(history.select("requestor_id", "partner_id").distinct())
    positions = lookup(
        _positions_to_fetch(existing_pairs, top_n), primary_pins, ["requestor_id"]
    )
    rankings = _rank_partners_by_area(history)
    area_candidates = lookup(
        positions.withColumn("area", _explode_areas()), rankings, ["area", "position"]
    )
    candidates = (
        filter_not_null(area_candidates, "partner_id")
        .groupBy("requestor_id", "partner_id")
        .agg(F.max("score").alias("score"))
        .join(existing_pairs, ["requestor_id", "partner_id"], "left_anti")
    )
    top_partners = top_n_per_group(
        candidates, ["requestor_id"], [F.desc("score"), "partner_id"], top_n
    )
    return top_partners.select("requestor_id", "rank_no", "partner_id", "score")


def _explode_areas() -> Column:
    """Explode into PIN, zone and network rows. A null PIN produces only the network row."""
    pin = F.col("pin_code")
    zone = F.left(pin, F.lit(ZONE_DIGITS))
    areas = F.array(
        F.concat(F.lit("pin "), pin), F.concat(F.lit("zone "), zone), F.lit("network")
    )
    return F.explode(F.array_compact(areas))


def _rank_partners_by_area(history: DataFrame) -> DataFrame:
    weights = (
        history.withColumn("area", _explode_areas())
        .groupBy("area", "partner_id")
        .agg(*sum_columns("weight"))
    )
    ranked = (
        SkewAwareGroups.of(checkpoint(weights), "area")
        .with_aggregates(total=F.sum("weight"))
        .ordered_by(-F.col("weight"), "partner_id")
        .with_windows(position=position())
    )
    score = (F.col("weight") / F.col("total")).alias("score")
    return ranked.rows().select("area", "position", "partner_id", score)


def _positions_to_fetch(existing_pairs: DataFrame, top_n: int) -> DataFrame:
    """Generate positions 1 to `top_n` + k for each requestor with k existing partners."""
    sorted_groups = SkewAwareGroups.of(existing_pairs, "requestor_id").ordered_by(
        "partner_id"
    )
    numbered = sorted_groups.with_windows(number=position())
    row_num = F.col("number")
    positions = F.sequence(
        F.when(row_num == 1, 1).otherwise(row_num + top_n), row_num + top_n
    )
    return numbered.rows().select(
        "requestor_id", F.explode(positions).alias("position")
    )
