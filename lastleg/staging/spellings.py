"""Detect values that differ only in case or accents.

Everything else in this package compares text exactly. Many databases don't: under their default
collation `Café` and `CAFE` are one merchant. `reports.case_blind` reproduces the results of such
a database; this module lists the spelling variants that cause the difference.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.events import event_count, normalize_status
from lastleg.operators.groups import SkewAwareGroups
from lastleg.operators.lineage import written
from lastleg.schema import CASE_INSENSITIVE_COLLATION, TEXT_COLUMNS


def find_variants(events: DataFrame) -> DataFrame:
    """Return each text column's variant spellings with their `standard` form and event count.

    The standard is the canonical spelling for a known status, and otherwise the most frequent one,
    with ties broken by the smallest value. Spaces and punctuation remain significant.
    """
    unpivoted = events.select(*TEXT_COLUMNS).unpivot(
        [], None, "column_name", "spelling"
    )
    by_spelling = unpivoted.where(F.col("spelling").isNotNull()).groupBy(
        "column_name", "spelling"
    )
    collated = F.collate("spelling", CASE_INSENSITIVE_COLLATION)
    spellings = written(by_spelling.agg(event_count())).withColumn("blind", collated)
    sort_key = F.struct(-F.col("event_count"), "spelling")
    groups = SkewAwareGroups.of(spellings, "column_name", "blind").with_aggregates(
        best=F.min(sort_key)
    )
    known_status = F.when(
        F.col("column_name") == "status", normalize_status("spelling")
    )
    standard = F.coalesce(known_status, "best.spelling").alias("standard")
    mappings = groups.rows().select("column_name", "spelling", standard, "event_count")
    return mappings.where(F.col("spelling") != F.col("standard"))
