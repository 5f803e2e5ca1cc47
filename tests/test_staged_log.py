"""Tests that the staging table is initialized, archived and aggregated without shuffling events."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lastleg.sources.catalog import BUCKETS_SETTING, MAX_OPEN_FILES, BucketedTable
from lastleg.sources.inputs import SCHEMAS
from lastleg.staging.jobs import staging_archive_old_orders
from lastleg.staging.log import StagedLog
from tests.support import (
    HAPPY_PATH,
    arrivals,
    assert_meets_specification,
    assert_same_rows,
    make_event,
    make_df,
    rows_shuffled,
    settings,
    write_tables,
)

EVENTS = [
    make_event(status, minutes - 100 * n, order_id=f"O{n}")
    for n in range(300)
    for minutes, status in enumerate(HAPPY_PATH)
]
BOUNDARY_EVENTS = [
    make_event("Returned", order_id="O299"),
    make_event("", order_id="O298", event_time=None),
]


def test_archiving_shuffles_orders_but_not_their_events(spark, tmp_path):
    data_dir = write_tables(tmp_path, delivery_events=EVENTS + BOUNDARY_EVENTS)
    no_broadcast_conf = settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1, BUCKETS_SETTING: 8}
    )
    with no_broadcast_conf, rows_shuffled(spark) as shuffle_counts:
        summary_df = staging_archive_old_orders(spark, data_dir)
        assert_meets_specification(summary_df, "staging_archive_old_orders", data_dir)
    assert 0 < max(shuffle_counts) < len(EVENTS) / 4


@pytest.mark.parametrize("buckets", [3, MAX_OPEN_FILES])
def test_merge_deduplicates_against_archived_events(spark, warehouse, buckets):
    staged_log = StagedLog(warehouse)
    new_event = make_event("Dropped", order_id="O299")
    with settings(spark, {BUCKETS_SETTING: buckets}):
        staged_log.start_from(make_df(spark, EVENTS + BOUNDARY_EVENTS))
    staged_log.archive(datetime(2024, 1, 1))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        staged_log.merge(
            make_df(
                spark,
                arrivals([*EVENTS, *BOUNDARY_EVENTS, new_event]),
                SCHEMAS["event_arrivals"],
            )
        )
    assert_same_rows(staged_log.events(), [*EVENTS, *BOUNDARY_EVENTS, new_event])


def test_merge_into_table_bucketed_by_event_hash_creates_no_duplicates(
    spark, warehouse
):
    metadata_columns = {
        "store_name": F.lit("staging"),
        "event_hash": F.xxhash64("order_id", "status"),
    }
    existing_df = make_df(spark, EVENTS).withColumns(metadata_columns)
    new_event = make_event("Dropped")
    table = BucketedTable(
        warehouse, "staged_log", existing_df.schema, "event_hash", F.lit("staging")
    )
    table.replace(existing_df)
    staged_log = StagedLog(warehouse)
    staged_log.merge(
        make_df(spark, arrivals([*EVENTS, new_event]), SCHEMAS["event_arrivals"])
    )
    assert_same_rows(staged_log.events(), [*EVENTS, new_event])
