"""Tests for scan, shuffle and write costs across all Spark jobs in a run, not just the last."""

import os
import re
from datetime import timedelta
from pathlib import Path

import pytest

from lastleg.operators import groups
from lastleg.operators.groups import SkewAwareGroups
from lastleg.registry import get_all_jobs
from lastleg.sources import tables
from lastleg.sources.tables import Table
from tests.support import (
    NOON,
    add_file,
    arrivals,
    assert_meets_specification,
    make_event,
    plans_run,
    settings,
    write_tables,
)

JOBS = get_all_jobs()
HISTORY = [
    make_event(
        status,
        3000 * n + minutes,
        order_id=f"O{n}",
        requestor_id=f"M{n}",
        partner_id=f"C{n}",
    )
    for n in range(100)
    for minutes, status in enumerate(["PendingAssignment", "Accepted"])
]
FEED = arrivals(
    [HISTORY[1], HISTORY[1]._replace(status="Delivered")],
    [HISTORY[-1]._replace(status="")],
)


@pytest.mark.parametrize("heavy_id", [None, "placeholder"])
def test_delivery_statistics_scans_events_once_and_order_ids_once(
    spark, tmp_path, split_early, heavy_id
):
    events = HISTORY + [row._replace(order_id=heavy_id) for row in HISTORY]
    data_dir = write_tables(tmp_path, delivery_events=events)
    with plans_run(spark) as plans:
        assert_meets_specification(
            JOBS["delivery_statistics"](spark, data_dir),
            "delivery_statistics",
            data_dir,
        )
    scan_plans = [plan for plan in plans if "delivery_events.parquet" in plan]
    uncached_plans = [plan for plan in scan_plans if "InMemoryTableScan" not in plan]
    assert [
        plan.split("== Initial Plan ==")[0].count("Scan parquet")
        for plan in uncached_plans
    ] == [1]
    assert not any(
        "pin_code" in plan for plan in scan_plans if plan not in uncached_plans
    )


def test_slices_scale_with_hot_key_rows_without_broadcast(
    spark, split_early, monkeypatch
):
    monkeypatch.setattr(groups, "ALWAYS_HEAVY_ROWS", 100)
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", 0)
    skewed_df = spark.range(50_000).selectExpr("if(id < 500, 0, id) AS key", "id")
    unsplit_df, slices_df = (
        SkewAwareGroups.of(skewed_df, "key").ordered_by("id").to_arrays("ids", "id")
    )
    sizes = [len(row.ids) for row in slices_df.collect()]
    assert (
        (unsplit_df.count(), sum(sizes)) == (49_500, 500)
        and len(sizes) <= 20
        and max(sizes) <= 100
    )


@pytest.mark.parametrize("name", ["staging_merge_arrivals", "order_milestones_upsert"])
def test_incremental_batch_does_not_shuffle_or_rewrite_target_table(
    spark, tmp_path, warehouse, name
):
    data_dir = write_tables(tmp_path / "input", delivery_events=HISTORY)
    initial_files = set(JOBS[name](spark, data_dir, warehouse).inputFiles())
    add_file(data_dir, "event_arrivals", FEED)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}), plans_run(
        spark
    ) as plans:
        result_df = JOBS[name](spark, data_dir, warehouse)
        assert_meets_specification(result_df, name, data_dir)
    join_or_agg_plans = [
        plan
        for plan in plans
        if "Bucketed:" in plan and re.search("Join|Aggregate", plan)
    ]
    assert join_or_agg_plans and not any(
        "Bucketed: false" in plan for plan in join_or_agg_plans
    )
    assert initial_files <= set(result_df.inputFiles())


@pytest.mark.parametrize(
    "name",
    [
        "stream_requestor_rates",
        "stream_partner_status_counts",
        "stream_acceptance_timeouts",
    ],
)
@pytest.mark.parametrize("files, per_month, max_folders", [(9, 3, 4), (20, 9, 5)])
def test_micro_batch_cost_does_not_grow_with_history(
    spark, tmp_path, warehouse, monkeypatch, name, files, per_month, max_folders
):
    """A month spanning two compaction ranges keeps a folder in each until next-tier compaction."""
    data_dir = write_tables(tmp_path / "input")
    original_scan = Table.scan
    folder_counts = []
    for file_no in range(files):
        event_time = NOON + timedelta(days=31 * (file_no // per_month))
        events = [
            make_event(
                "PendingAssignment", order_id=f"O{file_no}", event_time=event_time
            )
        ]
        events += [make_event("Accepted", order_id="other", event_time=event_time)]
        add_file(data_dir, "delivery_events", events)
        add_file(data_dir, "event_arrivals", arrivals(events))
    for path in Path(data_dir).glob("*/part-*.parquet"):
        os.utime(path, (0, 1_700_000_000 + int(path.stem.removeprefix("part-"))))
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    monkeypatch.setattr(
        "lastleg.sources.inputs.STREAM_OPTIONS", {"maxFilesPerTrigger": "1"}
    )
    monkeypatch.setattr(
        Table,
        "scan",
        lambda table, folders: folder_counts.append(len(folders))
        or original_scan(table, folders),
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert_meets_specification(
            JOBS[name](spark, data_dir, warehouse), name, data_dir
        )
    *folders_per_batch, folders_in_use = folder_counts
    assert max(folders_per_batch) <= 6 and folders_in_use <= max_folders
