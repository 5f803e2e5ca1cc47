"""Tests for write semantics and isolation in stored tables and published reports."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lastleg.reports import partner, requestor
from lastleg.reports.layout import PARTNER_REPORT, REQUESTOR_REPORT
from lastleg.reports.refresh import refresh_report_strict
from lastleg.reports.store import ReportValidationError, ReportTable
from lastleg.reports.updates import restate_partner_month
from lastleg.sources import tables
from lastleg.sources.files import create_text, read_text, get_shared_dir
from lastleg.sources.keyed import KeyedTable
from lastleg.sources.tables import Table
from lastleg.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_event, make_df, to_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"
FEBRUARY_TIMESTAMP = datetime(2024, 2, 5)


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = Table(spark, warehouse.path("pairs"), KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    failing_column = (
        F.when(F.col("id") == 7, F.raise_error("disk full")).otherwise(0).alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(8).select(F.lit("b").alias("key"), failing_column))
    assert_same_rows(table.read(), [("a", 1)])


def test_read_returns_snapshot_unaffected_by_later_writes(spark, warehouse):
    table = Table(spark, warehouse.path("pairs"), KEY_VALUE_SCHEMA)
    table.replace(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("value", F.lit(2)))
    assert (to_sorted_rows(snapshot_df), to_sorted_rows(table.read())) == (
        [("a", 1)],
        [("a", 2)],
    )
    assert_same_rows(spark.read.parquet(*table.unused_folders()), snapshot_df)


def test_batch_append_is_idempotent_even_after_compaction(spark, warehouse):
    table = Table(spark, warehouse.path("pairs"), KEY_VALUE_SCHEMA)
    for batch_id in (0, 0, 1):
        table.append(make_df(spark, [("a", batch_id)], KEY_VALUE_SCHEMA), batch_id)
    table.compact()
    table.append(make_df(spark, [("a", 1)], KEY_VALUE_SCHEMA), 1)
    assert to_sorted_rows(table.read()) == [("a", 0), ("a", 1)]
    assert len(table.current().folders) == 1


def test_automatic_compaction_preserves_upserts_and_deletes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_EVERY", 3)
    table = KeyedTable(spark, warehouse.path("pairs"), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    batches = [{"a": 1, None: 1, "": 1}, {None: 2, "a": 0}, {"b": 3}, {"a": 4, "": 0}]
    for batch_id, updates in enumerate(batches):
        table.upsert(
            make_df(spark, updates.items(), KEY_VALUE_SCHEMA),
            batch_id,
            delete_where=F.col("value") == 0,
        )
        expected = {key: value for key, value in (expected | updates).items() if value}
        assert_same_rows(table.read(), expected.items())
    assert len(table.versions.current().folders) == 2


def test_commit_file_cannot_be_overwritten(spark, warehouse):
    create_text(spark, warehouse.path("1.json"), "first")
    with pytest.raises(FileExistsError):
        create_text(spark, warehouse.path("1.json"), "second")
    assert read_text(spark, warehouse.path("1.json")) == "first"


def test_relative_warehouse_path_resolves_to_absolute(spark):
    assert Warehouse(spark, "reports").root == f"file:{Path.cwd()}/reports"


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"


def test_invalid_rows_are_quarantined_with_all_reject_reasons(spark, warehouse):
    events = [
        make_event("Accepted", partner_id="🛵" * 50),
        make_event("Accepted", partner_id=""),
        make_event("Accepted", partner_id=None, pin_code="01234567890"),
        make_event("Accepted", partner_id="x" * 51, event_time=None),
    ]
    report = ReportTable(warehouse, PARTNER_REPORT)
    report.publish(partner.partner_rows(make_df(spark, events)))
    assert_same_rows(report.read().select("partner_id"), [("",), ("🛵" * 50,)])
    assert_same_rows(
        report.rejected().select("reject_reason"),
        [("null_partner,long_pin",), ("null_month,long_partner",)],
    )


def test_rows_with_overflowing_mean_are_quarantined(spark, warehouse):
    events = [
        make_event("PendingAssignment", event_time=datetime(1753, 1, 1)),
        make_event("Accepted"),
    ]
    events += [make_event("Accepted", order_id="O2", partner_id="C2")]
    report = ReportTable(warehouse, PARTNER_REPORT)
    report.publish(partner.partner_rows(make_df(spark, events)))
    assert to_sorted_rows(report.read().select("partner_id", "time_to_accept")) == [
        ("C2", None)
    ]
    assert (
        to_sorted_rows(report.rejected().select("reject_reason"))
        == [("oversized_time_to_accept",)] * 2
    )


def test_duplicate_keys_are_rejected_and_missing_columns_use_defaults(spark, warehouse):
    keys = [("M1", 1, 2024), ("M1", 1, 2024), ("M2", 1, 2024)]
    report = ReportTable(warehouse, REQUESTOR_REPORT)
    report.publish(
        make_df(
            spark, keys, "requestor_id string, month_of_order int, year_of_order int"
        )
    )
    assert to_sorted_rows(report.read()) == [
        ("M2", 1, 2024, 0, 0, 0, 0, 0, 0, None, None)
    ]
    assert (
        to_sorted_rows(report.rejected().select("reject_reason"))
        == [("duplicate_key",)] * 2
    )


def test_catalog_table_stays_in_sync_when_refresh_drops_a_month(spark, warehouse):
    report = ReportTable(warehouse, REQUESTOR_REPORT)
    two_month_events = [
        make_event("Accepted"),
        make_event("Accepted", event_time=FEBRUARY_TIMESTAMP),
    ]
    for events in (
        two_month_events,
        [make_event("Cancelled", event_time=FEBRUARY_TIMESTAMP)],
        [],
    ):
        events_df = make_df(spark, events)
        report.publish(requestor.requestor_rows(events_df))
        catalog_df = spark.table(report.catalog_name)
        assert catalog_df.dtypes == requestor.requestor_report(events_df).dtypes
        assert_same_rows(catalog_df, requestor.requestor_report(events_df))
    ddl = spark.sql(f"SHOW CREATE TABLE {report.catalog_name}_files").first()[0]
    assert "avg_time_to_deliver DECIMAL(10,2) DEFAULT 0.00" in ddl


def test_failed_strict_refresh_preserves_previous_report(spark, warehouse):
    report = ReportTable(warehouse, PARTNER_REPORT)
    valid_df = make_df(spark, [make_event("Accepted")])
    invalid_df = make_df(
        spark, [make_event("Delivered"), make_event("Delivered", partner_id=None)]
    )
    refresh_report_strict(report, valid_df)
    with pytest.raises(ReportValidationError, match="1 of 2 rows break null_partner"):
        refresh_report_strict(report, invalid_df)
    with pytest.raises(ReportValidationError, match="1 of 2 rows break null_partner"):
        report.publish_strictly(partner.partner_rows(invalid_df))
    assert_same_rows(report.read(), partner.partner_report(valid_df))


def test_restating_a_month_preserves_files_and_rejected_rows_of_other_months(
    spark, warehouse
):
    report = ReportTable(warehouse, PARTNER_REPORT)
    january_events = [
        make_event("PendingAssignment"),
        make_event("Dropped", pin_code=None),
    ]
    report.publish(partner.partner_rows(make_df(spark, january_events)))
    january_files = set(report.read().inputFiles())
    events_df = make_df(
        spark, [*january_events, make_event("Accepted", event_time=FEBRUARY_TIMESTAMP)]
    )
    for _ in range(2):
        restate_partner_month(report, events_df, date(2024, 2, 1))
        means_df = report.read().select("month_of_order", "time_to_accept")
        assert to_sorted_rows(means_df) == [(1, None), (2, 36_720)]
        assert january_files < set(report.read().inputFiles())
        assert report.rejected().count() == 1
