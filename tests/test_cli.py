"""Tests for the command-line interface."""

from datetime import datetime

import pytest

from lastleg.cli import build_parser, get_delivery_commands, main
from lastleg.registry import get_all_jobs
from tests.support import (
    make_event,
    make_df,
    to_sorted_rows,
    get_sample_data_dir,
    write_tables,
)


def test_help_lists_every_job():
    assert set(get_all_jobs()) <= set(
        build_parser(get_delivery_commands()).format_help().split()
    )


def test_job_that_writes_tables_requires_output_dir():
    with pytest.raises(SystemExit):
        main(["refresh_all_reports", "--input", "tables"])


def test_job_parameter_is_exposed_as_cli_option(spark, tmp_path):
    output_path = str(tmp_path / "open")
    options = [
        "--input",
        get_sample_data_dir("sf0.001"),
        "--save",
        output_path,
        "--as-of",
        "2023-09-01 06:00",
    ]
    main(["open_orders_as_of", *options])
    latest_event_time = max(
        order.last_event_at for order in spark.read.parquet(output_path).collect()
    )
    assert latest_event_time < datetime(2023, 9, 1, 6)


def test_publishes_both_reports_from_csv_files_and_catalog_table(spark, tmp_path):
    (tmp_path / "exports").mkdir()
    make_df(spark, [make_event("PendingAssignment")]).createOrReplaceTempView(
        "kept_so_far"
    )
    common_args = [
        "--input",
        write_tables(tmp_path / "input"),
        "--output",
        str(tmp_path / "warehouse"),
    ]
    common_args += ["--namespace", "nightly"]
    export_args = ["--exports", str(tmp_path / "exports")]
    (tmp_path / "exports/1.csv").write_text(
        "O1,M1,010001,C1,Delivered,2024-01-10 12:30:00"
    )
    main(
        [
            "load_and_publish_reports",
            *common_args,
            *export_args,
            "--source",
            "kept_so_far",
        ]
    )
    assert to_sorted_rows(
        spark.sql("SELECT time_to_deliver FROM nightly.delivery_statistics")
    ) == [(30,)]
    (tmp_path / "exports/2.csv").write_text(
        "O2,M1,010001,C1,Cancelled,2024-01-11 09:00:00"
    )
    main(["staging_load_csv", *common_args, *export_args])
    main(["refresh_all_reports", *common_args, "--source", "staging"])
    assert to_sorted_rows(
        spark.sql("SELECT cancellation_rate FROM nightly.requestor_statistics")
    ) == [(50,)]


def test_rejected_report_fails_command_and_preserves_published_version(spark, tmp_path):
    command = [
        "publish_report",
        "--report",
        "requestor_statistics",
        "--namespace",
        "strict",
    ]
    command += ["--output", str(tmp_path / "warehouse"), "--input"]
    main(
        [
            *command,
            write_tables(tmp_path / "good", delivery_events=[make_event("Accepted")]),
        ]
    )
    invalid_data_dir = write_tables(
        tmp_path / "bad",
        delivery_events=[make_event("Accepted", requestor_id="x" * 51)],
    )
    with pytest.raises(SystemExit, match="long_requestor"):
        main([*command, invalid_data_dir])
    assert to_sorted_rows(
        spark.sql("SELECT requestor_id FROM strict.requestor_statistics")
    ) == [("M1",)]
