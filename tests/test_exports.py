"""Tests for parsing and loading CSV exports. The malformed lines here are synthetic."""

import gzip
import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from lastleg.sources.exports import HEADER, classify_lines, read_exports, unpack_exports
from lastleg.sources.inputs import SCHEMAS
from lastleg.staging.intake import IngestionTable
from lastleg.staging.jobs import staging_load_csv
from lastleg.staging.log import StagedLog
from lastleg.streaming.jobs import stream_file_ingest
from lastleg.streaming.runner import TRIGGER_SETTING
from tests.support import assert_same_rows, make_df, to_sorted_rows, settings

TIME = "2024-02-29 23:59:59"
LINE_CLASSES = {
    "": "skipped",
    "\r": "skipped",
    HEADER + "\r": "skipped",
    f"a,b,c,d,e,{TIME}\r": "loaded",
    f",,,,,{TIME}.123456": "loaded",
    r'a,b,c,d,e,"\N"': "loaded",
    '"' + 'x,""' * 50_000 + f'",b,c,d,e,{TIME}': "loaded",
    " ": "bad_shape",
    f"a,b,c,d,{TIME}": "bad_shape",
    f"a,b,c,d,e,{TIME},": "bad_shape",
    f'a,b"b,c,d,e,{TIME}': "bad_shape",
    f'a, "b",c,d,e,{TIME}': "bad_shape",
    f'a,"b"",c,d,e,{TIME}': "bad_shape",
    rf'a,"b\"b",c,d,e,{TIME}': "bad_shape",
    f'a,b,c,d,e,"{TIME}"\r\r': "bad_shape",
    HEADER.lower(): "bad_time",
    "a,b,c,d,e,": "bad_time",
    f"a,b,c,d,e,{TIME}\r\r": "bad_time",
    f"a,b,c,d,e, {TIME}": "bad_time",
    f"a,b,c,d,e,{TIME}.": "bad_time",
    f"a,b,c,d,e,{TIME}.1234567": "bad_time",
    "a,b,c,d,e,2023-02-29 10:00:00": "bad_time",
    "a,b,c,d,e,2024-01-01 24:00:00": "bad_time",
    "a,b,c,d,e,2024-01-01 23:59:60": "bad_time",
    "a,b,c,d,e,2024-01-01T10:00:00": "bad_time",
    "a,b,c,d,e,2024-1-1 10:00:00": "bad_time",
}


def classify_raw_lines(spark, lines):
    return classify_lines(
        make_df(spark, [(line,) for line in lines], "line_text string")
    )


def test_line_classification(spark):
    classified_df = classify_raw_lines(spark, LINE_CLASSES).select(
        "line_text", "line_class"
    )
    assert dict(classified_df.collect()) == LINE_CLASSES


def test_values_are_unquoted_but_otherwise_unchanged(spark):
    (row,) = classify_raw_lines(
        spark, [rf' a\ ,"say ""hi"", 🛵","\N",,\\N,"{TIME}.5"']
    ).collect()
    event_time = datetime(2024, 2, 29, 23, 59, 59, 500_000)
    assert row[2:] == (" a\\ ", 'say "hi", 🛵', None, "", r"\\N", event_time)


def test_unpacked_exports_round_trip(spark, tmp_path):
    texts = ["\ufeff" + HEADER, "", "\r", "a\rb", " padded ", "🛵", "🛵"]
    lines = [
        (name, text)
        for name in ("hub 1+2%.csv", "north/é=3", "_4", "")
        for text in texts
    ]
    lines += [("दिल्ली_केंद्र_दैनिक_निर्यात" * 20, "\ufeffO1")]
    numbered_lines = [(i, name, i + 1, text) for i, (name, text) in enumerate(lines)]
    unpack_exports(
        make_df(spark, numbered_lines, SCHEMAS["event_file_lines"]),
        str(tmp_path / "files"),
    )
    assert_same_rows(
        read_exports(spark, str(tmp_path / "files")).drop("source_file"), lines
    )


@pytest.mark.parametrize(
    "job, table",
    [(staging_load_csv, "loaded_exports"), (stream_file_ingest, "streamed_exports")],
)
def test_each_file_is_ingested_exactly_once(spark, tmp_path, warehouse, job, table):
    exports_dir = tmp_path / "all exports"
    (exports_dir / "north").mkdir(parents=True)
    files = {
        "hub 1+2.csv": f"{HEADER}\r\nO1,M,1,,Accepted,{TIME}\r\nO1,M,1,,Accepted,{TIME}\r\n",
        "north/hub 1+2.csv": f"{HEADER}\nO2,M,1,\\N,Accepted,{TIME}\n\nO3;cut short",
    }
    for age_years, (name, text) in enumerate(files.items()):
        (exports_dir / name).write_bytes(text.encode())
        mtime = datetime(2024 - age_years, 1, 1).timestamp()
        os.utime(exports_dir / name, (mtime, mtime))
        job(spark, str(tmp_path), warehouse, exports=str(exports_dir))
    job(spark, str(tmp_path), warehouse, exports=str(exports_dir))

    ingestion_table = IngestionTable(warehouse, table)
    staged_df = StagedLog(warehouse).events().select("order_id", "partner_id")
    assert to_sorted_rows(staged_df) == [("O1", ""), ("O1", ""), ("O2", None)]
    assert to_sorted_rows(ingestion_table.quarantined()) == [
        ("north/hub 1+2.csv", "bad_shape", "O3;cut short")
    ]
    expected_audit = [
        ("hub 1+2.csv", 3, 1, 0, 0, 2, 2),
        ("north/hub 1+2.csv", 4, 2, 1, 0, 1, 0),
    ]
    assert_same_rows(ingestion_table.audit(), expected_audit)


def test_glob_treats_same_named_files_as_distinct_exports(spark, tmp_path):
    for hub in ("north", "south"):
        (tmp_path / hub).mkdir()
        (tmp_path / hub / "day.csv").write_text(HEADER)
    file_names_df = read_exports(spark, f"{tmp_path}/*/day.csv").select("file_name")
    assert to_sorted_rows(file_names_df) == [("north/day.csv",), ("south/day.csv",)]


def test_rerun_reads_only_new_files(spark, tmp_path, warehouse):
    exports_dir = tmp_path / "exports"
    line = f"O1,M,1,,Accepted,{TIME}".encode()
    exports_dir.mkdir()
    (exports_dir / "old.csv.gz").write_bytes(gzip.compress(line))
    staging_load_csv(spark, str(tmp_path), warehouse, str(exports_dir))
    (exports_dir / "old.csv.gz").write_bytes(b"no longer readable")
    (exports_dir / "new.csv").write_bytes(line)
    assert (
        staging_load_csv(spark, str(tmp_path), warehouse, str(exports_dir)).count() == 2
    )


def test_running_stream_ingests_files_as_they_arrive(spark, tmp_path, warehouse):
    exports_dir = tmp_path / "exports"
    ingestion_table = IngestionTable(warehouse, "streamed_exports")
    exports_dir.mkdir()
    with settings(spark, {TRIGGER_SETTING: "100 milliseconds"}), ThreadPoolExecutor(
        1
    ) as pool:
        stream_future = pool.submit(
            stream_file_ingest, spark, str(tmp_path), warehouse, str(exports_dir)
        )
        try:
            for batch_id in range(2):
                (tmp_path / "upload").write_text(f"O{batch_id},M,1,,Accepted,{TIME}")
                (tmp_path / "upload").rename(exports_dir / f"{batch_id}.csv")
                deadline = time.monotonic() + 120
                while not ingestion_table.loads.holds(batch_id):
                    assert time.monotonic() < deadline and not stream_future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
        assert stream_future.result().count() == 2
