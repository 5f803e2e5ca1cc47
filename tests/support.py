"""Test helpers for building small input tables and comparing DataFrames with DuckDB results."""

import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from io import StringIO
from pathlib import Path
from typing import NamedTuple
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lastleg.schema import EVENT_SCHEMA, STATUS_TOTALS
from lastleg.sources.inputs import SCHEMAS
from lastleg.specs import load_specification

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

STATUSES = list(STATUS_TOTALS.values())
HAPPY_PATH = STATUSES[:8]
LOOKUP_TABLES = {
    "status_codes": [(status, code) for code, status in enumerate(STATUSES, start=1)],
    "status_moves": [
        *zip(HAPPY_PATH, HAPPY_PATH[1:]),
        ("PendingAssignment", "Cancelled"),
        ("Accepted", "Dropped"),
        ("HeadingforPickup", "Dropped"),
        ("Dropped", "PendingAssignment"),
        ("ArrivedatPickup", "DelayedatPickup"),
        ("DelayedatPickup", "DelayedatPickup"),
        ("DelayedatPickup", "PickedUp"),
        ("ArrivedatDoorStep", "DeliveryFailed"),
        ("DeliveryFailed", "OutforDelivery"),
        ("DeliveryFailed", "ReturningtoStore"),
        ("ReturningtoStore", "Returned"),
        ("Delivered", "PendingAssignment"),
        ("Cancelled", "PendingAssignment"),
    ],
    "pin_areas": [
        ("010001", "Ashgrove", "North", 4.5, 20),
        ("010002", "Ashgrove", "North", None, 45),
        ("011001", "Birchfield", "North", 0.0, None),
        ("520001", "Cedarford", "South", 12.0, 30),
        ("520002", "Cedarford", "South", 3.0, 30),
    ],
}

NOON = datetime(2024, 1, 10, 12)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
DAY = 24 * 60


class Event(NamedTuple):
    order_id: str | None = "O1"
    requestor_id: str | None = "M1"
    pin_code: str | None = "010001"
    partner_id: str | None = "C1"
    status: str | None = "Delivered"
    event_time: datetime | None = NOON


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def make_event(status: str | None, minutes: float = 0, **overrides) -> Event:
    """Create an event timestamped `minutes` after noon."""
    return Event(status=status, event_time=at(minutes))._replace(**overrides)


def make_delivered_order(order_id: str, minutes: float, **overrides) -> list[Event]:
    """Create the events for an order placed at noon and delivered `minutes` later."""
    delivered = make_event("Delivered", minutes, order_id=order_id, **overrides)
    placed = delivered._replace(
        status="PendingAssignment", partner_id="", event_time=NOON
    )
    return [placed, delivered]


def arrivals(*batches: Sequence[Event]) -> list[tuple]:
    """Build `event_arrivals` rows from event batches, numbering the batches from 1."""
    batched_events = [
        (batch_no, event)
        for batch_no, batch in enumerate(batches, start=1)
        for event in batch
    ]
    return [
        (i, batch_no, NOON + timedelta(days=batch_no), *event)
        for i, (batch_no, event) in enumerate(batched_events)
    ]


def get_sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample data sets")
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def make_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    columns = list(zip(*rows)) or [[] for _ in fields]
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = EVENT_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_file(data_dir: Path | str, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append a Parquet part file to an input table."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_no = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(rows, SCHEMAS[table_name]),
        table_dir / f"part-{part_no}.parquet",
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables. Omitted tables use the default lookup rows, if any, or are empty."""
    for table_name in SCHEMAS:
        add_file(
            data_dir,
            table_name,
            tables.get(table_name, LOOKUP_TABLES.get(table_name, [])),
        )
    return str(data_dir)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table_name} AS FROM '{file_pattern}'")
    return connection


def to_sorted_rows(data: DataFrame | Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values so rounding cannot affect the order."""
    rows = data.collect() if isinstance(data, DataFrame) else data

    def get_sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    return sorted(map(tuple, rows), key=lambda row: repr(get_sort_key(row)))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    expected_rows = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in to_sorted_rows(expected)
    ]
    assert to_sorted_rows(actual) == expected_rows


def run_specification(job_name: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a job's SQL specification in DuckDB and return the column names and rows."""
    connection = connect_duckdb(data_dir)
    result = connection.sql(load_specification(job_name))
    return result.columns, result.fetchall()


def assert_meets_specification(
    actual_df: DataFrame, job_name: str, data_dir: str
) -> None:
    expected_columns, expected_rows = run_specification(job_name, data_dir)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df, expected_rows)


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final plan after adaptive query execution (AQE)."""
    df.collect()
    return get_query_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def plans_run(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the plan of each query run in the block."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        store = spark._jsparkSession.sharedState().statusStore()
        executions = store.executionsList(max(store.executionsCount() - 100, 0), 100)
        return [executions.apply(i) for i in range(executions.size())]

    plans = []
    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]


@contextmanager
def rows_shuffled(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the block's shuffle record counts per stage."""
    sc = spark.sparkContext
    job_group_id = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = {
        stage_id
        for job in jobs
        for stage_id in job.stageIds
        if tracker.getStageInfo(stage_id)
    }
    counts += [
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    ]


def reference_greedy_matching(edges: Iterable[tuple]) -> list[tuple]:
    matches = []
    for left, right, weight in sorted(edges, key=lambda edge: (-edge[2], *edge)):
        if all(left != match[0] and right != match[1] for match in matches):
            matches.append((left, right, weight))
    return matches
