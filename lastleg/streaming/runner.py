"""Write streams to persisted tables with exactly-once semantics."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from lastleg.sources.keyed import KeyedTable, SummaryTable
from lastleg.sources.tables import Table
from lastleg.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, int], None]

# Set to an interval such as "30 seconds" to keep streams running instead of returning.
TRIGGER_SETTING = "spark.lastleg.streamTrigger"

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_stream(
    stream: DataFrame, warehouse: Warehouse, name: str, write_batch: BatchWriter
) -> None:
    """Pass all input since the last checkpoint to `write_batch` in micro-batches.

    Blocks until the available input is processed or, if `TRIGGER_SETTING` is set, the query stops.
    `write_batch` receives each micro-batch's updated rows and batch id. On restart, Spark replays
    the unfinished micro-batch with the same id, and tables that already committed it skip it.
    """
    interval = stream.sparkSession.conf.get(TRIGGER_SETTING, None)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with _state_settings(stream.sparkSession):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", warehouse.path(f"{name}/stream"))
            .trigger(**trigger)
            .foreachBatch(write_batch)
            .start()
        )
    query.awaitTermination()


def upsert_stream(
    stream: DataFrame, warehouse: Warehouse, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregation's updated rows into a table and return its contents."""
    table = KeyedTable(warehouse.spark, warehouse.path(name), stream.schema, keys)
    run_stream(stream, warehouse, name, skip_committed_batches(table, table.upsert))
    return table.read()


def skip_committed_batches(
    table: Table | KeyedTable | SummaryTable, write_batch: BatchWriter
) -> BatchWriter:
    """Wrap `write_batch` to skip committed micro-batches while still updating streaming state."""

    def write_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_id)

    return write_if_uncommitted


@contextmanager
def _state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs; a query copies them at startup."""
    unset_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
