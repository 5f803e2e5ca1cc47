"""Line-level ingestion of CSV exports, with a quarantine and per-file audit counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.functions.columns import sum_columns
from lastleg.schema import EVENT_COLUMNS, EVENT_SCHEMA
from lastleg.sources.exports import (
    BAD_SHAPE,
    BAD_TIME,
    LINE_CLASSES,
    LOADED,
    classify_lines,
    list_exports,
    read_exports,
)
from lastleg.sources.tables import PartitionedTable, Table, unchanged
from lastleg.sources.warehouse import Warehouse

FILE_SCHEMA = "source_file string, file_name string"
LINE_SCHEMA = f"{EVENT_SCHEMA}, {FILE_SCHEMA}, line_class string, line_text string, load_no bigint"
AUDIT_COUNTS = (
    "line_count",
    *(f"{name}_lines" for name in LINE_CLASSES),
    "blank_partner_lines",
)


class IngestionTable:
    """Lines parsed once and partitioned by class, so events and quarantine commit atomically."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.name = name
        self.lines = PartitionedTable(
            warehouse.spark,
            warehouse.path(f"{name}/lines"),
            LINE_SCHEMA,
            part=F.col("line_class"),
        )
        counts_schema = ", ".join(f"{column} bigint" for column in AUDIT_COUNTS)
        self.loads = Table(
            warehouse.spark,
            warehouse.path(f"{name}/loads"),
            f"{FILE_SCHEMA}, {counts_schema}",
        )

    def load_count(self) -> int:
        """Return the number of loads so far. Loads are numbered from 0, and each is one commit."""
        last_batch = self.lines.current().batch
        return 0 if last_batch is None else last_batch + 1

    def staged(self, first_load: int = 0) -> DataFrame:
        """Return the valid events from load `first_load` onwards."""
        load_filter = (F.col("line_class") == LOADED) & (F.col("load_no") >= first_load)
        return (
            self.lines.read_since(first_load).where(load_filter).select(*EVENT_COLUMNS)
        )

    def quarantined(self) -> DataFrame:
        """Return the raw malformed lines with their file name and rejection reason."""
        malformed = self.lines.read_parts([BAD_SHAPE, BAD_TIME])
        return malformed.select(
            "file_name", F.col("line_class").alias("reason"), "line_text"
        )

    def audit(self) -> DataFrame:
        """Return each file's line counts by class."""
        return self.loads.read().groupBy("file_name").agg(*sum_columns(*AUDIT_COUNTS))

    def load_new_files(self, export_dir: str) -> None:
        """Load the new files in `export_dir` without opening those already ingested."""
        spark = self.lines.spark
        load_no = self.load_count()
        if load_no == 0:
            self.load(read_exports(spark, export_dir), load_no)
            return
        self._audit_load(load_no - 1)
        new_files = list_exports(spark, export_dir).join(
            self.loads.read(), "source_file", "left_anti"
        )
        # Safe to collect: this is a subset of the file listing that Spark already holds.
        if paths := [row.address for row in new_files.collect()]:
            self.load(read_exports(spark, export_dir, paths), load_no)

    def load(self, lines: DataFrame, load_no: int) -> None:
        """Write one numbered load idempotently. A retry only completes the unfinished steps."""
        malformed_text = F.when(
            F.col("line_class").isin(BAD_SHAPE, BAD_TIME), F.col("line_text")
        )
        load_columns = {"line_text": malformed_text, "load_no": F.lit(load_no)}
        self.lines.append(
            classify_lines(lines).withColumns(load_columns), load_no, merge=unchanged
        )
        self._audit_load(load_no)

    def _audit_load(self, load_no: int) -> None:
        lines = self.lines.read_since(load_no).where(F.col("load_no") == load_no)
        counts = lines.groupBy("source_file", "file_name").agg(
            F.count("*").alias("line_count"),
            *(
                F.count_if(F.col("line_class") == c).alias(f"{c}_lines")
                for c in LINE_CLASSES
            ),
            F.count_if(F.col("partner_id") == "").alias("blank_partner_lines"),
        )
        self.loads.append(counts, load_no, merge=unchanged)
