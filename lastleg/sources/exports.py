"""Read raw CSV exports of the event log and classify each line.

Spark's CSV reader is unsuitable: it converts an empty partner ID to null, repairs malformed quotes
instead of reporting them and silently drops empty lines. Files are read as text, which splits large
files across tasks, and each line is parsed with built-in string functions.
"""

import re
from collections.abc import Sequence
from itertools import takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lastleg.schema import EVENT_COLUMNS, TEXT_COLUMNS
from lastleg.sources.files import create_text, exists, qualify_path, read_text
from lastleg.sources.inputs import STREAM_OPTIONS, read_export_lines
from lastleg.sources.warehouse import Warehouse

# CSV export format.
HEADER = "OrderID,OrderRequestorID,PINCode,PartnerID,Status,Timestamp"
NULL_MARKER = r"\N"
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
LINE_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN}){{5}}\z"
TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,6})?\z"

# Possible values of `line_class`.
SKIPPED, BAD_SHAPE, BAD_TIME, LOADED = LINE_CLASSES = (
    "skipped",
    "bad_shape",
    "bad_time",
    "loaded",
)

# An export is a file identified by its relative path. Exports stored as a table are unpacked to a
# bundle instead: a directory of part files with each line prefixed by its export name and a space.
# This supports any file name and stops the reader from stripping a line's byte order mark at the
# start of a file. Gzipped part files aren't splittable (one task each), so they are kept small.
_BUNDLE = "exports.bundle"
_LINES_PER_PART = 250_000
_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def list_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """List each file's relative path (`source_file`) and URI (`address`) without opening it."""
    files = spark.read.options(**_READ_OPTIONS).format("binaryFile").load(export_dir)
    return files.select(
        _source_file(spark, export_dir), F.col("_metadata.file_path").alias("address")
    )


def read_exports(
    spark: SparkSession, export_dir: str, file_uris: Sequence[str] | None = None
) -> DataFrame:
    """Read `source_file`, `file_name` and `line_text` per line, limited to `file_uris` if given."""
    raw_lines = spark.read.options(**_READ_OPTIONS).format("text").load(export_dir)
    if file_uris is not None:
        raw_lines = raw_lines.where(F.col("_metadata.file_path").isin(file_uris))
    return _with_file_names(raw_lines, export_dir)


def stream_exports(spark: SparkSession, export_dir: str) -> DataFrame:
    """Stream new export files as they arrive, with the same columns as `read_exports`."""
    reader = spark.readStream.options(**_READ_OPTIONS, **STREAM_OPTIONS)
    return _with_file_names(reader.format("text").load(export_dir), export_dir)


def unpack_exports(lines: DataFrame, export_dir: str) -> None:
    """Write a table of export lines to a new directory as a bundle."""
    prefixed_lines = lines.select(
        F.concat_ws(" ", F.url_encode("file_name"), "line_text")
    )
    writer = prefixed_lines.write.option("maxRecordsPerFile", _LINES_PER_PART)
    writer.text(f"{export_dir}/{_BUNDLE}", compression="gzip", lineSep="\n")


def ensure_export_dir(warehouse: Warehouse, data_dir: str) -> str:
    """Unpack the input export lines to files once per warehouse and return their directory."""
    spark = warehouse.spark
    base_dir = warehouse.path("unpacked_exports")
    success_marker = f"{base_dir}/finished"
    if not exists(spark, success_marker):
        attempt_id = uuid4().hex
        unpack_exports(read_export_lines(spark, data_dir), f"{base_dir}/{attempt_id}")
        create_text(spark, success_marker, attempt_id)
    return f"{base_dir}/{read_text(spark, success_marker)}"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add `line_class` and the six event columns, which are populated only for loaded lines."""
    text, fields = F.col("_text"), F.col("_fields")
    raw_line = F.col("line_text")
    stripped_line = F.when(
        raw_line.endswith("\r"), F.left(raw_line, F.length(raw_line) - 1)
    ).otherwise(raw_line)
    with_fields = lines.withColumn("_text", stripped_line).withColumn(
        "_fields", _fields(text)
    )

    raw_timestamp = fields[len(TEXT_COLUMNS)]
    with_event_time = with_fields.withColumn(
        "event_time",
        F.when(
            raw_timestamp.rlike(TIMESTAMP_PATTERN),
            raw_timestamp.try_cast("timestamp_ntz"),
        ),
    )
    line_class = (
        F.when(text.isin("", HEADER), SKIPPED)
        .when(fields.isNull(), BAD_SHAPE)
        .when(F.col("event_time").isNull() & (raw_timestamp != NULL_MARKER), BAD_TIME)
        .otherwise(LOADED)
    )
    parsed_columns = {
        name: F.when(
            (F.col("line_class") == LOADED) & (fields[i] != NULL_MARKER), fields[i]
        )
        for i, name in enumerate(TEXT_COLUMNS)
    }
    classified = with_event_time.withColumn("line_class", line_class).withColumns(
        parsed_columns
    )
    return classified.select(*lines.columns, "line_class", *EVENT_COLUMNS)


def _fields(line: Column) -> Column:
    """Parse a CSV line into six unquoted values, or null if it isn't six well-formed fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    tokens = F.split(line, ",")
    split_fields = F.when(F.size(tokens) == len(EVENT_COLUMNS), tokens)
    matches = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({FIELD_PATTERN}),")
    )
    regex_fields = F.when(line.rlike(LINE_PATTERN), F.transform(matches, unquote))
    return F.when(line.contains('"'), regex_fields).otherwise(split_fields)


def _source_file(spark: SparkSession, export_dir: str) -> Column:
    """Return the file path relative to `export_dir` or, for a glob, to its wildcard-free base."""
    segments = re.findall("[^/]+", qualify_path(spark, export_dir))
    depth = len(list(takewhile(set("*?[{").isdisjoint, segments)))
    relative_path = F.regexp_replace(
        "_metadata.file_path", f"^(?:[^/]+/+){{0,{depth}}}", ""
    )
    return F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B"))).alias(
        "source_file"
    )


def _with_file_names(raw_lines: DataFrame, export_dir: str) -> DataFrame:
    source_file = F.col("source_file")
    value = F.col("value")
    is_bundled = source_file.startswith(f"{_BUNDLE}/")
    export_name = F.url_decode(F.substring_index(value, " ", 1))
    line = F.substr(value, F.instr(value, " ") + 1)
    return raw_lines.select(
        _source_file(raw_lines.sparkSession, export_dir), value
    ).select(
        source_file,
        F.when(is_bundled, export_name).otherwise(source_file).alias("file_name"),
        F.when(is_bundled, line).otherwise(value).alias("line_text"),
    )
