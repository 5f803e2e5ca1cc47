"""Helpers for directories and small files on any Hadoop file system configured in Spark."""

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_WRITE_CHUNK_BYTES = 2**22


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory that all executors can access and that survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    shared_dir = (
        spark.conf.get(SHARED_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lastleg-"))
    return spark.sparkContext.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/lastleg-{uuid4().hex}"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a new file atomically by writing to a temporary path and renaming it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        for offset in range(0, len(content), _WRITE_CHUNK_BYTES):
            stream.write(content[offset : offset + _WRITE_CHUNK_BYTES])
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file_atomic(spark, path, text.encode())
