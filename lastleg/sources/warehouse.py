"""Storage location and catalog namespace for a job's tables."""

from hashlib import sha256

from pyspark.sql import SparkSession

from lastleg.sources.files import qualify_path, new_scratch_path


class Warehouse:
    """A root directory for tables and the catalog namespace where its reports are published.

    Jobs resume from the existing state in their warehouse. `root` defaults to a new, empty
    directory under `spark.checkpoint.dir`. `namespace` defaults to a name derived from the root,
    so that a trial run never repoints another warehouse's reports.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, namespace: str | None = None
    ):
        self.spark = spark
        # Qualify the path, or the catalog would resolve a relative one against its own directory.
        self.root = qualify_path(spark, root or new_scratch_path(spark))
        self.namespace = (
            namespace or f"delivery_{sha256(self.root.encode()).hexdigest()[:12]}"
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"
