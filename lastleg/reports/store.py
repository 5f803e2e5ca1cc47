"""Report storage: valid rows partitioned by month, a quarantine partition, and a SQL view."""

from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastleg.operators.joins import join_null_safe
from lastleg.operators.lineage import checkpoint
from lastleg.operators.small import collect_bounded
from lastleg.reports.layout import ReportLayout
from lastleg.sources.catalog import catalog_name, create_namespace, register_partitions
from lastleg.sources.keyed import KeyedTable
from lastleg.sources.tables import CommitMetadata, PartitionedTable
from lastleg.sources.warehouse import Warehouse

QUARANTINE = "rejected"


class ReportValidationError(ValueError):
    """Raised when a strict refresh finds invalid rows. The stored report is left unchanged."""

    def __init__(
        self,
        report: str,
        candidate_rows: int,
        violating_rows: int,
        rules: Iterable[str],
    ):
        self.candidate_rows = candidate_rows
        self.violating_rows = violating_rows
        self.rules = sorted(rules)
        rule_names = ", ".join(self.rules)
        super().__init__(
            f"{report}: {violating_rows} of {candidate_rows} rows break {rule_names}"
        )


def require_valid(report: str, validated: DataFrame) -> None:
    """Raise `ReportValidationError` if any row has a `reject_reason`."""
    counts = dict(validated.groupBy("reject_reason").count().collect())
    valid_rows = counts.pop(None, 0)
    violating_rows = sum(counts.values())
    if violating_rows:
        rules = {rule for reason in counts for rule in reason.split(",")}
        raise ReportValidationError(
            report, valid_rows + violating_rows, violating_rows, rules
        )


class ReportTable:
    """A stored report. Each write validates rows, then commits report and quarantine atomically."""

    def __init__(self, warehouse: Warehouse, layout: ReportLayout):
        self.warehouse = warehouse
        self.layout = layout
        self.catalog_name = catalog_name(warehouse, layout.name)
        columns = [f"{field.name} {field.type}" for field in layout.stored_fields]
        month = F.concat_ws("_", "year_of_order", "month_of_order")
        self.table = PartitionedTable(
            warehouse.spark,
            warehouse.path(layout.name),
            ", ".join([*columns, "reject_reason string"]),
            part=F.when(F.col("reject_reason").isNull(), month).otherwise(QUARANTINE),
            rebalance=True,
        )

    def candidates(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read valid and rejected rows, including intermediate aggregates and `reject_reason`."""
        stored = (
            self.table.read()
            if partitions is None
            else self.table.read_parts(partitions)
        )
        revisions, key = self.revisions(), self.layout.key
        if not revisions.versions.exists():
            return stored
        revised_keys = revisions.versions.read().select(*key)
        return join_null_safe(stored, revised_keys, key, "left_anti").unionByName(
            revisions.read()
        )

    def read(self) -> DataFrame:
        """Read the published rows."""
        valid_df = self.candidates(self.table.parts() - {QUARANTINE}).where(
            "reject_reason IS NULL"
        )
        return valid_df.select(*self.layout.columns)

    def rejected(self) -> DataFrame:
        """Read the quarantined rows and their rejection reasons."""
        rejected_df = self.candidates([QUARANTINE]).where("reject_reason IS NOT NULL")
        return rejected_df.select(*self.layout.columns, "reject_reason")

    def row_counts(self) -> DataFrame:
        """Return a single row with the published and quarantined row counts."""
        counts = self.candidates().agg(
            F.count_if(F.col("reject_reason").isNull()).alias("row_count"),
            F.count("reject_reason").alias("rejected_count"),
        )
        return counts.select(F.lit(self.layout.name).alias("report_name"), "*")

    def publish(self, df: DataFrame, metadata: CommitMetadata = {}) -> None:
        """Overwrite the whole report, quarantining invalid rows."""
        self.table.replace(self.layout.validate(df), notes=metadata)
        self.register()

    def publish_strictly(self, df: DataFrame) -> None:
        """Overwrite the whole report, or raise `ReportValidationError` if any row is invalid."""
        validated = checkpoint(self.layout.validate(df))
        require_valid(self.layout.name, validated)
        self.table.replace(validated)
        self.register()

    def restate_month(self, df: DataFrame, month: date) -> None:
        """Overwrite one month with the matching rows of `df`; other months keep their files."""
        self.fold_revisions()
        in_month = F.col("year_of_order").eqNullSafe(month.year)
        in_month &= F.col("month_of_order").eqNullSafe(month.month)
        restated = self.layout.validate(df.where(in_month))
        still_rejected = self.table.read_parts([QUARANTINE]).where(~in_month)
        partitions = [f"{month.year}_{month.month}", QUARANTINE]
        self.table.replace_parts(restated.unionByName(still_rejected), partitions)
        self.register()

    def revisions(self) -> KeyedTable:
        """Return the table of rows changed by batches since the partitions were last written."""
        path = f"{self.table.path}/revisions/{self.table.current().number}"
        return KeyedTable(
            self.warehouse.spark, path, self.table.schema, self.layout.key
        )

    def fold_revisions(self) -> None:
        """Compact revisions into their month partitions. Call `register` to expose them to SQL."""
        versions = self.revisions().versions
        if versions.exists():
            months = (
                versions.read()
                .select("year_of_order", "month_of_order")
                .dropna()
                .distinct()
            )
            partitions = [
                QUARANTINE,
                *(f"{y}_{m}" for y, m in collect_bounded(months, "months")),
            ]
            latest = versions.current()
            metadata = {**self.table.current().notes, **latest.notes}
            self.table.replace_parts(
                self.candidates(partitions), partitions, latest.batch, metadata
            )

    def register(self) -> None:
        """Create the namespace and typed table if missing, and register the month partitions.

        SQL readers query a view over that table, so one statement switches them to the new files.
        """
        create_namespace(self.warehouse)
        columns = ", ".join(
            f"{field.name} {field.type}"
            + (f" DEFAULT {field.default}" if field.default else "")
            for field in self.layout.fields
        )
        month_dirs = self.table.folders_of(self.table.parts() - {QUARANTINE})
        source = register_partitions(
            self.table, f"{self.catalog_name}_files", columns, month_dirs
        )
        spark = self.warehouse.spark
        command = "ALTER" if spark.catalog.tableExists(self.catalog_name) else "CREATE"
        spark.sql(
            f"{command} VIEW {self.catalog_name} AS SELECT {', '.join(self.layout.columns)} {source}"
        )
