"""Track which feed batches have not yet been applied to a table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lastleg.operators.small import collect_bounded
from lastleg.sources.tables import Commit, CommitMetadata


class BatchChangedError(ValueError):
    """Raised when a batch at or below a table's high-water mark is new or has changed size."""


class BatchSizes:
    """Row counts per feed batch. Tables record the count in commit metadata when applying one."""

    def __init__(self, arrivals: DataFrame):
        self._sizes = dict(
            collect_bounded(arrivals.groupBy("batch_no").count(), "batches")
        )

    def row_count(self, batches: Iterable[int]) -> int:
        return sum(self._sizes[batch] for batch in batches)

    def receipt(self, batch: int) -> CommitMetadata:
        return {f"batch {batch}": self._sizes[batch]}

    def unsettled(self, commit: Commit) -> list[int]:
        """Return the batches that are new or have changed size since `commit`, sorted ascending."""
        return sorted(
            b
            for b in self._sizes
            if not self.receipt(b).items() <= commit.notes.items()
        )

    def open(self, commit: Commit) -> list[int]:
        """Return the pending batches, or raise `BatchChangedError` if earlier batches changed."""
        batches = self.unsettled(commit)
        if changed_batches := [batch for batch in batches if commit.holds(batch)]:
            raise BatchChangedError(
                f"batches {changed_batches} differ from what was applied up to batch {commit.batch}; "
                "give late rows a new batch number, or rebuild the table"
            )
        return batches
