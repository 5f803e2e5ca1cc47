"""Report schemas and the validation rules that rows must pass to be published."""

from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import matching_labels
from lastleg.schema import (
    CASE_INSENSITIVE_COLLATION,
    ID_WIDTH,
    PIN_WIDTH,
    SPANS,
    STATUS_TOTALS,
)


class ReportField(NamedTuple):
    """A report column. `noun` is its label in rule names, such as `null_pin` or `long_partner`.

    For a mean, `weight` names the intermediate column that holds its denominator.
    """

    name: str
    type: str
    noun: str | None = None
    width: int | None = None
    default: str | None = None
    weight: str | None = None


@dataclass(frozen=True)
class ReportLayout:
    """A report schema. `workings` are intermediate aggregates stored for incremental updates."""

    name: str
    key_fields: tuple[ReportField, ...]
    value_fields: tuple[ReportField, ...]
    workings: tuple[str, ...]
    collation: str | None = None

    @property
    def fields(self) -> tuple[ReportField, ...]:
        return self.key_fields + self.value_fields

    @property
    def stored_fields(self) -> tuple[ReportField, ...]:
        return self.fields + tuple(
            ReportField(name, "bigint") for name in self.workings
        )

    @property
    def key(self) -> list[str]:
        return [field.name for field in self.key_fields]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def order_total(self) -> str:
        """The name of the order count column."""
        return self.value_fields[0].name

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the stored columns, filling missing ones with their default or null."""
        present = set(df.columns)
        missing = {
            f.name: F.lit(f.default)
            for f in self.stored_fields
            if f.name not in present
        }
        cast_exprs = [
            f"cast({field.name} AS {field.type})" for field in self.stored_fields
        ]
        return df.withColumns(missing).selectExpr(*cast_exprs)

    def broken_key_rules(self) -> Column:
        """Return the names of the row-level rules that the key violates."""
        return matching_labels(**self._key_rules())

    def has_bad_key(self) -> Column:
        """Return whether the key violates any row-level rule. The result is never null."""
        return F.greatest(*self._key_rules().values())

    def validate(self, df: DataFrame) -> DataFrame:
        """Apply the schema and add `reject_reason`: the violated rules, or null for a valid row."""
        key = [
            (
                F.collate(f.name, self.collation)
                if self.collation and f.type == "string"
                else f.name
            )
            for f in self.key_fields
        ]
        rules = {**self._key_rules(), **_width_rules(self.value_fields)}
        for mean in (field for field in self.value_fields if field.weight):
            rules[f"oversized_{mean.name}"] = F.col(mean.name).isNull() & (
                F.col(mean.weight) > 0
            )
        rules["duplicate_key"] = F.count("*").over(Window.partitionBy(*key)) > 1
        reasons = F.concat_ws(
            ",", *(F.when(violated, rule) for rule, violated in rules.items())
        )
        return self.conform(df).withColumn(
            "reject_reason", F.when(reasons != "", reasons)
        )

    def _key_rules(self) -> dict[str, Column]:
        rules: dict[str, Column] = {}
        for field in self.key_fields:
            rule = f"null_{field.noun}"
            rules[rule] = rules.get(rule, F.lit(False)) | F.col(field.name).isNull()
        return rules | _width_rules(self.key_fields)


def _width_rules(fields: tuple[ReportField, ...]) -> dict[str, Column]:
    return {
        f"long_{f.noun}": F.length(f.name) > f.width
        for f in fields
        if f.width is not None
    }


_MONTH_FIELDS = (
    ReportField("month_of_order", "int", "month"),
    ReportField("year_of_order", "int", "month"),
)

PARTNER_REPORT = ReportLayout(
    name="delivery_statistics",
    key_fields=(
        ReportField("pin_code", "string", "pin", PIN_WIDTH),
        ReportField("partner_id", "string", "partner", ID_WIDTH),
        *_MONTH_FIELDS,
    ),
    value_fields=(
        ReportField("total_orders", "bigint"),
        *(ReportField(name, "bigint") for name in STATUS_TOTALS),
        *(
            ReportField(s.report_column, "decimal(10,2)", weight=f"{s.name}_weight")
            for s in SPANS
        ),
    ),
    workings=tuple(
        f"{span.name}_{suffix}" for span in SPANS for suffix in ("sum", "weight")
    ),
)

REQUESTOR_REPORT = ReportLayout(
    name="requestor_statistics",
    key_fields=(
        ReportField("requestor_id", "string", "requestor", ID_WIDTH),
        *_MONTH_FIELDS,
    ),
    value_fields=(
        ReportField("total_orders_placed", "bigint", default="0"),
        ReportField("total_cancelled", "bigint", default="0"),
        ReportField("total_delivery_failed", "bigint", default="0"),
        ReportField("cancellation_rate", "decimal(5,2)", default="0.00"),
        ReportField("failure_rate", "decimal(5,2)", default="0.00"),
        ReportField(
            "avg_time_to_deliver",
            "decimal(10,2)",
            default="0.00",
            weight="timed_orders",
        ),
        ReportField("most_used_pin", "string", "pin", PIN_WIDTH),
        ReportField("most_frequent_partner_id", "string", "partner", ID_WIDTH),
    ),
    workings=("event_count", "timed_orders"),
)


class LayoutPair(NamedTuple):
    partner: ReportLayout
    requestor: ReportLayout


LAYOUTS = LayoutPair(PARTNER_REPORT, REQUESTOR_REPORT)
ATTRIBUTED_LAYOUTS = LayoutPair(
    *(replace(layout, name=f"{layout.name}_attributed") for layout in LAYOUTS)
)
CASE_INSENSITIVE_LAYOUTS = LayoutPair(
    *(
        replace(
            layout,
            name=f"{layout.name}_case_blind",
            collation=CASE_INSENSITIVE_COLLATION,
        )
        for layout in LAYOUTS
    )
)
