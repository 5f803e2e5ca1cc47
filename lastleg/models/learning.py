"""Linear model training with MLlib, and target encoding for categorical features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastleg.functions.columns import sum_columns
from lastleg.operators.joins import lookup
from lastleg.operators.lineage import checkpoint, written

RIDGE_PENALTY = 0.001


def fit_linear_regression(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a linear regression on `label_col` and return the prediction as a column expression."""
    training_data = _prepare_training_data(df, features, label_col)
    min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label or 0.0)
    return _linear_predictor(
        LinearRegression(regParam=RIDGE_PENALTY).fit(training_data), features
    )


def fit_logistic_regression(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> Column:
    """Fit a binary classifier and return the positive-class probability as a column expression.

    If either class is missing, no model can be fitted; return the Laplace-smoothed base rate.
    """
    training_data = _prepare_training_data(df, features, label_col)
    num_rows, num_positive = training_data.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if num_positive in (0, num_rows):
        return F.lit((num_positive + 1) / (num_rows + 2))
    model = LogisticRegression(regParam=RIDGE_PENALTY).fit(training_data)
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def _prepare_training_data(
    df: DataFrame, features: Sequence[Column], label_col: str
) -> DataFrame:
    vector = array_to_vector(F.array(*(feature.cast("double") for feature in features)))
    labelled = df.select(
        vector.alias("features"), F.col(label_col).cast("double").alias("label")
    )
    return checkpoint(labelled)


def _linear_predictor(model, features: Sequence[Column]) -> Column:
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return sum(terms, F.lit(model.intercept))


class TargetEncoder:
    """Encode categorical columns as per-category target means for use in a linear model.

    The cardinality of columns such as the requestor id grows with the data, so the statistics are
    kept in a DataFrame and joined; MLlib's encoder would hold them all in one process. Training
    rows are encoded out-of-fold, since target leakage would otherwise make rare categories look
    like perfect predictors.
    """

    FOLDS = 5

    def __init__(
        self,
        history: DataFrame,
        id_col: str,
        input_cols: Sequence[str],
        targets: Sequence[str],
    ):
        fold = F.pmod(F.xxhash64(id_col), F.lit(self.FOLDS)).alias("fold")
        self.factors = input_cols
        self.history = written(history.select(fold, *input_cols, *targets))
        global_means = self.history.agg(*map(F.avg, targets)).first()
        self.overall = {
            target: mean or 0.0 for target, mean in zip(targets, global_means)
        }
        string_cols = [F.col(name).cast("string") for name in input_cols]
        fold_stats = (
            self.history.select("fold", *targets, *string_cols)
            .unpivot(["fold", *targets], None, "factor", "value")
            .groupBy("factor", "value", "fold")
            .agg(F.count("*").alias("rows"), *sum_columns(*targets))
        )
        measures = ["rows", *targets]
        window = Window.partitionBy("factor", "value")
        totals = [F.sum(name).over(window).alias(name) for name in measures]
        out_of_fold = [
            (F.sum(name).over(window) - F.col(name)).alias(name) for name in measures
        ]
        self.table = written(
            fold_stats.select(
                "factor",
                "value",
                "fold",
                (F.col("fold") == F.min("fold").over(window)).alias("is_first_fold"),
                F.struct(*totals).alias("all_folds"),
                F.struct(*out_of_fold).alias("other_folds"),
            )
        )

    def training_rows(self) -> DataFrame:
        """Return the training rows joined with the out-of-fold statistics used by `features`."""
        return self._attach(self.history, self.table, "other_folds", ["fold"])

    def encode(self, df: DataFrame) -> DataFrame:
        """Join the statistics used by `features` to new rows, which must have the input columns."""
        return self._attach(df, self.table.where("is_first_fold"), "all_folds", [])

    def features(self, target: str, prior_rows: int) -> list[Column]:
        """Return one smoothed target mean per input column.

        Each mean is shrunk toward the global mean, which is weighted as `prior_rows` extra rows.
        """
        global_mean = self.overall[target]
        stats = [F.col(f"{name}_seen") for name in self.factors]
        means = [
            (s[target] + global_mean * prior_rows) / (s["rows"] + prior_rows)
            for s in stats
        ]
        return [F.coalesce(mean, F.lit(global_mean)) for mean in means]

    def _attach(
        self,
        df: DataFrame,
        stats: DataFrame,
        stats_col: str,
        extra_join_keys: list[str],
    ) -> DataFrame:
        for name in self.factors:
            category_stats = stats.where(F.col("factor") == name)
            df = lookup(
                df.withColumn("value", F.col(name).cast("string")),
                category_stats.select(
                    "value", *extra_join_keys, F.col(stats_col).alias(f"{name}_seen")
                ),
                ["value", *extra_join_keys],
            )
        return df.drop("value")
