"""Outlier detection and permutation feature importance."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.values import column, finite_or_null
from clientele.learning.correlation import ROUNDING_TOLERANCE
from clientele.learning.model import ChurnModel
from clientele.operators.quantiles import compute_quantile_cuts
from clientele.operators.ranking import with_row_numbers
from clientele.runtime import create_literal_df, materialize
from clientele.schemas import DOUBLE, INT, LONG, STRING, struct

_IMPORTANCE_SCHEMA = struct(
    column_name=STRING,
    test_rows=LONG,
    accuracy=DOUBLE,
    shuffled_accuracy=DOUBLE,
    importance=DOUBLE,
    importance_rank=INT,
)

OutlierLimits = Mapping[str, tuple[float, float]]


def compute_outlier_limits(
    train_df: DataFrame, columns: Sequence[str], iqr_factor: float
) -> OutlierLimits:
    """Compute Tukey's fences, ``iqr_factor`` IQRs beyond the exact quartiles of the finite values.

    Columns with no finite values or an interquartile range of zero are omitted.
    """
    finite_df = materialize(
        train_df.select(*(finite_or_null(column(name)).alias(name) for name in columns))
    )
    quartiles = {
        name: cut.points
        for name, cut in compute_quantile_cuts(finite_df, columns, (25, 75)).items()
    }
    return {
        name: (q1 - iqr_factor * (q3 - q1), q3 + iqr_factor * (q3 - q1))
        for name, (q1, q3) in quartiles.items()
        if q1 != q3
    }


def find_outlier_columns(limits: OutlierLimits) -> Column:
    """Return, for each row, the names of the columns with a finite value outside their limits."""
    outlier_names = (
        F.when(
            ~finite_or_null(column(name)).between(
                low - ROUNDING_TOLERANCE, high + ROUNDING_TOLERANCE
            ),
            name,
        )
        for name, (low, high) in limits.items()
    )
    return F.array_compact(F.array(*outlier_names).cast("array<string>"))


def permutation_importance(
    model: ChurnModel, test_df: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Compute the drop in accuracy on the unencoded ``test_df`` when each feature is permuted.

    Rows are ordered by key hash and each takes its permuted values from the previous row, so one
    self-join covers all features. A row is rescored only for features whose value changed.
    """
    feature_cols = [*model.encoder.levels, *model.encoder.scales]
    predictions_df = model.predict(model.encode(test_df)).filter(~F.col("refused"))
    was_correct = (F.col("prediction") == column(label_col)).alias("_was_hit")
    numbered_df = with_row_numbers(
        materialize(
            predictions_df.select(
                *map(column, (key_col, label_col, *feature_cols)), was_correct
            )
        ),
        [F.xxhash64(key_col), key_col],
    )
    num_rows, base_correct = numbered_df.agg(
        F.count("*"), F.count_if("_was_hit")
    ).first()
    shifted_features = F.struct(*map(column, feature_cols)).alias("_lent")
    shifted_df = numbered_df.select(
        ((F.col("row_no") + 1) % num_rows).alias("row_no"), shifted_features
    )

    permuted_col = F.col("_shuffled")
    changed_cols = (
        F.when(~column(name).eqNullSafe(F.col("_lent")[name]), name)
        for name in feature_cols
    )
    trials_df = numbered_df.join(shifted_df, "row_no").withColumn(
        "_shuffled", F.explode(F.array_compact(F.array(*changed_cols)))
    )
    feature_exprs = (
        F.when(permuted_col == name, F.col("_lent")[name])
        .otherwise(column(name))
        .alias(name)
        for name in feature_cols
    )
    trial_key = F.struct(
        permuted_col, column(label_col).alias("label"), "_was_hit"
    ).alias("_trial")
    scored_df = model.score(trials_df.select(trial_key, *feature_exprs), key="_trial")
    correct_delta = F.count_if(
        F.col("prediction") == F.col("_trial.label")
    ) - F.count_if("_trial._was_hit")
    deltas = dict(scored_df.groupBy("_trial._shuffled").agg(correct_delta).collect())

    correct = {name: base_correct + deltas.get(name, 0) for name in feature_cols}
    ranked = enumerate(sorted(correct, key=lambda name: (correct[name], name)), start=1)
    rows = [
        (
            name,
            num_rows,
            base_correct / num_rows,
            correct[name] / num_rows,
            (base_correct - correct[name]) / num_rows,
            rank,
        )
        for rank, name in ranked
    ]
    return create_literal_df(test_df.sparkSession, rows, _IMPORTANCE_SCHEMA)
