"""Feature drift detection between training and scoring data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.values import column, finite_or_null
from clientele.operators.profiling import infer_column_roles, build_level_pairs
from clientele.operators.quantiles import compute_quantile_cuts
from clientele.runtime import materialize

DECILES = tuple(range(10, 100, 10))
# By convention, a population stability index (PSI) above 0.1 warrants investigation.
PSI_DRIFT_THRESHOLD = 0.1
# Keeps the PSI finite when a bin is empty in one of the datasets.
MIN_BIN_FRACTION = 0.0001


def compute_population_stability(
    train_df: DataFrame, scoring_df: DataFrame, threshold: float = PSI_DRIFT_THRESHOLD
) -> DataFrame:
    """Count both datasets' rows per column and ``bin``, adding per-column ``psi`` and ``drifted``.

    Each string value is its own bin. A numeric value's bin is the number of training deciles
    strictly below it. Missing and infinite values go in the null bin. The PSI is null if either
    dataset is empty.
    """
    _, numeric_cols = infer_column_roles(train_df)
    numeric_df = materialize(
        train_df.select(
            *(finite_or_null(column(name)).alias(name) for name in numeric_cols)
        )
    )
    deciles = (
        compute_quantile_cuts(numeric_df, numeric_cols, DECILES, interpolate=False)
        if numeric_cols
        else {}
    )
    bins = {
        name: _decile_bin(finite_or_null(column(name)), cuts.points)
        for name, cuts in deciles.items()
    }

    def bin_and_unpivot(df: DataFrame, is_train: bool) -> DataFrame:
        level_pairs = F.inline(build_level_pairs(train_df.columns))
        return df.withColumns(bins).select(level_pairs, F.lit(is_train).alias("trains"))

    counts = materialize(
        bin_and_unpivot(train_df, True)
        .unionByName(bin_and_unpivot(scoring_df, False))
        .groupBy("column_name", F.col("level").alias("bin"))
        .agg(
            F.count_if("trains").alias("train_rows"),
            F.count_if(~F.col("trains")).alias("scoring_rows"),
        )
    )
    # Safe to broadcast: there is only one row per input column.
    psi_df = F.broadcast(_compute_psi(counts, len(train_df.columns)))
    return counts.join(psi_df, "column_name").withColumn(
        "drifted", F.col("psi") > threshold
    )


def _decile_bin(value: Column, cuts: tuple) -> Column:
    bin_idx = sum(
        ((value > cut).cast("int") for cut in cuts if cut is not None), F.lit(0)
    )
    return F.when(value.isNotNull(), bin_idx.cast("string"))


def _compute_psi(counts: DataFrame, num_columns: int) -> DataFrame:
    count_cols = "train_rows", "scoring_rows"
    totals = counts.agg(*map(F.sum, count_cols)).first()
    term = F.lit(None).cast("double")
    if all(totals):
        expected, actual = (
            F.greatest(
                F.col(count_col) / (total // num_columns), F.lit(MIN_BIN_FRACTION)
            )
            for count_col, total in zip(count_cols, totals)
        )
        term = (expected - actual) * F.log(expected / actual)
    return counts.groupBy("column_name").agg(F.sum(term).alias("psi"))
