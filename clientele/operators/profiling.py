"""Generic data profiling and cleaning. Each profile scans the table once, regardless of width."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.functions.values import column, nan_to_null, zero_if_null
from clientele.runtime import create_literal_df
from clientele.schemas import DOUBLE, INT, STRING, struct

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_MERGE_GROUPS = 256


def infer_column_roles(
    df: DataFrame, ignore: Sequence[str] = ()
) -> tuple[list[str], list[str]]:
    """Split columns into categorical (strings) and numeric (all others, even codes and flags)."""
    dtypes = [(name, dtype) for name, dtype in df.dtypes if name not in ignore]
    categorical = [name for name, dtype in dtypes if dtype == "string"]
    return categorical, [name for name, _ in dtypes if name not in categorical]


def _get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all float and double columns."""
    return df.withColumns(
        {name: nan_to_null(column(name)) for name in _get_float_columns(df)}
    )


def merge_categories(
    df: DataFrame, mapping: Mapping[str, str], subset: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact matches using ``mapping`` in ``subset`` (default: all string columns)."""
    target_cols = infer_column_roles(df)[0] if subset is None else subset

    def apply_mapping(value: Column) -> Column:
        return F.coalesce(
            *(F.when(value == old, new) for old, new in mapping.items()), value
        )

    return df.withColumns({name: apply_mapping(column(name)) for name in target_cols})


def build_level_pairs(columns: Sequence[str]) -> Column:
    """Build an array with one ``column_name, level`` struct for each given string column."""
    pairs = [F.struct(F.lit(name), column(name)) for name in columns]
    pair_type = "struct<column_name:string,level:string>"
    return F.array(*(pair.cast(pair_type) for pair in pairs)).cast(
        f"array<{pair_type}>"
    )


def count_categorical_levels(df: DataFrame) -> DataFrame:
    """Return the row count and share of each value in each string column, including null."""
    unpivoted = df.select(F.inline(build_level_pairs(infer_column_roles(df)[0])))
    level_counts = unpivoted.groupBy("column_name", "level").agg(
        F.count("*").alias("n_rows")
    )
    return level_counts.withColumn(
        "share", F.col("n_rows") / df.select(F.count("*")).scalar()
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's role and its row, missing (null or NaN) and exact distinct counts."""
    categorical, _ = infer_column_roles(df)
    float_cols = _get_float_columns(df)

    def build_value_struct(name: str) -> Column:
        value, null_value = column(name), F.lit(None)
        text, number = (
            (null_value, nan_to_null(value))
            if name in float_cols
            else (value, null_value)
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast(STRING).alias("text"),
            number.cast(DOUBLE).alias("number"),
        )

    unpivoted = df.select(F.inline(F.array(*map(build_value_struct, df.columns))))
    is_missing = F.col("text").isNull() & F.col("number").isNull()
    counts = (
        unpivoted.groupBy("column_name", "text", "number")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_missing, F.col("count"))).alias("n_missing"),
            F.count_if(~is_missing).alias("n_distinct"),
        )
    )
    roles = create_literal_df(
        df.sparkSession,
        [
            (name, "categorical" if name in categorical else "numeric")
            for name in df.columns
        ],
        struct(column_name=STRING, column_role=STRING),
    )
    return roles.join(counts, "column_name", "left").fillna(0)


def sketch_columns(df: DataFrame) -> DataFrame:
    """Return row, null and approximate distinct counts per column, shuffling only HLL sketches."""
    hashes = [
        F.when(value.isNotNull(), F.xxhash64(value))
        for value in map(column, df.columns)
    ]
    # Merge in two stages so that no single task receives the sketches from every partition.
    merge_group = (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    totals = (
        df.select(
            merge_group, F.posexplode(F.array(*hashes)).alias("column_no", "hash")
        )
        .groupBy("column_no", "merge_group")
        .agg(
            F.count("*").alias("rows"),
            F.count("hash").alias("filled"),
            F.hll_sketch_agg("hash", _SKETCH_BITS).alias("sketch"),
        )
        .groupBy("column_no")
        .agg(
            F.sum("rows").alias("n_rows"),
            (F.sum("rows") - F.sum("filled")).alias("n_missing"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )
    schema = struct(column_no=INT, column_name=STRING)
    column_names = create_literal_df(df.sparkSession, enumerate(df.columns), schema)
    return column_names.join(totals, "column_no", "left").drop("column_no").fillna(0)


def find_duplicate_groups(df: DataFrame, key: str) -> DataFrame:
    """Return groups of rows identical except for ``key``, with their size and min and max key."""
    groups = replace_nan_with_null(df).groupBy(
        *(column(name) for name in df.columns if name != key)
    )
    return groups.agg(
        F.min(key).alias(f"first_{key}"),
        F.max(key).alias(f"last_{key}"),
        F.count("*").alias("n_rows"),
    ).filter(F.col("n_rows") > 1)


def summarize_duplicates(groups: DataFrame) -> DataFrame:
    """Summarize ``find_duplicate_groups`` output as one row with a duplicate flag and counts."""
    return groups.agg(
        (F.count("*") > 0).alias("has_duplicates"),
        F.count("*").alias("n_groups"),
        zero_if_null(F.sum(F.col("n_rows") - 1)).alias("n_extra_rows"),
    )
