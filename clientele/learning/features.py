"""Encode raw customer rows as feature vectors: one-hot categoricals, then standardised numerics.

The encoder is fitted on training rows in two scans and applied as plain column expressions.
MLlib's built-in stages would give different values: they have no level for null, include
infinities in the mean and scale by the sample standard deviation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructType

from clientele.config import SYNONYMS
from clientele.functions.values import (
    column,
    collection_literal,
    finite_or_null,
    lookup_value,
    zero_if_null,
)
from clientele.operators.profiling import (
    infer_column_roles,
    build_level_pairs,
    merge_categories,
)
from clientele.operators.ranking import with_row_numbers
from clientele.runtime import run_in_parallel
from clientele.schemas import SchemaError, require_columns
from clientele.sources.folders import VersionLog

# Levels are part of the model, so they are collected to the driver and serialized with every task.
MAX_LEVELS_CONFIG_KEY = "spark.clientele.mostLevels"
MAX_LEVELS = 1_000_000
_SCALING_SCHEMA = "struct<column_name:string,train_rows:bigint,n_filled:bigint,mean:double,deviation:double>"


def fit_numeric_scaling(train_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's imputation ``mean`` and scaling ``divisor``.

    Imputed values equal the mean, so the standard deviation after imputation can be derived from
    the observed values in a single scan. A constant column is divided by 1.
    """

    def build_stats(name: str) -> Column:
        value = finite_or_null(column(name))
        n_rows = F.count("*")
        n_observed = F.count(value)
        is_constant = F.min(value) == F.max(value)
        mean = F.when(is_constant, F.min(value)).otherwise(F.avg(value))
        variance = F.when(is_constant, 0.0).otherwise(
            F.var_pop(value) * F.try_divide(n_observed, n_rows)
        )
        return F.struct(
            F.lit(name), n_rows, n_rows - n_observed, mean, F.sqrt(variance)
        ).cast(_SCALING_SCHEMA)

    stats = F.array(*map(build_stats, columns)).cast(f"array<{_SCALING_SCHEMA}>")
    divisor = F.when(F.col("deviation") == 0, 1.0).otherwise(F.col("deviation"))
    scales_df = train_df.agg(stats.alias("scales")).select(F.inline("scales"))
    return scales_df.withColumn("divisor", divisor)


def fit_one_hot_levels(
    df: DataFrame, columns: Sequence[str], is_train: Column
) -> DataFrame:
    """Return every level of ``columns`` with its ``feature_no``, null if unseen in training."""
    pairs_df = df.select(
        is_train.alias("is_train"), F.inline(build_level_pairs(columns))
    )
    levels_df = pairs_df.groupBy("column_name", "level").agg(
        F.count_if("is_train").alias("train_rows"),
        F.count_if(~F.col("is_train")).alias("other_rows"),
    )
    is_seen = F.col("train_rows") > 0
    column_position = F.array_position(
        collection_literal(list(columns), "array<string>"), F.col("column_name")
    )
    numbered_df = with_row_numbers(
        levels_df, [~is_seen, column_position, F.asc_nulls_last("level")]
    )
    feature_no = F.when(is_seen, F.col("row_no").cast("int")).alias("feature_no")
    return numbered_df.select(
        "column_name", "level", feature_no, "train_rows", "other_rows"
    )


def find_unseen_levels(encoded_df: DataFrame, key: str) -> DataFrame:
    """Return rejection reasons: one row per ``key``, ``column_name`` and unseen ``level``."""
    return encoded_df.filter("refused").select(column(key), F.inline("unseen"))


@dataclass(frozen=True)
class FeatureEncoder:
    """Encoding parameters fitted on the training rows. Every field is JSON-serializable."""

    input_schema: dict
    synonyms: dict[str, str]
    levels: dict[str, list[str | None]]
    scales: dict[str, dict[str, float | None]]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        synonyms: Mapping[str, str] = SYNONYMS,
        most_levels: int | None = None,
    ) -> "FeatureEncoder":
        """Fit on all columns of ``train_df``: strings as categorical, the rest as numeric.

        Raises if there are more than ``most_levels`` levels, to guard against ID columns. The limit
        defaults to the session's ``spark.clientele.mostLevels``, or one million if that is unset.
        """
        conf = train_df.sparkSession.conf
        most_levels = most_levels or int(
            conf.get(MAX_LEVELS_CONFIG_KEY, str(MAX_LEVELS))
        )
        categorical, numeric = infer_column_roles(train_df)
        valid_types = (NumericType, BooleanType)
        if unsupported := [
            name
            for name in numeric
            if not isinstance(train_df.schema[name].dataType, valid_types)
        ]:
            raise SchemaError(f"neither text nor numbers: {', '.join(unsupported)}")
        pairs_df = merge_categories(train_df, synonyms).select(
            F.inline(build_level_pairs(categorical))
        )
        level_rows, scales = run_in_parallel(
            train_df.sparkSession,
            lambda: pairs_df.distinct().take(most_levels + 1),
            lambda: fit_numeric_scaling(train_df, numeric).collect(),
        )
        if len(level_rows) > most_levels:
            raise ValueError(
                f"over {most_levels} levels: drop ids, or raise {MAX_LEVELS_CONFIG_KEY}"
            )
        level_rows.sort(key=lambda row: (row.level is None, row.level or ""))
        return cls(
            train_df.schema.jsonValue(),
            dict(synonyms),
            {
                name: [row.level for row in level_rows if row.column_name == name]
                for name in categorical
            },
            {
                s.column_name: {k: s[k] for k in ("mean", "deviation", "divisor")}
                for s in scales
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureEncoder":
        """Load the latest encoder saved under ``path``, standalone or as part of a model."""
        record = VersionLog(spark, path).newest()
        if not record:
            raise FileNotFoundError(f"there is no encoder in {path}")
        return cls(**record["encoder"])

    def save(self, spark: SparkSession, path: str) -> None:
        VersionLog(spark, path).add({"encoder": asdict(self)})

    @property
    def feature_names(self) -> list[tuple[str, str | None]]:
        """Each feature's source column and, for an indicator, its level, in vector order."""
        indicators = [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]
        return indicators + [(name, None) for name in self.scales]

    @property
    def varying_features(self) -> list[int]:
        """The indices of the features that were not constant over the training rows."""
        varying = {name for name, levels in self.levels.items() if len(levels) > 1}
        varying |= {name for name, scale in self.scales.items() if scale["deviation"]}
        return [i for i, (name, _) in enumerate(self.feature_names) if name in varying]

    def transform(self, df: DataFrame) -> DataFrame:
        """Merge synonyms, then add ``features`` as an array, the ``unseen`` levels and ``refused``.

        A row with an unseen level is flagged as ``refused``. It still gets features, with no
        indicator set for that column, so that a whole table can pass through a classifier.
        """
        indexed_df, cardinalities = self._placed(df)
        indicators = (
            _one_hot_array(F.col(index_col), n_levels)
            for index_col, n_levels in cardinalities.items()
        )
        return indexed_df.withColumn(
            "features", F.concat(*indicators, self._numbers())
        ).drop(*cardinalities)

    def sparse_entries(self, df: DataFrame) -> DataFrame:
        """Like ``transform``, but add ``entries`` of ``feature_no, value`` for active indicators
        and numeric features: one per source column, regardless of cardinality."""
        indexed_df, cardinalities = self._placed(df)
        *offsets, numeric_offset = accumulate(cardinalities.values(), initial=0)
        indicators = (
            F.when(
                F.col(index_col) > 0,
                _sparse_entry(F.col(index_col) + (offset - 1), F.lit(1.0)),
            )
            for index_col, offset in zip(cardinalities, offsets)
        )
        numeric_entries = (
            _sparse_entry(F.lit(i), zero_if_null(self._standardised(name)))
            for i, name in enumerate(self.scales, start=numeric_offset)
        )
        entries = F.array_compact(F.array(*indicators, *numeric_entries))
        return indexed_df.withColumn("entries", entries).drop(*cardinalities)

    def vectorize(self, df: DataFrame) -> DataFrame:
        """Like ``transform``, but ``features`` is an MLlib vector, sparse where that is smaller."""
        indexed_df, cardinalities = self._placed(df)
        one_hot_cols = {
            f"{index_col}_indicators": index_col
            for index_col, n_levels in cardinalities.items()
            if n_levels
        }
        indexed_df = indexed_df.withColumn("_numbers", array_to_vector(self._numbers()))
        indexed_df = indexed_df.withMetadata(
            "_numbers", {"ml_attr": {"num_attrs": len(self.scales)}}
        )
        for index_col, n_levels in cardinalities.items():
            # Map unseen levels to the last category, which gets no indicator. Declaring the
            # category count in the metadata lets the encoder be fitted without a scan.
            indexed_df = indexed_df.withColumn(
                index_col, F.pmod(F.col(index_col) - 1, F.lit(n_levels + 1))
            )
            nominal_attr = {"type": "nominal", "num_vals": n_levels + 1}
            indexed_df = indexed_df.withMetadata(index_col, {"ml_attr": nominal_attr})
        if one_hot_cols:
            encoder = OneHotEncoder(
                inputCols=list(one_hot_cols.values()), outputCols=list(one_hot_cols)
            )
            indexed_df = encoder.fit(indexed_df).transform(indexed_df)
        assembler = VectorAssembler(
            inputCols=[*one_hot_cols, "_numbers"], outputCol="features"
        )
        assembled_df = assembler.transform(indexed_df).drop(
            *cardinalities, *one_hot_cols, "_numbers"
        )
        vector_attr = {"num_attrs": len(self.feature_names)}
        level_counts = list(cardinalities.values())
        return assembled_df.withMetadata(
            "features",
            {
                "ml_attr": vector_attr,
                "indicators": sum(level_counts),
                "levels": level_counts,
            },
        )

    def _placed(self, df: DataFrame) -> tuple[DataFrame, dict[str, int]]:
        """Add ``unseen``, ``refused`` and level index columns; also return their cardinalities."""
        require_columns(df, StructType.fromJson(self.input_schema), "rows to encode")
        df = merge_categories(df, self.synonyms, list(self.levels))
        index_cols = {
            f"_place_{i}": self._place(name) for i, name in enumerate(self.levels)
        }
        unseen = (
            F.when(F.col(index_col) == 0, build_level_pairs([name])).otherwise(
                F.array()
            )
            for index_col, name in zip(index_cols, self.levels)
        )
        validation_cols = {
            "unseen": F.concat(build_level_pairs([]), *unseen),
            "refused": F.array_contains(F.array(*index_cols).cast("array<int>"), 0),
        }
        cardinalities = dict(zip(index_cols, map(len, self.levels.values())))
        return df.withColumns(index_cols).withColumns(validation_cols), cardinalities

    def _numbers(self) -> Column:
        """Return the standardised numeric features, with 0 for missing values.

        Filling nulls in a lambda keeps this step out of the whole-stage codegen method, which
        would otherwise grow too large for the JVM to compile.
        """
        values = F.array(*map(self._standardised, self.scales)).cast("array<double>")
        return F.transform(values, zero_if_null).cast("array<double>")

    def _place(self, name: str) -> Column:
        """Return the 1-based index of a row's level in the column's levels, or 0 if unseen."""
        level_to_index = {
            level: index for index, level in enumerate(self.levels[name], start=1)
        }
        null_index = F.when(column(name).isNull(), level_to_index.pop(None, 0))
        return F.coalesce(
            null_index, lookup_value(column(name), level_to_index, "int"), F.lit(0)
        )

    def _standardised(self, name: str) -> Column:
        scale = self.scales[name]
        if scale["mean"] is None:
            return F.lit(0.0)
        return (finite_or_null(column(name)) - scale["mean"]) / scale["divisor"]


def _sparse_entry(feature_no: Column, value: Column) -> Column:
    return F.struct(feature_no.alias("feature_no"), value.alias("value"))


def _one_hot_array(index: Column, size: int) -> Column:
    """One-hot encode a 1-based ``index`` by slicing a constant array; index 0 gives all zeros."""
    padded = collection_literal([0.0] * size + [1.0] + [0.0] * size, "array<double>")
    return F.slice(padded, size + 2 - index, size)
