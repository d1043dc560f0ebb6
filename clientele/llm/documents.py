"""Shared helpers for corpus operators: identifying documents and joining findings back to them.

A corpus is a DataFrame with ``doc_id`` and ``text``. Operators select only these two columns, so
other input columns cannot collide with their intermediate columns.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.words import SLICE_BYTES
from clientele.sources.inputs import get_catalog_table_name, get_table_path

# At about 50 bytes per finding, this caps the broadcast at 25 MB.
MAX_BROADCAST_FINDINGS = 500_000
_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a directory of ``NAME.parquet`` tables or from ``catalog:DATABASE``."""
    full_name = get_catalog_table_name(data_dir, name)
    return (
        spark.table(full_name)
        if full_name
        else spark.read.parquet(get_table_path(data_dir, name))
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    With Spark's default, a batch and its copies use hundreds of megabytes of off-heap memory per
    task.
    """
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, SLICE_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def text_key() -> Column:
    """Return a hash of ``text`` that distinguishes rows with the same ``doc_id``."""
    return F.xxhash64(F.col("text").cast("string"))


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, the sanitized (non-null) ``text`` and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text"), *extra_cols
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, the sanitized ``text`` and ``text_key``."""
    return select_texts(docs, text_key().alias("text_key"))


def with_join_hint(findings: DataFrame, n_findings: int) -> DataFrame:
    """Add a join strategy hint to the narrow side of a join with texts, based on its entry count.

    Small inputs are broadcast to avoid shuffling the texts. Larger inputs use a shuffle hash join,
    so the texts are shuffled once and never sorted.
    """
    return findings.hint(
        "broadcast" if n_findings <= MAX_BROADCAST_FINDINGS else "shuffle_hash"
    )


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Add a sorted, possibly empty array of findings to each row of ``docs``.

    ``findings`` is a checkpointed DataFrame with ``doc_id``, ``text_key`` and a few numeric
    columns. Returns the joined DataFrame and the name of the new column, which is generated to
    avoid collisions with the columns of ``docs``.
    """
    output_col = f"findings_{uuid.uuid4().hex}"
    value_cols = [
        column for column in findings.columns if column not in ("doc_id", "text_key")
    ]
    join_keys = F.col("doc_id").alias(f"{output_col}_id"), F.col("text_key").alias(
        f"{output_col}_key"
    )
    findings_by_doc = findings.groupBy(*join_keys).agg(
        F.sort_array(F.collect_list(F.struct(*value_cols))).alias(output_col)
    )
    same_id = F.col("doc_id").cast("long").eqNullSafe(F.col(f"{output_col}_id"))
    same_text = text_key() == F.col(f"{output_col}_key")
    joined = docs.join(
        with_join_hint(findings_by_doc, findings.count()), same_id & same_text, "left"
    )
    filled = joined.withColumn(output_col, F.coalesce(output_col, F.array()))
    return filled.drop(f"{output_col}_id", f"{output_col}_key"), output_col
