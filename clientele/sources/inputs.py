"""Readers for the input tables.

``data_dir`` is a folder with one Parquet file or folder per table, named ``NAME.parquet``, or
``catalog:DATABASE`` for tables or views of the same names in the session's catalog.
"""

import re
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.config import STANDARD_SEGMENTS
from clientele.operators.qualification import SegmentationInputs
from clientele.runtime import run_in_parallel, create_literal_df
from clientele.schemas import INPUT_SCHEMAS, require_columns
from clientele.sources.folders import Folder

_CATALOG_PREFIX = "catalog:"
_SCORE_CODE_PATTERN = r"\A([1-5]{3}|000)\z"
_NUM_SCORE_CODES = 5**3 + 1


def get_table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def get_catalog_table_name(data_dir: str, name: str) -> str | None:
    """Return the qualified table name if ``data_dir`` refers to a catalog, otherwise ``None``."""
    return (
        f"{data_dir.removeprefix(_CATALOG_PREFIX)}.{name}"
        if data_dir.startswith(_CATALOG_PREFIX)
        else None
    )


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    if qualified_name := get_catalog_table_name(data_dir, name):
        return spark.catalog.tableExists(qualified_name)
    return Folder(spark, data_dir).has(f"{name}.parquet")


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, validate its schema and select the declared columns."""
    qualified_name = get_catalog_table_name(data_dir, name)
    df = (
        spark.table(qualified_name)
        if qualified_name
        else spark.read.parquet(get_table_path(data_dir, name))
    )
    require_columns(df, INPUT_SCHEMAS[name], name)
    return df.select(*INPUT_SCHEMAS[name].names)


def scan_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like ``scan_table``, but return an empty DataFrame if the table does not exist."""
    if has_table(spark, data_dir, name):
        return scan_table(spark, data_dir, name)
    return create_literal_df(spark, [], INPUT_SCHEMAS[name])


def scan_files(
    spark: SparkSession, folder: str, pattern: str, *extra_cols: str
) -> DataFrame:
    """Recursively read the files matching a glob, with the columns of ``select_named_files``."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return select_named_files(files_df, folder, *extra_cols)


def select_named_files(files_df: DataFrame, folder: str, *extra_cols: str) -> DataFrame:
    """Select ``file_name``, ``content`` and ``extra_cols`` from a ``binaryFile`` DataFrame.

    ``file_name`` is the path relative to ``folder``, or to its last directory before any wildcard,
    so that files with the same base name in different subfolders remain distinct.
    """
    uri = Folder(files_df.sparkSession, folder).uri
    root = re.split(r"[*?[{\\]", f"{uri}/")[0].rpartition("/")[0] + "/"
    path = F.col("path")
    relative_path = F.when(path.startswith(root), F.substr(path, F.lit(len(root) + 1)))
    return files_df.select(
        relative_path.otherwise(F.substring_index(path, "/", -1)).alias("file_name"),
        "content",
        *extra_cols,
    )


def read_segmentation_inputs(spark: SparkSession, data_dir: str) -> SegmentationInputs:
    """Read the members, orders and blocklist tables."""
    names = ("members", "member_orders", "blocked_members")
    return SegmentationInputs(
        *run_in_parallel(
            spark, *(partial(scan_table, spark, data_dir, n) for n in names)
        )
    )


def read_segment_rules(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Map score codes to segments using ``segment_rules``, or the standard segments if absent.

    There are only 126 valid codes, which bounds the rows collected to the driver. Duplicate rules
    for a code raise ``ValueError``.
    """
    if not has_table(spark, data_dir, "segment_rules"):
        return dict(STANDARD_SEGMENTS)
    rules_df = scan_table(spark, data_dir, "segment_rules")
    rules = rules_df.filter(F.col("rfm_score").rlike(_SCORE_CODE_PATTERN)).take(
        _NUM_SCORE_CODES + 1
    )
    segment_by_score = {rule.rfm_score: rule.category for rule in rules}
    if len(segment_by_score) < len(rules):
        raise ValueError("segment_rules: a score code has more than one rule")
    return segment_by_score


def run_sql(
    spark: SparkSession,
    data_dir: str,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL that references input tables as ``{members}`` and parameters as ``:as_of``.

    Values are bound rather than interpolated, and no temporary views are left in the session.
    """
    table_names = set(re.findall(r"\{(\w+)\}", query)) & set(INPUT_SCHEMAS)
    tables = {name: scan_table(spark, data_dir, name) for name in table_names}
    return spark.sql(query, args=dict(parameters or {}), **tables)
