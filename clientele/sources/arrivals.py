"""Incremental reads of input tables, based on file metadata rather than a timestamp column.

Spark cannot skip Parquet row groups by a timestamp without time zone, so filtering on ``loaded_at``
causes a full table scan. Instead, a *manifest* tracks the files already read. Its size is constant:
it holds only their latest modification time and a digest of their paths, sizes and times.
"""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.sources.inputs import get_catalog_table_name, scan_table, get_table_path


class IncrementalBatch(NamedTuple):
    """A batch of rows and the JSON-serializable manifest to store with its output.

    If ``is_whole`` is true, the batch is a full reload and replaces all previous batches.
    """

    rows: DataFrame
    manifest: dict | None
    is_whole: bool


def scan_new_files(
    spark: SparkSession, data_dir: str, name: str, prev_manifest: dict | None
) -> IncrementalBatch:
    """Read the files not covered by ``prev_manifest``, without opening any others.

    Falls back to a full reload if a covered file was modified or deleted, or a new file has an old
    modification time. Views and non-file-based tables have no manifest and are always read in full.
    """
    df = scan_table(spark, data_dir, name)
    try:
        modified_at = df.metadataColumn("_metadata")["file_modification_time"]
    except AnalysisException:
        return IncrementalBatch(df, None, is_whole=True)
    paths = (
        df.inputFiles()
        if get_catalog_table_name(data_dir, name)
        else get_table_path(data_dir, name)
    )
    manifest, covered_digest = _compute_digests(
        spark.read.load(paths, "binaryFile"), prev_manifest
    )
    if prev_manifest is None or covered_digest != prev_manifest["digest"]:
        return IncrementalBatch(
            df.filter(modified_at <= _get_watermark(manifest)), manifest, is_whole=True
        )
    is_new = (modified_at > _get_watermark(prev_manifest)) & (
        modified_at <= _get_watermark(manifest)
    )
    return IncrementalBatch(df.filter(is_new), manifest, is_whole=False)


def _compute_digests(
    files_df: DataFrame, prev_manifest: dict | None
) -> tuple[dict, str]:
    """Return the listing's manifest and the digest of its files up to the previous watermark."""
    modified_at = F.col("modificationTime")
    file_hash = F.xxhash64("path", "length", modified_at).cast("decimal(28,0)")
    is_covered = (
        modified_at <= _get_watermark(prev_manifest) if prev_manifest else F.lit(False)
    )
    aggregates = (
        F.max(F.unix_micros(modified_at)),
        F.sum(file_hash),
        F.sum(F.when(is_covered, file_hash)),
    )
    watermark, digest, covered_digest = files_df.agg(*aggregates).first()
    return {"newest": watermark or 0, "digest": str(digest)}, str(covered_digest)


def _get_watermark(manifest: dict) -> Column:
    return F.timestamp_micros(F.lit(manifest["newest"]))
