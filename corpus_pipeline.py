"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data folder contains ``documents``, ``labels`` and ``benchmark``. Each stage reads the full
output of the previous one. All stages except the last preserve the input columns, and keep rows
with a missing id or text unless the text itself fails a filter. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from clientele.llm.decontamination import drop_contaminated
from clientele.llm.documents import read_table
from clientele.llm.jobs import WORD_BPE, fit_toxicity
from clientele.llm.line_dedup import remove_repeated_runs
from clientele.llm.near_dedup import drop_near_duplicates
from clientele.llm.packing import pack_documents, build_piece_index
from clientele.llm.toxicity import drop_toxic
from clientele.runtime import build_session, resolve_output_folder
from clientele.sources.folders import pin_settings
from clientele.sources.tables import Table


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled documents.

    The score depends only on the full text, however long, so duplicate rows get the same result.
    The 0.7 rejection threshold is inclusive. Null text is scored as empty, and other columns pass
    through regardless of their names.
    """
    return drop_toxic(docs, fit_toxicity(spark, docs, sf_dir))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, update ``n_chars``, and drop documents left empty.

    The first occurrence of a run, by id and then by line, is kept, so duplicate rows get the same
    result. Long texts are searched in full. Null and empty texts pass through, as do other columns
    regardless of their names.
    """
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return remove_repeated_runs(docs, length_column=length_column, drop_emptied=True)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Duplicate rows are reduced to one. Long texts are compared in full, and texts without words are
    never treated as duplicates. Other columns pass through regardless of their names.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Long texts are searched in full, and duplicate rows get the same result. Benchmark items shorter
    than five tokens never cause a drop. Null and empty texts pass through, as do other columns
    regardless of their names.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2,048-token sequence.

    Long texts are split into several pieces, and null or empty text yields only the EOS token.
    Duplicate rows are all packed, with equal-length pieces in input order. Other columns are
    ignored.
    """
    return build_piece_index(pack_documents(docs, WORD_BPE))


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the stages to ``documents``, writing each one's result as Parquet under ``output``.

    Rerunning with the same ``output`` resumes after the last completed stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    folder = resolve_output_folder(spark, output)
    pin_settings(spark, folder, data=sf_dir)
    for name, stage in STAGES:
        stage_table = Table(spark, f"{folder}/{name}")
        if not stage_table.version:
            stage_table.replace(stage(spark, docs, sf_dir))
        docs = stage_table.read()
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument("data", help="folder of the input tables, or catalog:DATABASE")
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
