"""End-to-end pipeline tests. The bad documents added to the sample corpus are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from clientele.llm.documents import read_table
from clientele.sources.tables import Table
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_words
from tests.support import assert_same_rows, collect_sorted_rows, get_sample_data_dir


def write_tables(spark, data_dir: str, rows: list[tuple]) -> list[str]:
    docs_df = make_documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    for name in ("labels", "benchmark"):
        read_table(spark, get_sample_data_dir("sf0.01"), name).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return docs_df.dtypes


def test_each_stage_drops_expected_document_and_rerun_skips_completed_stages(
    spark, data_dir, output, monkeypatch
):
    sample_df, benchmark_df = (
        read_table(spark, get_sample_data_dir("sf0.01"), t)
        for t in ("documents", "benchmark")
    )
    lines = [" ".join(generate_words(20, seed)) for seed in range(6)]
    injected_rows = [
        (2001, "what a stupid worthless idiot"),
        (2002, "\n".join(lines[:4])),
        (2003, "\n".join(lines[:4])),
        (2004, "\n".join(lines[1:])),
        (2005, " ".join(generate_words(100, seed=7))),
        (2006, " ".join(generate_words(105, seed=7))),
        (
            2007,
            " ".join(
                [
                    *generate_words(50, seed=8),
                    benchmark_df.first().text.replace("\n", " "),
                ]
            ),
        ),
    ]
    edge_case_rows = make_edge_case_rows(3000)
    input_dtypes = write_tables(
        spark,
        data_dir,
        sample_df.select("doc_id", "text").collect() + injected_rows + edge_case_rows,
    )
    chunks_df = corpus_pipeline.run(spark, data_dir, output)

    remaining_ids = {doc_id for doc_id, _ in injected_rows}
    for (name, _), dropped_id in zip(corpus_pipeline.STAGES, (2001, 2003, 2006, 2007)):
        stage_df = Table(spark, f"{output}/{name}").read()
        remaining_ids.remove(dropped_id)
        assert stage_df.dtypes == input_dtypes
        assert {
            row.doc_id
            for row in stage_df.filter("doc_id BETWEEN 2000 AND 2999").collect()
        } == remaining_ids
        edge_case_rows = (
            list(set(edge_case_rows)) if name == "near_dedup" else edge_case_rows
        )
        edge_case_df = stage_df.filter("doc_id >= 3000 OR doc_id IS NULL").select(
            "doc_id", "text"
        )
        assert_same_rows(edge_case_df.collect(), edge_case_rows)
    assert stage_df.filter("doc_id = 2004").first().text == "\n".join(lines[4:])
    assert stage_df.filter("n_chars != length(text)").isEmpty()
    assert collect_sorted_rows(
        chunks_df.filter("start = 0").select("doc_id")
    ) == collect_sorted_rows(stage_df.select("doc_id"))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, data_dir, output).count() == chunks_df.count()


def test_empty_corpus_returns_no_sequences(spark, data_dir):
    write_tables(spark, data_dir, [])
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
