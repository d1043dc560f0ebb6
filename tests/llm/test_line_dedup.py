import itertools
import random

import pytest

from clientele.llm.line_dedup import WinnowingConfig, remove_repeated_runs
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.support import assert_same_rows


def deduplicate_brute_force(rows: list[tuple], config: WinnowingConfig) -> list[tuple]:
    """Remove repeated runs of lines by checking runs of every length against all earlier runs."""
    seen, deduped_rows = set(), []
    for doc_id, text in sorted(rows):
        lines, duplicate_indices = text.split("\n"), set()
        for start, end in itertools.combinations(range(len(lines) + 1), 2):
            run = "\n".join(lines[start:end])
            if run in seen and (
                end - start >= config.min_lines or len(run.split()) >= config.min_words
            ):
                duplicate_indices.update(range(start, end))
            seen.add(run)
        deduped_rows.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in duplicate_indices
                ),
            )
        )
    return deduped_rows


@pytest.mark.parametrize(
    "rule, kinds",
    [
        (WinnowingConfig(), 12),
        (WinnowingConfig(6, 20), 3),
        (WinnowingConfig(4), 60),
        (WinnowingConfig(1), 500),
    ],
)
def test_removes_only_later_occurrences_of_repeated_runs(spark, rule, kinds):
    rng = random.Random(kinds)
    lines = [
        " ".join([str(line_id)] * (1 + line_id**2 % 55)) for line_id in range(kinds)
    ]
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 25)))) for n in range(80)]
    deduped_df = remove_repeated_runs(make_documents(spark, rows), rule)
    assert_same_rows(
        deduped_df.select("doc_id", "text").collect(),
        deduplicate_brute_force(rows, rule),
    )


def test_ignores_blank_lines_and_padding_and_preserves_edge_case_rows(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "new\n\n a\r\n\nb\t\nc\nd\n\nend\n"),
        (2, "a\nb\nother"),
        (3, "b\nc\nd"),
        (3, "b\nc\nd"),
        (4, "same\n" * 20_000 + "last"),
        (None, "a\nb\nc\nd"),
    ]
    docs_df = make_documents(spark, rows + make_edge_case_rows())
    deduped_df = remove_repeated_runs(docs_df, runs_column="runs")
    assert deduped_df.columns == [*docs_df.columns, "runs"]
    expected = [
        (1, "a\nb\nc\nd", []),
        (2, "new\n\n\nend\n", [(1, 5)]),
        (2, "a\nb\nother", []),
        (3, "", [(0, 3)]),
        (3, "", [(0, 3)]),
        (4, "same\nlast", [(1, 20_000)]),
        (None, "a\nb\nc\nd", []),
        *((*row, []) for row in make_edge_case_rows()),
    ]
    assert_same_rows(deduped_df.select("doc_id", "text", "runs").collect(), expected)

    filtered_df = remove_repeated_runs(docs_df, drop_emptied=True).select(
        "doc_id", "text"
    )
    assert_same_rows(
        filtered_df.collect(), [row[:2] for row in expected if row[0] != 3]
    )


def test_empty_corpus_returns_no_rows(spark):
    assert remove_repeated_runs(make_documents(spark, [])).isEmpty()
