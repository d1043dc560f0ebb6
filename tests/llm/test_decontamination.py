"""Tests for decontamination. All benchmark items and passages derived from them are synthetic."""

import itertools
import random

import pytest

from clientele.llm import decontamination
from clientele.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    drop_contaminated,
    mark_contaminated,
)
from clientele.llm.documents import read_table
from clientele.operators.joins import lookup_join
from clientele.runtime import create_literal_df
from clientele.schemas import LONG, STRING, struct
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_words
from tests.support import assert_same_rows

ITEMS = struct(item_id=LONG, text=STRING)


def find_overlapping_tokens(doc: list[str], item: list[str]) -> set[int]:
    """Find overlapping token positions by brute force over every alignment and window."""
    window_size, positions = min(16, len(item)), set()
    for offset in range(-len(item), len(doc)):
        matches = [
            n
            for n, word in enumerate(item, offset)
            if 0 <= n < len(doc) and doc[n] == word
        ]
        for start in matches:
            window = [n for n in matches if start <= n < start + window_size]
            if len(window) >= window_size - window_size * 3 // 16:
                positions.update(range(start, window[-1] + 1))
    return positions


@pytest.mark.parametrize(
    "bounds",
    [{}, {"most_broadcast": 150}, {"most_broadcast": 0, "seeds_per_filter": 150}],
    ids=["broadcast", "one filter", "two filters"],
)
def test_overlaps_match_brute_force(spark, bounds):
    rng = random.Random(1)
    words = generate_words(6, seed=1)
    items = [rng.choices(words, k=size) for size in (8, 11, 14, 16, 30, 45)]
    docs = []
    for _ in range(120):
        passage = [
            w if rng.random() < 0.8 else "other"
            for w in rng.choice(items)[rng.randrange(3) :]
        ]
        docs.append(
            rng.choices(words, k=rng.randrange(12))
            + passage
            + words[: rng.randrange(3)]
        )
    overlaps = find_benchmark_overlaps(
        make_documents(spark, enumerate(map(" ".join, docs))),
        create_literal_df(spark, enumerate(map(" ".join, items)), ITEMS),
        **bounds,
    )
    expected = [
        (doc_id, item_id, token)
        for (doc_id, doc), (item_id, item) in itertools.product(
            enumerate(docs), enumerate(items)
        )
        for token in find_overlapping_tokens(doc, item)
    ]
    assert 30 < len({row[0] for row in expected}) < 110
    actual = [
        (r.doc_id, r.item_id, n)
        for r in overlaps.collect()
        for n in range(r.start, r.end)
    ]
    assert_same_rows(actual, expected)


def test_ignores_case_and_punctuation_and_keeps_edge_case_rows(spark):
    item = generate_words(20, seed=1)
    cjk_text = "一二三四五六七八九十百千万"
    items = [
        *[(1, " ".join(item))] * 2,
        (2, None),
        (3, ""),
        (4, "too short"),
        (None, cjk_text),
    ]
    contaminated = [
        *[(1, "Intro: " + ",\n".join(item).upper())] * 2,
        (None, " ".join(item[3:16])),
        (2, " ".join(generate_words(50_000, seed=2) + item)),
        (3, f"零{cjk_text}。"),
    ]
    clean = [(1, "too short"), (4, " ".join(item[:12])), *make_edge_case_rows()]
    docs = make_documents(spark, contaminated + clean)
    benchmark = create_literal_df(spark, items, ITEMS)

    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_same_rows(clean_df.select("doc_id", "text").collect(), clean)
    flagged_df = (
        mark_contaminated(docs, benchmark).filter("contaminated").drop("contaminated")
    )
    spans = [(1, 1, 21), (1, 1, 21), (1, 0, 13), (1, 50_000, 50_020), (None, 1, 14)]
    assert_same_rows(
        flagged_df.collect(),
        [(row[0], [(*span, 1)]) for row, span in zip(contaminated, spans)],
    )


def test_large_benchmark_shuffles_few_seeds_from_clean_text(spark, monkeypatch):
    shuffled_counts = []

    def spy_join(candidates, *args):
        shuffled_counts.append(candidates.count())
        return lookup_join(candidates, *args)

    monkeypatch.setattr(decontamination, "lookup_join", spy_join)
    items = [(n, " ".join(generate_words(40, seed=n))) for n in range(100)]
    docs = make_documents(
        spark,
        [(1, " ".join(generate_words(50_000, seed=500))), (2, items[7][1]), (3, None)],
    )
    overlaps = find_benchmark_overlaps(
        docs, create_literal_df(spark, items, ITEMS), most_broadcast=1000
    )
    assert_same_rows(overlaps.drop("text_key").collect(), [(2, 7, 0, 40, 1)])
    assert shuffled_counts[0] < 300


def test_short_items_require_full_match_and_threshold_is_configurable(spark):
    seven_words = generate_words(7, seed=1)
    two_words = generate_words(2, seed=2)
    benchmark = create_literal_df(
        spark, enumerate(map(" ".join, [seven_words, two_words])), ITEMS
    )
    texts = [
        seven_words,
        ["before", *two_words, "between", *two_words],
        seven_words[:6],
        [*seven_words[:6], "other"],
    ]
    docs = make_documents(spark, enumerate(map(" ".join, texts)))
    assert_same_rows(
        mark_contaminated(docs, benchmark).collect(),
        [
            (0, True, [(0, 0, 7, 1)]),
            (1, False, [(1, 1, 3, 1), (1, 4, 6, 1)]),
            (2, False, []),
            (3, False, []),
        ],
    )
    assert drop_contaminated(docs, benchmark, SpacedSeeds(convicting=1)).count() == 2


@pytest.mark.parametrize("most_broadcast", [10**6, 0])
def test_frequent_seeds_preserve_token_coverage(spark, most_broadcast):
    rng = random.Random(2)
    words = generate_words(30, seed=1)
    header = generate_words(14, seed=2)
    items = [
        rng.choices(words, k=5) + header[: rng.choice([9, 11, 14])] for _ in range(24)
    ]
    items = [item + rng.choices(words, k=4) for item in items]
    docs = [
        [w if rng.random() < 0.85 else "other" for w in rng.choice(items)]
        for _ in range(60)
    ]
    overlaps = find_benchmark_overlaps(
        make_documents(spark, enumerate(map(" ".join, docs))),
        create_literal_df(spark, enumerate(map(" ".join, items)), ITEMS),
        SpacedSeeds(crowd=2),
        most_broadcast,
    ).collect()
    expected = {
        (doc_id, token, item_id)
        for (doc_id, doc), (item_id, item) in itertools.product(
            enumerate(docs), enumerate(items)
        )
        for token in find_overlapping_tokens(doc, item)
    }
    actual = {
        (r.doc_id, token, r.item_id)
        for r in overlaps
        for token in range(r.start, r.end)
    }
    assert actual <= expected and {row[:2] for row in actual} == {
        row[:2] for row in expected
    }
    assert {row.n_items > 1 for row in overlaps} == {False, True}


@pytest.mark.parametrize("shared_words", [8, 14])
def test_shared_phrase_does_not_cause_join_explosion(spark, monkeypatch, shared_words):
    phrase = generate_words(shared_words, seed=0)
    original_join = decontamination._hits
    hit_counts = []

    def spy_join(*args, **kwargs):
        hit_counts.append(original_join(*args, **kwargs).count())
        return original_join(*args, **kwargs)

    monkeypatch.setattr(decontamination, "_hits", spy_join)
    texts = [
        (n, " ".join(phrase + [f"w{n}x{i}" for i in range(20)])) for n in range(1, 1000)
    ]
    docs = make_documents(spark, texts[499:])
    benchmark = create_literal_df(spark, texts[:500], ITEMS)
    overlaps = find_benchmark_overlaps(docs, benchmark).drop("text_key").collect()
    grouped_overlaps = [
        (doc_id, 1, 0, 14, 500) for doc_id, _ in texts[499:] if shared_words == 14
    ]
    assert_same_rows(overlaps, [(500, 500, 0, shared_words + 20, 1), *grouped_overlaps])
    assert sum(hit_counts) < 40 * 500


def test_empty_tables(spark):
    docs = make_documents(spark, make_edge_case_rows())
    benchmark = create_literal_df(spark, make_edge_case_rows()[:4], ITEMS)
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(
        make_edge_case_rows()
    )
    assert mark_contaminated(docs.limit(0), benchmark).isEmpty()


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="masks miss"):
        SpacedSeeds(masks=("11111",))
