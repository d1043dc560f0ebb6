import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clientele.llm import edit_filters
from clientele.llm.spelling import VariantSettings, group_variants, extract_words
from clientele.runtime import create_literal_df
from clientele.schemas import STRING, struct
from tests.llm.corpus import (
    make_documents,
    make_edge_case_rows,
    generate_words,
    add_conflicting_columns,
)
from tests.support import sort_rows, collect_sorted_rows


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    prefix_length = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[prefix_length:] == b[prefix_length + 1 :]


def group_variants_brute_force(
    occurrences, settings: VariantSettings = VariantSettings()
) -> list[tuple]:
    counts = Counter(
        word for word in occurrences if len(word or "") >= settings.least_length
    )
    freq = {
        word: count for word, count in counts.items() if count >= settings.least_count
    }
    neighbors = {
        word: [other for other in freq if is_near(word, other)] for word in freq
    }
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-freq[w], w))
        for word in freq
        if neighbors[word]
    }
    parents = {
        word: parent
        for word, parent in top_neighbor.items()
        if freq[parent] >= settings.ratio * freq[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            w,
            parents.get(w),
            find_root(w),
            freq[w],
            len(neighbors[w]),
            freq.get(parents.get(w)),
        )
        for w in freq
    )


def collect_variant_groups(
    spark, occurrences, settings: VariantSettings = VariantSettings()
) -> list[tuple]:
    words_df = add_conflicting_columns(
        create_literal_df(spark, zip(occurrences), struct(word=STRING))
    )
    return collect_sorted_rows(
        group_variants(words_df.selectExpr("*", "1 AS n", "2 AS hash"), settings)
    )


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    # The misspellings are synthetic test data.
    counts = {
        "separate": 200,
        "seperate": 20,
        "seperat": 2,
        "desperate": 2,
        "separete": 21,
    }
    counts |= {
        "xeperate": 1,
        "coloured": 2,
        "colored": 20,
        "colouredd": 20,
        "color": 99,
    }
    assert collect_variant_groups(spark, [*Counter(counts).elements(), None, ""]) == [
        ("colored", None, "colored", 20, 1, None),
        ("coloured", "colored", "colored", 2, 2, 20),
        ("colouredd", None, "colouredd", 20, 1, None),
        ("desperate", None, "desperate", 2, 0, None),
        ("separate", None, "separate", 200, 2, None),
        ("separete", None, "separete", 21, 1, None),
        ("seperat", "seperate", "separate", 2, 1, 20),
        ("seperate", "separate", "separate", 20, 2, 200),
    ]


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 1000], ids=["one pass", "three passes"]
)
def test_matches_brute_force_on_dense_vocabulary(spark, broadcast_bytes):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("abÀ😀", [8, 4, 2, 1], k=rng.randint(1, 7)))
        for _ in range(9000)
    ]
    settings = VariantSettings(least_length=1, ratio=2, broadcast_bytes=broadcast_bytes)
    expected = group_variants_brute_force(words, settings)
    assert (
        collect_variant_groups(spark, words, settings) == expected
        and len(expected) > 500
    )


def test_compares_long_words_without_truncation(spark):
    long_word = "".join(generate_words(20_000, seed=1))
    words = [long_word] * 20 + [
        long_word[:-1],
        long_word[:70_000] + "a" + long_word[70_001:],
        "a" + long_word[:-1],
    ] * 2
    assert collect_variant_groups(spark, words) == group_variants_brute_force(words)


def test_extracts_words_from_edge_case_texts(spark):
    rows = [(1, "ÉCOLE-Straße×İSTANBUL 12abc_DEF"), *make_edge_case_rows()]
    expected = [
        (doc_id, word.encode().lower().decode())
        for doc_id, text in rows
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
        if len(word) >= 4
    ]
    assert (1, "École") in expected
    assert collect_sorted_rows(
        extract_words(make_documents(spark, rows), least_length=4)
    ) == sort_rows(expected)


def test_handles_empty_vocabulary_and_rejects_invalid_settings(spark):
    for rows in ([], [(1, None), (2, "short words only")]):
        assert group_variants(extract_words(make_documents(spark, rows))).isEmpty()
    with pytest.raises(ValueError):
        VariantSettings(ratio=1)


def test_bloom_filters_have_low_false_positive_rate():
    words = sorted({"".join(generate_words(3, seed)) for seed in range(5000)})
    code_points = edit_filters.CodePoints(pa.array(words))
    layout = Counter(map(len, words))
    layout = edit_filters.FilterLayout(layout)
    hashes = code_points.word_hashes
    blocks = np.zeros(layout.blocks, np.uint64)
    block_indices = edit_filters.compute_block_indices(
        hashes, *layout.filters_of(code_points.word_lengths)
    )
    np.bitwise_or.at(blocks, block_indices, edit_filters.compute_block_masks(hashes))
    alphabet = np.unique(code_points.codes).tolist()
    window = edit_filters.FilterWindow(layout, 0, blocks)
    num_candidates = sum(
        len(batch)
        for batch, _ in edit_filters.generate_candidate_edits(
            code_points, alphabet, window
        )
    )
    assert num_candidates < 0.001 * len(code_points.codes) * len(alphabet) / 2
