import hashlib
import itertools
from collections import defaultdict

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from clientele.llm.documents import read_table
from clientele.llm.exact_dedup import (
    EXACT_DUPLICATES_SQL,
    TRIE_BYTES,
    mark_exact_duplicates,
)
from clientele.llm.patricia import PatriciaTrie
from tests.llm.corpus import make_documents, make_edge_case_rows
from tests.support import assert_same_rows

KEYS = st.lists(st.text("ab", max_size=6).map(str.encode), max_size=40)


def compute_expected_owners(entries) -> list[tuple]:
    owners_by_key = defaultdict(list)
    for key, owner, count in entries:
        owners_by_key[key] += [owner] * count
    return sorted(
        (key, min(owners), len(owners)) for key, owners in owners_by_key.items()
    )


def collect_trie_entries(entries, spill_interval: int) -> list[tuple]:
    trie, spilled = PatriciaTrie(), []
    for count, entry in enumerate(entries, start=1):
        trie.insert(*entry)
        if count % spill_interval == 0:
            spilled += trie.spill(keep=entry[0])
    return [*spilled, *trie.entries()]


def find_duplicates_with_sql(docs_df) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        return connection.sql(EXACT_DUPLICATES_SQL).fetchall()


@given(KEYS, st.integers(1, 50))
def test_spilling_preserves_entries_and_emits_sorted_keys_once(keys, spill_interval):
    entries = [(key, -owner, 1) for owner, key in enumerate(keys)]
    expected = compute_expected_owners(entries)
    assert (
        compute_expected_owners(collect_trie_entries(entries, spill_interval))
        == expected
    )
    assert sorted(collect_trie_entries(sorted(entries), spill_interval)) == expected


def test_normalizes_only_ascii_whitespace_runs(spark):
    rows = [
        (5, "a b"),
        (3, "a \n\tb"),
        (4, "a\x0bb"),
        (1, " a b"),
        (2, "A b"),
        (6, "a\u00a0b"),
    ]
    marked_df = mark_exact_duplicates(make_documents(spark, rows)).drop("text_sha256")
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (1, 2, 6)]
    duplicate_rows = [(3, 3, 3, True), (4, 3, 3, False), (5, 3, 3, False)]
    assert_same_rows(marked_df.collect(), unique_rows + duplicate_rows)


@pytest.mark.parametrize("trie_bytes", [700, TRIE_BYTES])
def test_matches_sql_on_edge_cases_and_skewed_data(spark, trie_bytes):
    rows = [
        (n, "hot" if n % 3 else "x" * (n % 50)) for n in range(600)
    ] + make_edge_case_rows()
    docs_df = make_documents(spark, rows)
    assert_same_rows(
        mark_exact_duplicates(docs_df, trie_bytes).collect(),
        find_duplicates_with_sql(docs_df),
    )


def test_empty_corpus_returns_no_rows(spark):
    assert mark_exact_duplicates(make_documents(spark, [])).isEmpty()
