import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer
from clientele.llm.best_fit import best_fit_decreasing
from clientele.llm.documents import read_table
from clientele.llm.packing import ID_TYPE, PackingConfig, pack_documents
from clientele.llm.tokenizing import Vocabulary
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_words
from tests.support import assert_same_rows, session_settings


def compute_expected_chunks(
    rows, vocabulary: Vocabulary, window_size: int
) -> list[tuple]:
    """Tokenize each text in full and return its ``(doc_id, start, doc_tokens, ids)`` chunks."""
    tokenizer = Tokenizer.from_str(vocabulary.read())
    chunks = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], ID_TYPE
        )
        starts = range(0, len(token_ids), window_size)
        chunks += [
            (doc_id, s, len(token_ids), token_ids[s : s + window_size].tobytes())
            for s in starts
        ]
    return chunks


@given(st.data(), st.integers(1, 33))
def test_best_fit_decreasing_matches_brute_force(data, capacity):
    lengths = np.array(data.draw(st.lists(st.integers(1, capacity), min_size=1)))
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if candidates := [load for load in bin_loads if load + length <= capacity]:
            bin_loads[bin_loads.index(max(candidates))] += length
        else:
            bin_loads.append(length)
    bin_ids, _ = best_fit_decreasing(lengths, capacity)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(bin_loads)


@pytest.mark.parametrize("vocabulary", [Vocabulary("byte_bpe_50k.json")])
def test_packs_every_token_exactly_once_on_edge_cases(spark, vocabulary):
    rows = [
        (n, " ".join(generate_words(n, seed=n % 5))) for n in range(60)
    ] + make_edge_case_rows()
    rows += [
        (60, "It's \u0301e\u0301 ΟΔΟΣ 12 <|endoftext|> a\u2003b\x1cc 's"),
        (61, "a " * 63),
    ]
    config = PackingConfig(window=64, padding_id=7, pool_tokens=500)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        sequences = pack_documents(
            make_documents(spark, rows), vocabulary, config
        ).collect()

    actual_chunks = []
    for _, token_ids, chunks in sequences:
        token_ids = np.frombuffer(token_ids, ID_TYPE)
        position = 0
        for doc_id, start, length, doc_tokens, offset in chunks:
            assert offset == position
            position += length
            actual_chunks.append(
                (doc_id, start, doc_tokens, token_ids[offset:position].tobytes())
            )
        assert token_ids[position:].tolist() == [7] * (64 - position)
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert_same_rows(actual_chunks, compute_expected_chunks(rows, vocabulary, 64))
