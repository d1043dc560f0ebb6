"""Tests for the toxicity classifier. The insults and their misspellings are synthetic."""

import itertools
import math
import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from clientele.llm import subword_model, toxicity
from clientele.llm.documents import read_table
from clientele.llm.subword_model import SubwordSettings, fit_subword_model
from clientele.llm.toxicity import (
    SampleLimits,
    drop_toxic,
    toxicity_score,
    train_toxicity_model,
)
from clientele.runtime import create_literal_df
from clientele.schemas import INT, LONG, struct
from tests.llm.corpus import make_documents, make_edge_case_rows, generate_words
from tests.support import assert_same_rows, collect_sorted_rows

LABELS = struct(doc_id=LONG, toxic=INT)
INSULTS = ["blockhead", "nincompoop", "dunderhead"]
NEUTRAL_WORDS = generate_words(400, seed=1)


def make_text(insults: list[str], seed: int) -> str:
    return " ".join(random.Random(seed).choices(NEUTRAL_WORDS, k=60) + insults)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(n, make_text([INSULTS[n % 3]] * 2 * (n % 4 == 0), n)) for n in range(400)]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    labels += [(0, 1), (1, None), (None, 1), (900, 0), (903, 0), (904, 0), (5000, 1)]
    return make_documents(spark, rows + make_edge_case_rows()), create_literal_df(
        spark, labels, LABELS
    )


def compute_ngram_buckets(text: str) -> list[int]:
    """Return the hash bucket of every character n-gram (n = 3 to 6) in each word."""
    buckets = []
    for word in re.findall(r"[^\x20\x09-\x0D]+", text):
        padded_word = f"<{word.lower().strip(string.punctuation)}>"
        for start, end in itertools.combinations(range(len(padded_word) + 1), 2):
            digest = 0
            for character in padded_word[start:end]:
                digest = (digest + ord(character)) * 0x9E3779B97F4A7C15 % 2**64
            buckets += [digest >> 42] if 3 <= end - start <= 6 else []
    return buckets


def compute_expected_probability(
    buckets: list[int], embeddings: dict, weights, bias, min_bag_size: int
) -> float:
    embedding_sum = sum(
        (embeddings.get(bucket, 0) for bucket in buckets), np.zeros(len(weights))
    )
    clean_logit, toxic_logit = (
        embedding_sum / max(len(buckets), min_bag_size) @ weights + bias
    )
    return math.exp(toxic_logit) / (math.exp(clean_logit) + math.exp(toxic_logit))


TINY_TEXTS = ["You BLOCKHEAD!", "a blockhead, a café", "a calm day", "", "you, calm 😀"]
TINY_LABELS = np.array([1, 1, 0, 0, 0])
ALL_NGRAMS_SETTINGS = SubwordSettings(
    least_contrast=0, prior_count=1, least_bag=30, epochs=3, l2=0
)


def test_scores_match_reference_ngram_averaging():
    model = fit_subword_model(pa.array(TINY_TEXTS), TINY_LABELS, ALL_NGRAMS_SETTINGS)
    assert set(model.buckets) == {
        bucket for text in TINY_TEXTS for bucket in compute_ngram_buckets(text)
    }
    texts = [*TINY_TEXTS, "blokhead " * 40]
    embeddings = dict(zip(model.buckets, model.embeddings))
    expected = [
        compute_expected_probability(
            compute_ngram_buckets(t), embeddings, model.weights, model.bias, 30
        )
        for t in texts
    ]
    np.testing.assert_allclose(
        model.probabilities(pa.array(texts)), expected, atol=1e-6
    )


def test_cross_entropy_gradients_match_finite_differences(monkeypatch):
    bags = subword_model._BagOfWords(
        pa.array(TINY_TEXTS), TINY_LABELS, ALL_NGRAMS_SETTINGS
    )
    original_step = subword_model._Adam.step
    gradient_ratios = []

    def compute_loss(embeddings, weights, bias) -> float:
        scaled = dict(zip(bags.buckets, bags.contrast[:, None] * embeddings))
        probs = [
            compute_expected_probability(
                compute_ngram_buckets(text), scaled, weights, bias, 30
            )
            for text in TINY_TEXTS
        ]
        return -(np.log(probs[:2]).mean() + np.log1p(-np.array(probs[2:])).mean()) / 2

    def step_with_gradient_check(optimizer, *gradients):
        parameters = [state[0] for state in optimizer._state]
        deltas = [np.random.default_rng(0).normal(0, 1e-7, p.shape) for p in parameters]
        loss_diff = compute_loss(*map(np.add, parameters, deltas)) - compute_loss(
            *map(np.subtract, parameters, deltas)
        )
        gradient_ratios.append(
            loss_diff
            / sum(2 * (g * delta).sum() for g, delta in zip(gradients, deltas))
        )
        original_step(optimizer, *gradients)

    monkeypatch.setattr(subword_model._Adam, "step", step_with_gradient_check)
    fit_subword_model(pa.array(TINY_TEXTS), TINY_LABELS, ALL_NGRAMS_SETTINGS)
    assert gradient_ratios == pytest.approx([1, 1, 1], rel=1e-4)


def test_drops_unseen_toxic_misspellings_and_keeps_clean_and_edge_case_rows(
    spark, labelled
):
    misspellings = ["Blockheadd!", "nincompooop", "dunderhaed"]
    toxic_rows = [
        (n, make_text([word] * 3, n))
        for n, word in enumerate(misspellings + INSULTS, 1000)
    ]
    clean_rows = [
        (n, make_text([], n)) for n in range(2000, 2050)
    ] + make_edge_case_rows()
    docs_df = make_documents(spark, toxic_rows + clean_rows)
    filtered_df = drop_toxic(docs_df, train_toxicity_model(*labelled))
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text").collect(), clean_rows)


def test_training_sample_respects_limits(labelled, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_subword_model", lambda texts, labels, _: (texts, labels)
    )
    _, labels = train_toxicity_model(*labelled, SampleLimits(rows=7))
    assert sorted(labels) == [0] * 7 + [1] * 7
    texts, _ = train_toxicity_model(*labelled, SampleLimits(size=2000))
    assert 2000 < sum(map(len, texts.to_pylist())) <= 4000


@pytest.mark.parametrize("labels", [[], [(903, 1)]])
def test_scores_are_neutral_when_a_class_is_missing(spark, labels):
    docs_df = make_documents(spark, make_edge_case_rows())
    model = train_toxicity_model(docs_df, create_literal_df(spark, labels, LABELS))
    assert set(collect_sorted_rows(docs_df.select(toxicity_score(spark, model)))) == {
        (0.5,)
    }


def test_empty_corpus_returns_no_rows(spark, labelled):
    docs_df = make_documents(spark, [])
    assert drop_toxic(docs_df, train_toxicity_model(docs_df, labelled[1])).isEmpty()
