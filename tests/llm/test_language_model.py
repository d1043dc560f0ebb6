import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientele.llm import restaurants
from clientele.llm.language_model import score_texts
from clientele.llm.restaurants import sample_table_counts, sample_new_table_weights
from clientele.llm.seating import PitmanYor
from clientele.llm.stirling import integrate_table_odds, iter_log_stirling_rows
from tests.llm.corpus import make_documents, make_edge_case_rows, split_words
from tests.support import assert_same_rows

END_TOKEN = None
SHORT_CHAIN = PitmanYor(burn_in=1, samples=2)


def tokenize(text: str | None) -> list:
    return [*split_words(text), END_TOKEN]


def generate_markov_texts(count: int, seed: int) -> list[str]:
    """Generate Markov chain texts in which the word index usually advances by one or two."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        steps = rng.choices([1, 2, 7, 11], [12, 5, 1, 1], k=rng.randint(1, 15))
        texts.append(" ".join(f"w{index % 20}" for index in np.cumsum(steps)))
    return texts


class ChineseRestaurant:
    """Reference Chinese restaurant process that adds and removes one customer at a time."""

    def __init__(self, discount: float, strength: float, parent, rng: random.Random):
        self.discount = discount
        self.strength = strength
        self.parent = parent
        self.draw = rng
        self.tables: dict = {}

    def weights(self, token) -> list[float]:
        base_prob = (
            self.parent.probability(token)
            if isinstance(self.parent, ChineseRestaurant)
            else self.parent
        )
        new_table_weight = self.strength + self.discount * sum(
            map(len, self.tables.values())
        )
        return [size - self.discount for size in self.tables.get(token, [])] + [
            new_table_weight * base_prob
        ]

    def probability(self, token) -> float:
        return sum(self.weights(token)) / (
            self.strength + sum(map(sum, self.tables.values()))
        )

    def seat(self, token) -> None:
        sizes = self.tables.setdefault(token, [])
        (table,) = self.draw.choices(range(len(sizes) + 1), self.weights(token))
        if table == len(sizes):
            sizes.append(0)
            if isinstance(self.parent, ChineseRestaurant):
                self.parent.seat(token)
        sizes[table] += 1

    def unseat(self, token) -> None:
        sizes = self.tables[token]
        (table,) = self.draw.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if isinstance(self.parent, ChineseRestaurant):
                self.parent.unseat(token)


def score_with_reference_sampler(
    train: list[str], test: list[str], model: PitmanYor
) -> float:
    def extract_bigrams(texts: list[str]) -> list[tuple]:
        return [
            bigram
            for text in texts
            for bigram in zip([END_TOKEN, *split_words(text)], tokenize(text))
        ]

    rng = random.Random(1)
    train_bigrams = extract_bigrams(train)
    uniform_prob = 1 / (len({token for _, token in train_bigrams}) + 1)
    parent = ChineseRestaurant(
        model.parent_discount, model.parent_strength, uniform_prob, rng
    )
    crp_by_context = {
        c: ChineseRestaurant(model.discount, model.strength, parent, rng)
        for c, _ in extract_bigrams(train + test)
    }
    samples = []
    for sweep in range(60):
        for context, token in train_bigrams:
            if sweep:
                crp_by_context[context].unseat(token)
            crp_by_context[context].seat(token)
        samples.append(
            [
                crp_by_context[context].probability(token)
                for context, token in extract_bigrams(test)
            ]
        )
    return np.log10(np.mean(samples[20:], axis=0)).sum()


def test_sampled_table_counts_match_exact_distribution():
    discount, table_weight = 0.6, 1.5
    pair = 1 - discount
    triple = (1 - discount) * (2 - discount)
    stirling_numbers = np.array(
        [triple * (3 - discount), 4 * triple + 3 * pair**2, 6 * pair, 1]
    )
    odds = stirling_numbers * table_weight ** np.arange(4)
    samples = sample_table_counts(
        np.full(100_000, 4),
        np.full(100_000, table_weight),
        discount,
        np.arange(100_000),
    )
    np.testing.assert_allclose(
        np.bincount(samples)[1:] / 100_000, odds / odds.sum(), atol=0.005
    )


@pytest.mark.parametrize("discount", [0.02, 0.5, 0.75, 0.8, 0.95])
def test_integrated_odds_match_stirling_recurrence(discount):
    table_weights = np.logspace(-6, 8, 29)
    for count, row in iter_log_stirling_rows(5000, discount):
        integrals = integrate_table_odds(
            np.full(len(table_weights), count), table_weights, discount
        )
        for table_weight, (min_tables, odds) in (
            zip(table_weights, integrals) if count in (513, 5000) else ()
        ):
            log_probs = row + np.arange(count) * np.log(table_weight)
            exact = np.exp(log_probs - np.logaddexp.reduce(log_probs))[
                min_tables - 1 :
            ][: len(odds)]
            assert np.abs(odds / odds.sum() - exact).sum() < 1e-7


@pytest.mark.parametrize("pull", [0.1, 300, 10_000, 3_000_000])
def test_integrated_odds_match_closed_form_for_large_count_and_half_discount(pull):
    count = 10**7
    ((min_tables, odds),) = integrate_table_odds(
        np.array([count]), np.array([pull]), 0.5
    )
    t = min_tables + np.arange(len(odds) - 1.0)
    exact = np.cumprod([1, *(4 * pull * (count - t) / (t * (2 * count - t - 1)))])
    assert np.abs(odds / odds.sum() - exact / exact.sum()).sum() < 1e-7
    assert exact[-1] < 1e-9 * exact.max() and (
        min_tables == 1 or exact[0] < 1e-9 * exact.max()
    )


def test_tabulated_and_integrated_odds_yield_same_table_counts(monkeypatch):
    sampler_args = (
        np.arange(200, 500),
        np.geomspace(0.01, 1e4, 300),
        0.8,
        np.arange(300),
    )
    tabulated = sample_table_counts(*sampler_args)
    monkeypatch.setattr(restaurants, "TABULATED_CUSTOMERS", 100)
    assert (sample_table_counts(*sampler_args) == tabulated).all()


@pytest.mark.parametrize("tables", [0, 40])
def test_new_table_weights_match_gamma_moments(tables):
    samples = sample_new_table_weights(
        np.full(10**6, tables), 0.5, 0.2, np.arange(10**6)
    )
    mean = 0.2 + 0.5 * tables
    assert (samples.mean(), samples.var()) == pytest.approx((mean, mean / 2), rel=0.02)


def test_scores_match_reference_gibbs_sampler(spark):
    train = generate_markov_texts(60, seed=1)
    test = generate_markov_texts(60, seed=2)
    model = PitmanYor(strength=2.0, parent_strength=2.0, burn_in=5)
    scored_df = score_texts(
        make_documents(spark, enumerate(train + test)), F.col("doc_id") >= 60, model
    )
    total = sum(row.score for row in scored_df.filter("held_out").collect())
    assert total == pytest.approx(
        score_with_reference_sampler(train, test, model), rel=0.02
    )


def test_counts_are_exact_on_edge_cases_regardless_of_partitioning(spark):
    rows = [
        *enumerate(generate_markov_texts(40, seed=1)),
        (41, "hot " * 3000),
        (42, "W1 new"),
        *make_edge_case_rows(),
    ]
    train_mask = [doc_id is not None and doc_id % 3 > 0 for doc_id, _ in rows]
    counts = Counter(
        t
        for (_, text), is_train in zip(rows, train_mask)
        if is_train
        for t in tokenize(text)
    )
    expected = [
        (
            doc_id,
            not is_train,
            len(tokens := tokenize(text)),
            sum(token in counts for token in tokens),
            total := counts.total(),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
        )
        for (doc_id, text), is_train in zip(rows, train_mask)
    ]
    docs_df = make_documents(spark, rows)
    held_out = F.col("doc_id") % 3 == 0
    scored_rows = score_texts(docs_df, held_out, SHORT_CHAIN).collect()
    assert_same_rows([row[:6] for row in scored_rows], expected)
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    partition_options = {
        "text_bytes_per_block": 30_000,
        "chunk_tokens": 50,
        "most_direct_blocks": 0,
    }
    repartitioned_df = score_texts(
        docs_df.repartition(11), held_out, SHORT_CHAIN, **partition_options
    )
    assert_same_rows(repartitioned_df.collect(), scored_rows)


def test_handles_empty_training_set_and_empty_corpus(spark):
    model = PitmanYor(burn_in=0, samples=1)
    scored_df = score_texts(make_documents(spark, [(1, "a b")]), F.lit(True), model)
    assert_same_rows(scored_df.collect(), [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)])
    assert score_texts(make_documents(spark, []), F.lit(False), model).isEmpty()
