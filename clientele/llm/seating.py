"""Block, shard and chunk handlers for fitting and applying the Pitman-Yor language model.

A pair that occurs once always has one table, so only repeated pairs are resampled. During sampling,
blocks and shards refer only to those pairs' words (flagged ``busy``), by index rather than string.
Each draw is keyed by the seed, the step and its word or pair, so scores do not depend on the grid.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from clientele.llm.pair_grid import (
    CONTEXT,
    DISH,
    Block,
    Grid,
    merge_vocabularies,
    hash_words,
)
from clientele.llm.parcels import Message, encode_message, decode_payload
from clientele.llm.restaurants import (
    derive_keys,
    sample_table_counts,
    sample_new_table_weights,
    predictive_probability,
)
from clientele.llm.words import lengths_to_offsets, sum_segments

Inbox = dict[str, dict[int, bytes]]
# RNG stream IDs, in addition to CONTEXT (context weights) and DISH (parent table counts).
_PAIR, _PARENT = 2, 3


@dataclass(frozen=True)
class PitmanYor:
    """Discount and strength hyperparameters for the context restaurants and their shared parent.

    After ``burn_in`` Gibbs sweeps, predictions are averaged over the next ``samples`` sweeps.
    """

    discount: float = 0.75
    strength: float = 10.0
    parent_discount: float = 0.8
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if (
            min(self.strength, self.parent_strength, self.samples) <= 0
            or self.burn_in < 0
        ):
            raise ValueError(
                "strengths and samples must be positive, and burn_in not negative"
            )


class ParentCounts(NamedTuple):
    """Counts of total and distinct training tokens, and of the parent's customers and tables."""

    tokens: int = 0
    dishes: int = 0
    customers: int = 0
    tables: int = 0


@dataclass(frozen=True)
class Sweep:
    """One Gibbs sweep. ``parents`` holds the parent's totals after each previous step."""

    model: PitmanYor
    grid: Grid
    parents: tuple[ParentCounts, ...] = ()

    def open_block(self, address: int, inbox: Inbox) -> Iterator[Message]:
        """Initialize one table per pair, send ``words`` to shards and store ``repeated`` pairs."""
        block = Block(inbox["pairs"], self.grid)
        is_repeated = block.customers > 1
        active_ids, routes, keys = [], [], []
        for role, word_ids in enumerate(block.ends):
            customers = np.bincount(word_ids, block.customers).astype(np.int64)
            pair_counts = np.bincount(
                word_ids[block.customers > 0], minlength=len(customers)
            )
            is_active = np.bincount(word_ids[is_repeated], minlength=len(customers)) > 0
            for shard, span in block.by_shard(role):
                values = {
                    "customers": customers[span],
                    "pairs": pair_counts[span],
                    "busy": is_active[span],
                }
                yield encode_message(
                    shard, address, "words", words=block.words[role][span], **values
                )
            active_ids.append((np.cumsum(is_active) - 1)[word_ids[is_repeated]])
            routes.append(
                {
                    shard: int(is_active[span].sum())
                    for shard, span in block.by_shard(role)
                }
            )
            keys.append(hash_words(block.words[role].filter(is_active)))
        values = {
            "ends": np.stack(active_ids),
            "customers": block.customers[is_repeated],
            "routes": routes,
        }
        yield encode_message(
            address, address, "repeated", contexts=keys[0], dishes=keys[1], **values
        )

    def open_shard(self, address: int, inbox: Inbox) -> Iterator[Message]:
        """Aggregate the blocks' ``words`` into a ``ledger`` of counts, dropping the strings."""
        if not inbox["words"]:
            yield address, address, "repeated", inbox["repeated"][address]
            return
        decoded = [decode_payload(content) for content in inbox["words"].values()]
        words, id_maps = merge_vocabularies([values["words"] for values in decoded])
        word_ids = np.concatenate(id_maps)
        totals = {
            name: np.bincount(
                word_ids, np.concatenate([v[name] for v in decoded])
            ).astype(np.int64)
            for name in ("customers", "pairs")
        }
        is_active = np.concatenate([values["busy"] for values in decoded])
        routes = dict(zip(inbox["words"], map(len, id_maps)))
        # Words that occur once are never sampled, so they need no RNG key.
        totals["keys"] = hash_words(words.filter(totals["customers"] > 1))
        yield encode_message(
            address,
            address,
            "ledger",
            place=word_ids,
            busy=is_active,
            routes=routes,
            **totals
        )

    def tally(self, address: int, inbox: Inbox) -> Iterator[Message]:
        """Aggregate each word's table counts and send its sampling weight to the blocks.

        For a context, this is its restaurant's new-table weight. For a dish, the tables are the
        parent's customers, whose seating is resampled here. A block's ``seatings`` pass through.
        """
        if not inbox["ledger"]:
            yield from (
                (address, address, "seatings", content)
                for content in inbox["seatings"].values()
            )
            return
        shard_counts = _Ledger(inbox["ledger"][address])
        tables = shard_counts.tables(inbox["tables"], samples=1)[0]
        if self.grid.role(address) == CONTEXT:
            keys = self._keys(shard_counts.keys, CONTEXT, len(self.parents))
            weights = np.zeros(len(tables))
            hyperparams = (self.model.discount, self.model.strength)
            weights[shard_counts.recurs] = sample_new_table_weights(
                tables[shard_counts.recurs], *hyperparams, keys
            )
        else:
            parent_tables = self._seat_in_parent(
                shard_counts, tables, len(self.parents)
            )
            weights = tables - self.model.parent_discount * parent_tables
            sums = (
                counts.sum()
                for counts in (
                    shard_counts.customers,
                    tables > 0,
                    tables,
                    parent_tables,
                )
            )
            yield address, address, "parent", " ".join(map(str, sums)).encode()
        for block, word_ids in shard_counts.busy_places.items():
            yield encode_message(
                block, address, "weights", weights=weights[word_ids].astype(np.float32)
            )

    def reseat(self, address: int, inbox: Inbox) -> Iterator[Message]:
        """Resample a block's repeated pairs, saving table counts to ``seatings`` after burn-in."""
        pairs = decode_payload(inbox["repeated"][address])
        context_weights, dish_weights = (
            np.concatenate(
                [decode_payload(inbox["weights"][shard])["weights"] for shard in route]
            )[word_ids]
            for route, word_ids in zip(pairs["routes"], pairs["ends"])
        )
        weights = context_weights * self._from_parent(
            dish_weights.astype(float), 0, self.parents[-1]
        )
        context_ids, dish_ids = pairs["ends"]
        keys = derive_keys(pairs["contexts"][context_ids], pairs["dishes"][dish_ids])
        keys = self._keys(keys, _PAIR, len(self.parents))
        tables = sample_table_counts(
            pairs["customers"].astype(np.int64), weights, self.model.discount, keys
        )
        yield from _emit_table_counts(address, pairs, tables[None])
        if len(self.parents) > self.model.burn_in:
            previous_samples = [
                decode_payload(content)["tables"]
                for content in inbox["seatings"].values()
            ]
            yield encode_message(
                address,
                address,
                "seatings",
                tables=np.vstack([*previous_samples, tables]),
            )

    def report_samples(self, address: int, inbox: Inbox) -> Iterator[Message]:
        """Send a block's table counts for all retained samples to the shards."""
        tables = decode_payload(inbox["seatings"][address])["tables"]
        yield from _emit_table_counts(
            address, decode_payload(inbox["repeated"][address]), tables
        )

    def tally_samples(self, address: int, inbox: Inbox) -> Iterator[Message]:
        """Send each block the ``totals`` of all its words for every retained sample."""
        shard_counts = _Ledger(inbox["ledger"][address])
        totals = {
            "customers": shard_counts.customers,
            "tables": shard_counts.tables(inbox["tables"], self.model.samples),
        }
        if self.grid.role(address) == DISH:
            steps = enumerate(totals["tables"], start=self.model.burn_in + 1)
            totals["parent_tables"] = np.stack(
                [self._seat_in_parent(shard_counts, t, s) for s, t in steps]
            )
        # Dictionary-encode the totals, since most words are rare and share the same values.
        unique_totals, inverse = _unique_columns(np.vstack(list(totals.values())))
        for block, word_ids in shard_counts.places.items():
            used_ids, local_ids = np.unique(inverse[word_ids], return_inverse=True)
            yield encode_message(
                block,
                address,
                "totals",
                kinds=unique_totals[:, used_ids],
                kind=local_ids,
            )

    def predict(self, address: int, inbox: Inbox) -> Iterator[Message]:
        """Reply to each sender with its pairs' log10 mean probabilities and dish counts."""
        block = Block(inbox["pairs"], self.grid)
        model = self.model
        samples = self.model.samples
        context_ids, dish_ids = block.ends
        by_context, by_dish = (
            np.hstack(
                [
                    _decode_totals(inbox["totals"][shard])
                    for shard, _ in block.by_shard(role)
                ]
            )
            for role in (CONTEXT, DISH)
        )
        table_samples = decode_payload(inbox["seatings"][address])["tables"]
        tables = np.minimum(block.customers, 1)
        prob_sum = np.zeros(len(dish_ids))
        for sample, parent in enumerate(self.parents[-samples:]):
            tables[block.customers > 1] = table_samples[sample]
            parent_probs = self._from_parent(
                by_dish[1 + sample], by_dish[1 + samples + sample], parent
            )
            context_totals = (
                by_context[0][context_ids],
                by_context[1 + sample][context_ids],
            )
            prob_sum += predictive_probability(
                block.customers,
                tables,
                *context_totals,
                parent_probs[dish_ids],
                model.discount,
                model.strength
            )
        scores = np.log10(prob_sum / samples).astype(np.float32)
        unique_counts, count_ids = np.unique(by_dish[0], return_inverse=True)
        yield from _emit_score_responses(
            address, block.asked, scores, unique_counts, count_ids[dish_ids]
        )

    def relay_pairs(self, address: int, inbox: Inbox) -> Iterator[Message]:
        """Merge chunks' ``pairs`` for one grid row, forward them and store their ``layout``."""
        merged = Block(inbox["pairs"], self.grid)
        rank, messages = merged.by_block(address, self.grid)
        yield from messages
        requested_pairs = np.concatenate(list(merged.asked.values()))
        routes = {chunk: len(pairs) for chunk, pairs in merged.asked.items()}
        yield encode_message(
            address, address, "layout", pair=rank[requested_pairs], routes=routes
        )

    def relay_scores(self, address: int, inbox: Inbox) -> Iterator[Message]:
        """Forward the blocks' score responses to the requesting chunks."""
        layout, (scores, counts) = decode_payload(
            inbox["layout"][address]
        ), _read_score_responses(inbox)
        split_points = lengths_to_offsets(list(layout["routes"].values()))[1:-1]
        requests = dict(zip(layout["routes"], np.split(layout["pair"], split_points)))
        yield from _emit_score_responses(
            address, requests, scores, *np.unique(counts, return_inverse=True)
        )

    def score_documents(self, address: int, inbox: Inbox) -> pa.Table:
        """Aggregate the blocks' pair scores for each document in a chunk."""
        layout = decode_payload(inbox["layout"][address])
        parent = self.parents[-1]
        scores, counts = _read_score_responses(inbox)
        add_one_scores = np.log10((counts + 1.0) / (parent.tokens + parent.dishes + 1))
        pair_ids = layout["pair"]
        offsets = lengths_to_offsets(layout["lengths"])
        return pa.table(
            {
                "doc_id": pa.array(layout["doc_ids"], pa.int64()),
                "held_out": ~layout["trains"],
                "n_tokens": np.diff(offsets),
                "n_known": sum_segments((counts > 0)[pair_ids], offsets),
                "train_tokens": np.full(len(offsets) - 1, parent.tokens),
                "base_score": sum_segments(add_one_scores[pair_ids], offsets),
                "score": sum_segments(scores[pair_ids], offsets),
            }
        )

    def _keys(self, keys: np.ndarray, stream_id: int, step: int) -> np.ndarray:
        return derive_keys(keys, self.model.seed, 4 * step + stream_id)

    def _seat_in_parent(
        self, shard_counts: "_Ledger", customers: np.ndarray, step: int
    ) -> np.ndarray:
        tables = np.minimum(customers, 1)
        if step:
            discount = self.model.parent_discount
            strength = self.model.parent_strength
            previous_tables = np.array([self.parents[step - 1].tables])
            key = np.zeros(1)
            (parent_weight,) = sample_new_table_weights(
                previous_tables, discount, strength, self._keys(key, _PARENT, step)
            )
            keys = self._keys(shard_counts.keys, DISH, step)
            weights = np.full(len(keys), parent_weight / (self.parents[0].dishes + 1))
            tables[shard_counts.recurs] = sample_table_counts(
                customers[shard_counts.recurs], weights, discount, keys
            )
        return tables

    def _from_parent(self, customers, tables, parent: ParentCounts) -> np.ndarray:
        """Return the parent's probabilities, with a uniform base over known words + one unknown."""
        hyperparams = self.model.parent_discount, self.model.parent_strength
        uniform_prob = 1 / (parent.dishes + 1)
        return predictive_probability(
            customers,
            tables,
            parent.customers,
            parent.tables,
            uniform_prob,
            *hyperparams
        )


class _Ledger:
    """A shard's fixed per-word counts and the indices of the words that each block uses."""

    def __init__(self, content: bytes):
        values = decode_payload(content)
        self.customers = values["customers"].astype(np.int64)
        self.recurs = self.customers > 1
        self.keys = values["keys"]
        self._pairs = values["pairs"].astype(np.int64)
        split_points = lengths_to_offsets(list(values["routes"].values()))[1:-1]
        self.places = dict(
            zip(values["routes"], np.split(values["place"], split_points))
        )
        block_masks = zip(self.places.items(), np.split(values["busy"], split_points))
        self.busy_places = {
            block: word_ids[is_active] for (block, word_ids), is_active in block_masks
        }

    def tables(self, payloads: dict[int, bytes], samples: int) -> np.ndarray:
        """Count tables per sample and word: one per pair, plus the extras reported by blocks."""
        tables = np.tile(self._pairs, (samples, 1))
        for block, content in payloads.items():
            tables[:, self.busy_places[block]] += decode_payload(content)[
                "further"
            ].astype(np.int64)
        return tables


def _emit_table_counts(
    address: int, pairs: dict, table_samples: np.ndarray
) -> Iterator[Message]:
    """Emit table counts per sample and ``busy`` word, excluding each pair's first table."""
    for route, word_ids in zip(pairs["routes"], pairs["ends"]):
        offsets = lengths_to_offsets(list(route.values()))
        extra_tables = np.stack(
            [np.bincount(word_ids, tables - 1, offsets[-1]) for tables in table_samples]
        )
        for shard, shard_tables in zip(
            route, np.split(extra_tables.astype(np.int64), offsets[1:-1], axis=1)
        ):
            yield encode_message(shard, address, "tables", further=shard_tables)


def _emit_score_responses(
    address: int,
    requests: dict,
    scores: np.ndarray,
    unique_counts: np.ndarray,
    count_ids: np.ndarray,
) -> Iterator[Message]:
    """Emit each sender's pair scores and dictionary-encoded dish counts."""
    for sender, pair_ids in requests.items():
        used_ids, local_ids = np.unique(count_ids[pair_ids], return_inverse=True)
        values = {
            "scores": scores[pair_ids],
            "counts": unique_counts[used_ids],
            "count": local_ids,
        }
        yield encode_message(sender, address, "scores", **values)


def _read_score_responses(inbox: Inbox) -> tuple[np.ndarray, np.ndarray]:
    """Return the score and dish count of every requested pair, in send order."""
    responses = [decode_payload(content) for content in inbox["scores"].values()]
    scores = np.concatenate([response["scores"] for response in responses])
    return scores, np.concatenate(
        [response["counts"][response["count"]] for response in responses]
    )


def _decode_totals(content: bytes) -> np.ndarray:
    """Decode count rows: customers, tables per sample and, for dishes, parent tables per sample."""
    values = decode_payload(content)
    return values["kinds"].astype(np.int64)[:, values["kind"]]


def _unique_columns(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort(matrix)
    is_first = np.concatenate([[True], np.diff(matrix[:, order]).any(axis=0)])
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_first) - 1
    return matrix[:, order[is_first]], inverse
