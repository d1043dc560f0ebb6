"""Toxicity scoring with a subword classifier trained on a bounded sample and applied to all rows."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.llm.documents import (
    select_keyed_texts,
    configure_arrow_batch_size,
    sanitize_text,
)
from clientele.llm.subword_model import SubwordModel, SubwordSettings, fit_subword_model
from clientele.llm.words import release_memory
from clientele.runtime import create_literal_df, materialize
from clientele.schemas import LONG, struct

TOXICITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and bytes of labeled text per class to collect to the driver for training."""

    rows: int = 4000
    size: int = 16 * 2**20


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    settings: SubwordSettings = SubwordSettings(),
) -> SubwordModel:
    """Train on the full texts that are labeled 0 or 1 in ``labels`` (``doc_id, toxic``).

    Identical texts are deduplicated into one example, which is toxic if any of its labels is 1.
    Examples are sampled in hash order up to ``limits``. Null ids and other label values are
    ignored. If either class has no examples, the model scores every text 0.5.
    """
    valid_labels = (
        labels.filter(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    text_sizes = select_keyed_texts(docs).select(
        "doc_id", "text_key", F.octet_length("text").alias("size")
    )
    examples = materialize(
        text_sizes.distinct()
        .join(valid_labels, "doc_id")
        .groupBy("text_key", "size")
        .agg(
            F.min("doc_id").alias("doc_id"), F.max("toxic").cast("long").alias("toxic")
        )
    )
    sample_rows = []
    for label in (0, 1):
        eligible = examples.filter(
            (F.col("toxic") == label) & (F.col("size") <= limits.size)
        )
        candidates = eligible.orderBy("text_key").take(limits.rows)
        cumulative_sizes = itertools.accumulate(row.size for row in candidates)
        sample_rows += [
            (r.doc_id, r.text_key, label)
            for r, total in zip(candidates, cumulative_sizes)
            if total <= limits.size
        ]

    sample_keys = create_literal_df(
        docs.sparkSession, sample_rows, struct(doc_id=LONG, text_key=LONG, toxic=LONG)
    )
    sample = select_keyed_texts(docs).join(
        F.broadcast(sample_keys), ["doc_id", "text_key"]
    )
    model = fit_subword_model(*_collect_sample(sample.distinct()), settings)
    release_memory()
    return model


def _collect_sample(sample: DataFrame) -> tuple[pa.Array, np.ndarray]:
    table = sample.toArrow().sort_by("text_key")
    release_memory()
    return table["text"].combine_chunks(), np.array(table["toxic"], np.int8)


def toxicity_score(spark: SparkSession, model: SubwordModel) -> Column:
    """Return the probability, from 0 to 1, that ``text`` is toxic. Long texts are not truncated.

    Null text is scored as empty, identical texts get the same score, and no other column is read.
    """
    configure_arrow_batch_size(spark)
    # Broadcast plain values so that workers can unpickle them without this package installed.
    broadcast_model = spark.sparkContext.broadcast(
        vars(model) | {"settings": vars(model.settings)}
    )

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model_fields = broadcast_model.value | {
            "settings": SubwordSettings(**broadcast_model.value["settings"])
        }
        yield from (
            pa.array(SubwordModel(**model_fields).probabilities(texts))
            for texts in batches
        )
        release_memory()

    return score(sanitize_text())


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Return rows scoring below ``threshold``, with all their columns. Only ``text`` is scored."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)
