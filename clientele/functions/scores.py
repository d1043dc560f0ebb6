"""RFM scoring and segment lookup. For every metric, 1 is the best score."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientele.functions.values import collection_literal

CutPoints = Sequence[Decimal | Column | None]


def _count_cuts_below(value: Column, cuts: CutPoints) -> Column:
    """Count the cut points strictly below ``value``. Each null comparison counts as one."""
    return sum(F.when(value <= F.lit(cut), 0).otherwise(1) for cut in cuts)


def recency_score(value: Column, cuts: CutPoints) -> Column:
    """Score recency, with 1 for the lowest bin. A value on a cut point falls in the lower bin."""
    return 1 + _count_cuts_below(value, cuts)


def value_score(value: Column, cuts: CutPoints) -> Column:
    """Score frequency or revenue, with 1 for the highest bin."""
    return len(cuts) + 1 - _count_cuts_below(value, cuts)


def build_rfm_code(*scores: Column) -> Column:
    """Concatenate the scores into an RFM code, such as ``155``."""
    return F.concat(*(score.cast("string") for score in scores))


def lookup_segment(code: Column, segments: Mapping[str, str]) -> Column:
    """Return the segment for an RFM code, or null if the code is unmapped."""
    return F.try_element_at(
        collection_literal(dict(segments), "map<string,string>"), code
    )
