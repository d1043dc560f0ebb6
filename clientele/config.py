"""Business rules and default reporting dates."""

from dataclasses import astuple, dataclass
from datetime import date

AS_OF = date(2021, 12, 22)
LAST_SNAPSHOT_DAY = date(2021, 12, 21)
LAST_LOGGED_DAY = date(2021, 12, 18)

METRICS = ("recency", "frequency", "revenue")
QUINTILES = (20, 40, 60, 80)
UNSCORED_RFM_CODE = "000"

# Tenure buckets for unsegmented members, as (maximum account age in days, label).
TENURE_LABELS = ((60, "RNP_60"), (120, "RNP_120"))
LONG_TENURE_LABEL = "RNP_120+"

# The standard segments and their RFM codes (recency, frequency, revenue; 1 is best).
SEGMENT_CODES = {
    "Champions": "111 112 121 122 131 132 211 212 221 222 231",
    "Hibernating": "453 454 455 524 525 551 552 553 554 555",
    "Promising": "151 152 153 154 155 251 252 254 255",
    "Needs Attention": "352 353 354 355 414 415 424 425 452 514 515",
    "Can not loose": "351 411 412 413 421 422 423 451 511 512 513 521 522 523",
    "Loyalist": "113 123 213 223 311 312 313 321 322 323",
    "Potential Loyalist": "114 115 124 125 214 215 224 225 253 314 315 324 325",
}
STANDARD_SEGMENTS = {
    code: name for name, codes in SEGMENT_CODES.items() for code in codes.split()
}

# Maps alternative spellings in customer profiles to their canonical values.
SYNONYMS = {"Mobile Phone": "Mobile", "Credit Card": "CC"}


@dataclass(frozen=True)
class PurchaseRules:
    """Order and member filters that determine which order rows count as purchases.

    ``order_types=None`` accepts any order type, including null. If ``member_type`` is set, only
    that type is included; otherwise, all non-null types except ``excluded_member_type`` are.
    ``blocked_ids`` are excluded in addition to those in the blocked members table.
    """

    order_types: tuple[int, ...] | None = (0, 2)
    statuses: tuple[int, ...] = (11, 12, 14, 15, 20, 74, 75)
    excluded_member_type: str = "retailer"
    member_type: str | None = None
    blocked_ids: tuple[str, ...] = ()


DEFAULT_PURCHASE_RULES = PurchaseRules()
SINGLE_STATUS_PURCHASE_RULES = PurchaseRules(order_types=None, statuses=(15,))
CONSUMER_PURCHASE_RULES = PurchaseRules(
    order_types=None, statuses=(15,), member_type="1"
)


@dataclass(frozen=True)
class MessageFormat:
    """Constant fields of a profile update message, and the number of updates per request."""

    key: str = "profileSync"
    attribute: str = "RFM Category"
    vendor_code: str | None = None
    batch_size: int = 10

    def __post_init__(self):
        if self.batch_size < 1:
            raise ValueError("batch_size must be at least 1")


@dataclass(frozen=True)
class RetryPolicy:
    """Maximum send attempts per batch in a run, with a backoff doubling from ``pause_seconds``."""

    attempts: int = 3
    pause_seconds: float = 0.0

    def __post_init__(self):
        if self.attempts < 1 or self.pause_seconds < 0:
            raise ValueError("attempts must be at least 1, and the pause not negative")


@dataclass(frozen=True)
class ThrottlePolicy:
    """Rate limit and circuit breaker settings for sending batches.

    ``offers_per_second`` limits the total request rate across all connections. After
    ``stop_after_refusals`` consecutive failures, a connection assumes the endpoint is down and
    stops sending. The batches in that failure streak stay pending instead of being dead-lettered.
    """

    offers_per_second: float | None = None
    stop_after_refusals: int | None = None

    def __post_init__(self):
        if any(limit is not None and limit <= 0 for limit in astuple(self)):
            raise ValueError("a rate and a number of refusals must be positive")


UNTHROTTLED = ThrottlePolicy()
SINGLE_OFFER = RetryPolicy(attempts=1)
THREE_OFFERS = RetryPolicy()
PROFILE_UPDATE_FORMAT = MessageFormat()
# Headers sent with every request to the marketing platform.
REQUEST_HEADERS = {"accept": "*/*", "Content-Type": "application/json"}
