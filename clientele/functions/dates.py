"""Date helpers: strict parsing, date differences and account age."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from clientele.config import LONG_TENURE_LABEL, TENURE_LABELS

ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def get_snapshot_date(run_date: date) -> date:
    """Return the day before ``run_date``, which is the last complete day."""
    return run_date - timedelta(days=1)


def date_range(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before it starts on {start}")
    return [start + timedelta(days=n) for n in range((end - start).days + 1)]


def parse_iso_date(col_name: str) -> Column:
    """Parse a string column strictly as ``yyyy-MM-dd``. Malformed or invalid dates become null."""
    return F.when(
        F.col(col_name).rlike(ISO_DATE_PATTERN), F.col(col_name).try_cast("date")
    )


def parse_epoch_day(col_name: str) -> Column:
    """Parse a column with ``parse_iso_date`` and return the days since the Unix epoch."""
    return F.unix_date(parse_iso_date(col_name))


def format_year_month(date_col: str) -> Column:
    """Format a date column as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def days_between(end: date | Column, start: Column | str) -> Column:
    """Return the signed number of calendar days from ``start`` to ``end``."""
    return F.datediff(F.lit(end), start)


def account_age_days(as_of: date | Column) -> Column:
    """Return the account age in days on the run date, which is the day after ``as_of``."""
    return days_between(as_of, "signup_date") + 1


def tenure_bucket(days: Column) -> Column:
    """Return the tenure label for an account age. A null age gets ``LONG_TENURE_LABEL``."""
    labels = [F.when(days <= max_days, label) for max_days, label in TENURE_LABELS]
    return F.coalesce(*labels, F.lit(LONG_TENURE_LABEL))
