"""Column expressions for dates and ``timestamp_ntz`` values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.columns import ColumnOrName, as_column
from tillhouse.settings import Period

SECONDS_PER_DAY = 86_400

# Casts accept many more formats than the feeds allow, so validate the format before casting.
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}([-/])\d\d\1\d\d \d\d:\d\d:\d\d\z"


def parse_date(text: ColumnOrName) -> Column:
    """Strictly parse a yyyy-MM-dd date. Return null for invalid dates or other formats."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse a yyyy-MM-dd HH:mm:ss or yyyy/MM/dd HH:mm:ss timestamp. Return null for invalid input."""
    text = as_column(text)
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def timestamp_ntz_lit(value: date) -> Column:
    """Create a ``timestamp_ntz`` literal from a ``datetime``, or from a ``date`` at the start of the day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def days(n_days: int) -> Column:
    """Create an interval literal of ``n_days`` days."""
    return F.lit(timedelta(days=n_days))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds between two ``timestamp_ntz`` values."""
    return (as_column(end) - as_column(start)).cast("bigint")


def year_month(date_col: ColumnOrName) -> Column:
    """Format a date as yyyy-MM."""
    return F.substring(as_column(date_col).cast("string"), 1, 7)


def date_key(date_col: ColumnOrName) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(date_col) * 10_000 + F.month(date_col) * 100 + F.dayofmonth(date_col)


def date_from_key(key: ColumnOrName = "date_key") -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    key = as_column(key)
    return F.make_date(
        (key / 10_000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def date_key_within(period: Period) -> Column:
    """Build a range predicate on ``date_key`` that can be pushed down to a fact table scan."""
    start_key, end_key = (int(day.strftime("%Y%m%d")) for day in period)
    return F.col("date_key").between(start_key, end_key)


def explode_days(period: Period) -> Column:
    """Generate one row per day of the period."""
    return F.explode(F.sequence(F.lit(period.first), F.lit(period.last)))
