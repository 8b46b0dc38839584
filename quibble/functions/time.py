"""Date and time expressions.

Two families of parsers are used by the curated models:

* strict parsers (customers, call logs) accept one exact shape, keep NULL as
  NULL and fail the job on anything else, so bad exports never load silently;
* lenient parsers (social media, web forms) return NULL for any text they do
  not accept.

All results are ``timestamp_ntz`` (UTC wall-clock time) or ``date``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would let a line break follow.
DATE_SHAPE = r"^\d{4}-\d{2}-\d{2}\z"
SECONDS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# yyyy-MM-dd HH:mm:ss with a space or T, an optional fraction and an optional
# trailing Z, which is dropped.
LENIENT_TIMESTAMP_SHAPE = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?Z?\z"
DIGITS_SHAPE = r"^\d+\z"

# Epoch numbers are read by magnitude: below the first bound they are seconds,
# below the second milliseconds, below the third microseconds, otherwise
# nanoseconds.
EPOCH_SECONDS_BELOW = 31_536_000_000
EPOCH_MILLIS_BELOW = 31_536_000_000_000
EPOCH_MICROS_BELOW = 31_536_000_000_000_000


def utc_wall_clock(c: Column) -> Column:
    """A zoned timestamp as its UTC wall-clock time (needs a UTC session)."""
    return c.cast("timestamp_ntz")


def _fail(what: str, raw: Column) -> Column:
    return F.raise_error(F.concat(F.lit(f"{what}: cannot cast value '"), raw, F.lit("'")))


def strict_date(raw: Column, what: str) -> Column:
    """``yyyy-MM-dd`` text as a date; NULL stays NULL; anything else fails."""
    parsed = raw.try_cast("date")
    return (
        F.when(raw.isNull(), F.lit(None).cast("date"))
        .when(raw.rlike(DATE_SHAPE) & parsed.isNotNull(), parsed)
        .otherwise(_fail(what, raw))
    )


def strict_timestamp(raw: Column, what: str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text as a timestamp; NULL stays NULL; anything
    else fails the job."""
    parsed = raw.try_cast("timestamp_ntz")
    return (
        F.when(raw.isNull(), F.lit(None).cast("timestamp_ntz"))
        .when(raw.rlike(SECONDS_SHAPE) & parsed.isNotNull(), parsed)
        .otherwise(_fail(what, raw))
    )


def strict_whole_number(raw: Column, what: str) -> Column:
    """Decimal text as a whole number, rounded half away from zero
    (``1234.0`` gives 1234, ``7.5`` gives 8); NULL stays NULL; text that is not
    a number fails the job."""
    parsed = raw.try_cast("decimal(38,0)")
    return (
        F.when(raw.isNull(), F.lit(None).cast("bigint"))
        .when(parsed.isNotNull(), parsed.cast("bigint"))
        .otherwise(_fail(what, raw))
    )


def lenient_timestamp(raw: Column) -> Column:
    """Timestamp text in the accepted shape, else NULL (empty text, other
    layouts such as ``MM/dd/yyyy HH:mm``, junk and impossible days)."""
    normalized = F.translate(F.regexp_replace(raw, r"Z\z", ""), "T", " ")
    return F.when(raw.rlike(LENIENT_TIMESTAMP_SHAPE), normalized.try_cast("timestamp_ntz"))


def lenient_date(raw: Column) -> Column:
    """``yyyy-MM-dd`` text as a date, else NULL."""
    return F.when(raw.rlike(DATE_SHAPE), raw.try_cast("date"))


def epoch_micros(digits: Column) -> Column:
    """Epoch digits (seconds, milli-, micro- or nanoseconds by magnitude) as
    microseconds since the epoch."""
    n = digits.try_cast("decimal(38,0)")
    micros = (
        F.when(n < EPOCH_SECONDS_BELOW, n * 1_000_000)
        .when(n < EPOCH_MILLIS_BELOW, n * 1_000)
        .when(n < EPOCH_MICROS_BELOW, n)
        .otherwise(F.floor(n / 1_000))
    )
    return micros.try_cast("bigint")


def epoch_or_text_timestamp(raw: Column) -> Column:
    """Lineage time that arrives either as epoch digits or as timestamp text."""
    from_epoch = F.timestamp_micros(epoch_micros(raw)).cast("timestamp_ntz")
    return F.when(raw.rlike(DIGITS_SHAPE), from_epoch).otherwise(lenient_timestamp(raw))


def hours_crossed(start: Column, end: Column) -> Column:
    """Hour boundaries crossed between two times: both are truncated to the
    hour before subtracting, so 10:59 to 11:01 is 1 and 10:01 to 10:59 is 0.
    Negative when ``end`` precedes ``start``; NULL when either is NULL."""
    return F.timestamp_diff("HOUR", F.date_trunc("hour", start), F.date_trunc("hour", end))


def day_start(ts: Column) -> Column:
    """Midnight of the timestamp's day, still a ``timestamp_ntz``."""
    return F.date_trunc("day", ts).cast("timestamp_ntz")
