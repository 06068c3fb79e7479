"""Column expressions that turn landed text into typed Silver values.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none raises on bad input, even with ANSI mode on: a value
that does not follow its rule becomes NULL. The ``parse_*`` forms expect text
that is already trimmed, so a job can trim each field once in one projection
and parse it in the next.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: the set stripped from the
# ends of landed text values.
WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

DIGITS = r"^[0-9]+$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# 'yyyy-MM-ddTHH:mm:ss.SSSZ', the publish time of landed CSV rows.
ISO_MILLIS_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]\.[0-9]{3}Z$"
# 'yyyy-MM-ddTHH:mm:ss' with an optional fraction, then 'Z'.
ISO_SECONDS_UTC = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9](\.[0-9]+)?Z$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove surrounding white space, keeping case and every inner character."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, with an empty result turned into NULL."""
    return empty_as_null(strip_ws(c))


def is_blank(c: Column | str) -> Column:
    """True when a value is NULL or only white space."""
    return F.coalesce(strip_ws(c) == "", F.lit(True))


def parse_digits(t: Column, type_name: str) -> Column:
    """Already-trimmed text made only of decimal digits, cast to an integral type; NULL when
    it has signs, separators, other characters, or does not fit the type."""
    return F.when(t.rlike(DIGITS), t.try_cast(type_name))


def digits_as(c: Column | str, type_name: str) -> Column:
    """:func:`parse_digits` of the trimmed value."""
    return parse_digits(strip_ws(c), type_name)


def parse_iso_date(t: Column) -> Column:
    """Already-trimmed 'yyyy-MM-dd' text as a date; NULL when the text or the calendar date is invalid."""
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def iso_date(c: Column | str) -> Column:
    """:func:`parse_iso_date` of the trimmed value."""
    return parse_iso_date(strip_ws(c))


def _timestamp_from_iso(t: Column) -> Column:
    # Fixed positions: yyyy-MM-ddTHH:mm:ss then an optional fraction, then 'Z'.
    # Fractions finer than microseconds are cut, never rounded up.
    frac = F.regexp_extract(t, r"\.([0-9]{1,6})", 1)
    seconds = F.concat(F.substring(t, 18, 2), F.lit("."), F.rpad(frac, 6, "0")).cast("decimal(8,6)")
    return F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 6, 2).cast("int"),
        F.substring(t, 9, 2).cast("int"),
        F.substring(t, 12, 2).cast("int"),
        F.substring(t, 15, 2).cast("int"),
        seconds,
    )


def parse_utc_millis(t: Column) -> Column:
    """Already-trimmed 'yyyy-MM-ddTHH:mm:ss.SSSZ' as a UTC wall-clock timestamp without zone, else NULL."""
    return F.when(t.rlike(ISO_MILLIS_UTC), _timestamp_from_iso(t))


def utc_millis_timestamp(c: Column | str) -> Column:
    """:func:`parse_utc_millis` of the trimmed value."""
    return parse_utc_millis(strip_ws(c))


def parse_utc(t: Column) -> Column:
    """Already-trimmed 'yyyy-MM-ddTHH:mm:ss[.fraction]Z' as a UTC wall-clock timestamp without zone, else NULL."""
    return F.when(t.rlike(ISO_SECONDS_UTC), _timestamp_from_iso(t))


def utc_timestamp(c: Column | str) -> Column:
    """:func:`parse_utc` of the trimmed value."""
    return parse_utc(strip_ws(c))


def empty_as_null(t: Column) -> Column:
    """Already-trimmed text with the empty string turned into NULL."""
    return F.when(t != "", t)


def region_key(c: Column | str) -> Column:
    """A region code as Silver stores it: trimmed and lower-cased."""
    return F.lower(strip_ws(c))
