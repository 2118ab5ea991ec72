"""Column expressions that read the dirty text cells of an extract.

All of them are built-in Spark expressions and remain in the JVM.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from renewal_health.config import NOT_PROVIDED, PRODUCT_DELIMITERS

# Unicode white space stripped from both ends of a cell: ASCII controls and space,
# NEL, no-break space, ogham space, U+2000..U+200A, line/paragraph separators,
# narrow no-break space, medium mathematical space and the ideographic space.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")
# Dates: yyyy-M-d (other separators are replaced first) or yyyyMMdd.
_DATE_PLAIN = r"^\d{4}-\d\d-\d\d$"
_DATE_SEPARATED = r"^(\d{4}-\d{1,2}-\d{1,2})$"
_DATE_COMPACT = r"^(\d{8})$"
# A time part after a space or 'T' is dropped before matching.
_TIME_PART = r"[ T].*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (a character-set trim, no regex)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def is_blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (strip_text(c) == "")


def label_or_missing(c: Column | str) -> Column:
    """A segment label: null or empty becomes NOT_PROVIDED, other text is kept as is."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""), F.lit(NOT_PROVIDED)).otherwise(c)


# Letters the double cast accepts but a plain decimal number never contains: the
# 'd'/'f' type suffixes and hexadecimal floats ('inf' and 'nan' fail finite()).
_CAST_ONLY_LETTERS = "[dDfFxX]"


def parse_number(c: Column | str) -> Column:
    """Cell text -> double when it is a plain decimal number, else null.

    That is an optional sign, digits with or without a fraction, and an optional exponent,
    with white space around it. The cast rejects every malformed arrangement of these, also
    separators and units, and the few extra forms it accepts are excluded by their letters.
    Only cells that it rejects as they are, are stripped: it ignores common white space itself.
    May be infinite for an overflowing exponent or NaN; see finite().
    """
    t = _col(c)
    value = F.coalesce(t.try_cast("double"), strip_text(t).try_cast("double"))
    return F.when(~t.rlike(_CAST_ONLY_LETTERS), value)


def finite(value: Column | str) -> Column:
    """The value when finite, else null (NaN and infinities are unreadable)."""
    v = _col(value)
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def read_number(c: Column | str) -> Column:
    """The number a text cell holds, or null when it is missing or unreadable.

    Non-finite results (an overflowing exponent) count as unreadable.
    """
    return finite(parse_number(c))


def number_or_zero(c: Column | str) -> Column:
    """read_number with missing or unreadable values counting as zero."""
    return F.coalesce(read_number(c), F.lit(0.0))


def date_text(c: Column | str) -> Column:
    """Stripped date text without a time part after a space or 'T'."""
    return F.regexp_replace(strip_text(c), _TIME_PART, "")


def parse_date_text(t: Column | str) -> Column:
    """A date from date_text(): yyyy-M-d ('-', '/' or '.') or yyyyMMdd, else null.

    The date must exist in the calendar.
    """
    t = _col(t)
    separated = F.regexp_extract(F.translate(t, "/.", "--"), _DATE_SEPARATED, 1)
    compact = F.regexp_extract(t, _DATE_COMPACT, 1)
    parts = [F.substring(compact, start, size) for start, size in ((1, 4), (5, 2), (7, 2))]
    return F.coalesce(separated.try_cast("date"), F.concat_ws("-", *parts).try_cast("date"))


def read_date(c: Column | str) -> Column:
    """The calendar date a text cell holds, or null when missing or unreadable.

    Most cells are plain yyyy-MM-dd, which needs no rewriting before the cast.
    """
    t = _col(c)
    return F.when(t.rlike(_DATE_PLAIN), t.try_cast("date")).otherwise(parse_date_text(date_text(t)))


def date_or_default(c: Column | str, as_of: _dt.date) -> Column:
    """read_date, falling back to the run date."""
    return F.coalesce(read_date(c), F.lit(as_of))


def split_products(c: Column | str) -> Column:
    """Split delimited product text into a list, keeping order and repeats.

    Null or blank text gives an empty list; parts are stripped of white space and
    empty parts dropped. Parts are stripped one by one: looking for white space around
    delimiters within the pattern takes several times as long.
    """
    parts = F.transform(F.split(_col(c), PRODUCT_DELIMITERS), strip_text)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


# Ids of lines without one begin with this.
INVENTED_ID = "ROW-"


def customer_key(c: Column | str, position: Column | str) -> Column:
    """The id as written, or 'ROW-<position>' when it is null or empty."""
    c = _col(c)
    return F.when(c.isNull() | (c == ""),
                  F.concat(F.lit(INVENTED_ID), _col(position).cast("string"))).otherwise(c)
