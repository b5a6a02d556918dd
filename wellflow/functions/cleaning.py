"""Column expressions that clean state well records.

Every function takes and returns a ``Column`` built only from Spark's
built-in expressions, so a whole cleaning pass stays inside whole-stage
code generation and works the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-slant codes used by the Montana well master, with their published words.
SLANT_CODES = {
    "V": "VERTICAL",
    "D": "DIRECTIONAL",
    "H": "HORIZONTAL",
    "R": "HORIZONTAL RE-DRILL/RE-ENTRY",
    "X": "VERTICAL (CANCELED HORIZ.)",
    "Y": "DIRECTIONAL (CANCELED HORIZ.)",
    "Z": "VERTICAL (CANCELED HORIZ. RE-DRILL)",
}

# Placeholder and output date the state extracts use for "no date".

_MDY_PREFIX = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
_MY_PREFIX = r"^([0-9]{1,2})-([0-9]{4})"
_YMD_PREFIX = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_mdy(c) -> Column:
    """``M/d/yyyy`` text (padding optional, trailing text ignored) as a date.

    Impossible dates such as ``02/30/2011`` or ``00/00/0000``, junk and
    nulls become null.
    """
    return F.try_to_date(F.regexp_extract(_col(c), _MDY_PREFIX, 0), "M/d/yyyy")


def month_from_mdy(c) -> Column:
    """First day of the month of an ``M/d/yyyy`` date, or null."""
    return F.trunc(date_from_mdy(c), "month")


def month_from_my(c) -> Column:
    """First day of the month of ``M-yyyy`` text (month 1-12, padding optional)."""
    return F.try_to_date(F.regexp_extract(_col(c), _MY_PREFIX, 0), "M-yyyy")


def date_from_ymd(c) -> Column:
    """Date from the ``yyyy-MM-dd`` prefix of text such as ``1998-04-05 00:00:00``."""
    return F.try_to_date(F.regexp_extract(_col(c), _YMD_PREFIX, 0), "yyyy-M-d")


def format_mdy(d) -> Column:
    """A date written ``M/d/yyyy``; null becomes ''."""
    return F.coalesce(F.date_format(_col(d), "M/d/yyyy"), F.lit(""))


def format_month_slash(d) -> Column:
    """A month's first day written ``yyyy/M/d`` (``2015/3/1``)."""
    return F.date_format(_col(d), "yyyy/M/d")


def format_month_text(d) -> Column:
    """A month written ``MM/yyyy`` (``01/2015``)."""
    return F.date_format(_col(d), "MM/yyyy")


def digits_long(c) -> Column:
    """A volume whose trimmed text is all digits, as a long; anything else is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike("^[0-9]+$"), t.try_cast("long"))


def report_number(c, drop_commas: bool = True) -> Column:
    """A report field read as a whole number, else 0.

    Thousands separators and edge spaces are removed first (unless
    ``drop_commas`` is false); ``NO RPT``, ``1.5`` and missing fields give 0.
    """
    t = _col(c)
    if drop_commas:
        t = F.regexp_replace(t, ",", "")
    return F.coalesce(F.trim(t).try_cast("long"), F.lit(0).cast("long"))


def normalize_api(c) -> Column:
    """A well number with every ``-`` removed; no padding, trimming or truncation."""
    return F.translate(_col(c), "-", "")


def is_blank(c) -> Column:
    """True when a value is null or empty; white space counts as text."""
    return F.coalesce(_col(c) == "", F.lit(True))


def upper_text(c) -> Column:
    """Upper-cased text with null as ''."""
    return F.coalesce(F.upper(_col(c)), F.lit(""))


def text_or_empty(c) -> Column:
    """Text with null as ''."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def decode_slant(c, mapping: dict[str, str] | None = None) -> Column:
    """Expands one-letter slant codes (case-sensitive); other values pass through."""
    mapping = mapping or SLANT_CODES
    col = _col(c)
    out = None
    for code, word in mapping.items():
        out = (F.when(col == code, F.lit(word)) if out is None
               else out.when(col == code, F.lit(word)))
    return out.otherwise(col)


def is_decimal_text(c) -> Column:
    """True when text reads as a plain decimal number such as ``-102.55``."""
    return F.coalesce(F.trim(_col(c)).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), F.lit(False))


def normalize_name(c) -> Column:
    """Upper case, trimmed, runs of white space collapsed to one space."""
    return F.regexp_replace(F.trim(F.upper(_col(c))), r"\s+", " ")


def months_between_months(later, earlier) -> Column:
    """Whole calendar months from ``earlier`` to ``later`` (both first days of months)."""
    later, earlier = _col(later), _col(earlier)
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
