"""Scalar column logic: parsing, keys, labels and rates.

Every function returns a `Column` built from Spark's own expressions, so it
stays inside whole-stage code generation; none of them needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from requestlens.config import ACTION_PHRASE, CATEGORY_SYNONYMS, VALID_CATEGORIES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_day(text: Column | str) -> Column:
    """ISO timestamp text to a date, or NULL.

    The first ten characters must be a valid calendar date `yyyy-MM-dd`, and
    be followed by nothing or by `T`. Malformed text (`N/A`, `''`, month 13,
    30 February, US order) gives NULL instead of failing the job.
    """
    t = _col(text)
    shaped = t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}") & (
        (F.length(t) == 10) | (F.substring(t, 11, 1) == F.lit("T"))
    )
    return F.when(shaped, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))


def parse_instant(text: Column | str) -> Column:
    """Text `yyyy-MM-ddTHH:mm:ss.SSS` read as a UTC instant, or NULL.

    The zone is appended explicitly so that the session time zone does not
    change the result.
    """
    return F.try_to_timestamp(
        F.concat(_col(text), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")
    )


def date_key(day: Column | str) -> Column:
    """A date as the integer yyyyMMdd."""
    d = _col(day)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_to_date(key: Column | str) -> Column:
    """A yyyyMMdd integer back to a date."""
    k = _col(key)
    return F.make_date(
        F.floor(k / 10000).cast("int"),
        F.floor(k / 100).cast("int") % 100,
        (k % 100).cast("int"),
    )


def key_year(key: Column | str) -> Column:
    return F.floor(_col(key) / 10000).cast("int")


def key_month(key: Column | str) -> Column:
    return (F.floor(_col(key) / 100) % 100).cast("int")


def key_month_day(key: Column | str) -> Column:
    """The MMdd part of a yyyyMMdd key, for ranges repeated every year."""
    return (_col(key) % 10000).cast("int")


def key_day_of_year(key: Column | str) -> Column:
    return F.dayofyear(key_to_date(key))


def week_start(day: Column | str) -> Column:
    """The Monday on or before a date."""
    return F.to_date(F.date_trunc("week", _col(day)))


def parse_coordinate(text: Column | str) -> Column:
    """Plain decimal text to a double; any other text, `NaN` and `Infinity` included, gives NULL."""
    return F.when(_col(text).rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$"), _col(text).try_cast("double"))


def normalize_category(name: Column | str, synonyms: dict[str, str] | None = None) -> Column:
    """Replace exact-match synonym spellings; other values and NULL pass through."""
    c = _col(name)
    mapping = CATEGORY_SYNONYMS if synonyms is None else synonyms
    out = c
    for raw, valid in mapping.items():
        out = F.when(c == F.lit(raw), F.lit(valid)).otherwise(out)
    return out


def category_key(name: Column | str, categories: Sequence[str] = VALID_CATEGORIES) -> Column:
    """Key of a category in dim_complaint_type: its 1-based position, else NULL."""
    c = _col(name)
    out = F.lit(None).cast("int")
    for i, cat in reversed(list(enumerate(categories, start=1))):
        out = F.when(c == F.lit(cat), F.lit(i)).otherwise(out)
    return out


def category_name(key: Column | str, categories: Sequence[str] = VALID_CATEGORIES) -> Column:
    """Category name of a dim_complaint_type key; an unknown key gives NULL."""
    k = _col(key)
    out = F.lit(None).cast("string")
    for i, cat in reversed(list(enumerate(categories, start=1))):
        out = F.when(k == F.lit(i), F.lit(cat)).otherwise(out)
    return out


def split_text(text: Column | str, width: int, pieces: int, prefix: str) -> list[Column]:
    """Cut text into `pieces` columns of `width` characters (code points).

    Short text gives `''` for the missing pieces; NULL gives NULLs. Text past
    `width * pieces` characters is dropped.
    """
    t = _col(text)
    return [
        F.substring(t, i * width + 1, width).alias(f"{prefix}_{i + 1}") for i in range(pieces)
    ]


def location_key(address: Column | str, zip_code: Column | str) -> Column:
    """Natural key `address, zip`; NULL when either part is NULL."""
    return F.concat(_col(address), F.lit(", "), _col(zip_code))


def category_label(name: Column | str, descriptor: Column | str) -> Column:
    """Display label `name, descriptor`; NULL when either part is NULL."""
    return F.concat(_col(name), F.lit(", "), _col(descriptor))


def contains_action(text: Column | str, phrase: str = ACTION_PHRASE) -> Column:
    """True when the text contains the phrase (case-sensitive); NULL text is False."""
    return F.coalesce(_col(text).contains(phrase), F.lit(False))


def percentage(part: Column | str, whole: Column | str) -> Column:
    """part * 100 / whole, rounded half up to two decimals, as decimal(5,2)."""
    p = _col(part).cast("decimal(20,0)")
    w = _col(whole).cast("decimal(20,0)")
    return F.round(p * F.lit(100) / w, 2).cast("decimal(5,2)")


def loose_text(text: Column | str) -> Column:
    """Text with outer white space trimmed, inner runs collapsed, lower case."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(t, r"\s+", " "))
