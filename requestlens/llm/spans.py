"""Regular-expression matches with their positions, as DataFrame functions.

Spark returns the matches of a pattern but not where they are. The text
between the matches gives the positions: a match starts after all text and
all matches before it. Everything stays within the row, so no shuffle is
needed, and texts without a match cost one search.

Patterns for `find_spans` should use possessive quantifiers for repeated
groups, which keeps the search linear and its stack flat on very long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, x: total + x)


def _steps(text: Column, pattern: str, matches: str) -> Column:
    """Per match, its distance from the start of the match before, or of the text."""
    between = F.slice(F.transform(F.split(text, pattern, -1), F.length), 1, F.size(matches))
    before = F.concat(F.array(F.lit(0)), F.transform(F.slice(matches, 1, F.size(matches) - 1), F.length))
    return F.when(F.size(matches) > 0, F.zip_with(between, before, lambda x, y: x + y))


def _block_totals(steps: str) -> Column:
    """Sums over blocks of steps, so that running totals stay cheap with very many matches."""
    last = F.floor((F.size(steps) - 1) / BLOCK).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), last), lambda b: _total(F.slice(steps, b * BLOCK + 1, F.lit(BLOCK))))
    return F.when(F.size(steps) > 0, blocks)


def _spans(kind: str, matches: str, steps: str, blocks: str) -> Column:
    def span(value: Column, i: Column) -> Column:
        block = F.floor(i / BLOCK).cast("int")
        start = _total(F.slice(blocks, F.lit(1), block)) + _total(F.slice(steps, block * BLOCK + 1, i % BLOCK + 1))
        return F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value")
        )

    return F.transform(matches, span)


def find_spans(df: DataFrame, text_column: str, patterns: dict[str, str], signs: dict[str, str] | None = None) -> DataFrame:
    """Add an array column per kind with its leftmost non-overlapping matches.

    Each is a struct of kind, start, end (code points, end exclusive) and
    value, in text order. The text column must not hold NULL. `signs` may
    name, for a kind, a cheap expression that every match contains: texts
    without it are not searched further.
    """
    text, signs = F.col(text_column), signs or {}

    def matches(kind: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(patterns[kind]), F.lit(0))
        return F.when(text.rlike(signs[kind]), found).otherwise(F.array().cast("array<string>")) if kind in signs else found

    df = df.withColumns({f"_m_{k}": matches(k) for k in patterns})
    df = df.withColumns({f"_s_{k}": _steps(text, p, f"_m_{k}") for k, p in patterns.items()})
    df = df.withColumns({f"_b_{k}": _block_totals(f"_s_{k}") for k in patterns})
    df = df.withColumns({k: _spans(k, f"_m_{k}", f"_s_{k}", f"_b_{k}") for k in patterns})
    return df.drop(*[f"_{part}_{k}" for k in patterns for part in "msb"])


def overlaps(spans: Column, start: Column, end: Column) -> Column:
    """Whether any of the spans shares a character with start to end."""
    return F.exists(spans, lambda s: (s["start"] < end) & (start < s["end"]))


def listed(spans: Column) -> Column:
    """Spans as text, `kind:start:end`, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
