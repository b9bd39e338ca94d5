"""Find benchmark passages in documents, allowing for a few edits.

A passage that differs from a test item in at most k characters must hold,
unchanged, at least one of any k + 1 pieces the item is cut into. One pass
over a text finds all pieces of all items; where a piece occurs, the edit
distance between the item and the text around it is computed with Myers'
bit-parallel method, which handles a whole column of the distance table at
once. Letter case and the amount of white space are ignored.

The test items are the queries of this search. They are sent to the
executors in blocks of at most `block_items`, each with its own pass over
the documents, so their number may grow.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.llm.tables import text_or_empty

ERROR_RATE = 0.08
MIN_CHARS = 40


def plain(text: str) -> str:
    """Lower case, with single blanks between words."""
    return " ".join(text.lower().split())


def closest_match(pattern: str, text: str) -> tuple[int, int]:
    """(distance, end): least edit distance of `pattern` to a substring of `text`, and its first end."""
    size = len(pattern)
    all_ones, top = (1 << size) - 1, 1 << (size - 1)
    where: dict[str, int] = {}
    for i, char in enumerate(pattern):
        where[char] = where.get(char, 0) | 1 << i
    up, down, distance = all_ones, 0, size
    best = (size, 0)
    for end, char in enumerate(text, 1):
        equal = where.get(char, 0)
        vertical = equal | down
        horizontal = (((equal & up) + up) ^ up) | equal
        rise = down | ~(horizontal | up) & all_ones
        fall = up & horizontal
        if rise & top:
            distance += 1
        elif fall & top:
            distance -= 1
        rise, fall = rise << 1 & all_ones, fall << 1 & all_ones
        up = fall | ~(vertical | rise) & all_ones
        down = rise & vertical
        if distance < best[0]:
            best = (distance, end)
    return best


def _stands_alone(text: str, start: int, end: int) -> bool:
    """Whether no word goes on across either end."""
    return not (text[max(0, start - 1) : start].isalnum() and text[start].isalnum()) and not (text[end - 1].isalnum() and text[end : end + 1].isalnum())


class ItemMatcher:
    """Search texts for a set of normalized items at once."""

    def __init__(self, items: list[str], error_rate: float, min_chars: int = MIN_CHARS):
        import ahocorasick

        self._items, self._min_chars = items, min_chars
        self._budget = [int(len(item) * error_rate) if len(item) >= min_chars else 0 for item in items]
        pieces = defaultdict(list)
        for i, item in enumerate(items):
            parts = self._budget[i] + 1
            cuts = [len(item) * p // parts for p in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces[item[start:end]].append((i, end))
        self._pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self._pieces.add_word(piece, places)
        if pieces:
            self._pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(item number, distance, end) of the closest occurrence of each item within its budget."""
        if not self._items:
            return []
        starts = defaultdict(set)
        for last, places in self._pieces.iter(text):
            for item, end in places:
                starts[item].add(last + 1 - end)
        found = []
        for item, begins in sorted(starts.items()):
            pattern, budget = self._items[item], self._budget[item]
            if len(pattern) < self._min_chars:
                whole = [b + len(pattern) for b in sorted(begins) if _stands_alone(text, b, b + len(pattern))]
                found += [(item, 0, end) for end in whole[:1]]
                continue
            best, reach = (budget + 1, 0), -1
            windows: list[list[int]] = []
            for begin in sorted(begins):
                low, high = max(0, begin - budget), begin + len(pattern) + budget
                if windows and low <= reach:
                    windows[-1][1] = high
                else:
                    windows.append([low, high])
                reach = high
            for low, high in windows:
                distance, end = closest_match(pattern, text[low:high])
                best = min(best, (distance, low + end))
            if best[0] <= budget:
                found.append((item, *best))
        return found


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    error_rate: float = ERROR_RATE,
    min_chars: int = MIN_CHARS,
    block_items: int = 20_000,
) -> DataFrame:
    """The documents that hold a test item, with up to `error_rate` edits per character.

    One row per document and item, for the closest occurrence: the id
    columns, `distance` in characters and `match_end` in the normalized
    text. Documents without a match give no row; neither do NULL or empty
    texts. Items shorter than `min_chars` after normalization must occur
    exactly and as whole words; NULL and empty ones are nowhere. Repeated rows of
    either table each give their own rows. Other columns are ignored.
    """
    passes = _search_passes(docs, items, text_column, item_id_column, item_text_column, error_rate, min_chars, block_items)
    result = [
        docs.select(docs[id_column].alias("_doc"), F.explode(found).alias("_m")).select(
            F.col("_doc").alias(id_column),
            F.col("_m.item").alias(item_id_column),
            F.col("_m.distance").alias("distance"),
            F.col("_m.match_end").alias("match_end"),
        )
        for found in passes
    ]
    return reduce(DataFrame.unionByName, result)


def without_benchmark(docs: DataFrame, items: DataFrame, *, text_column: str = "text", item_text_column: str = "text", **settings) -> DataFrame:
    """The rows of `docs` that hold no test item, all columns unchanged."""
    settings = {"item_id_column": "item_id", "error_rate": ERROR_RATE, "min_chars": MIN_CHARS, "block_items": 20_000} | settings
    for found in _search_passes(docs, items, text_column, item_text_column=item_text_column, **settings):
        docs = docs.where(F.size(found) == 0)
    return docs


def _search_passes(docs, items, text_column, item_id_column, item_text_column, error_rate, min_chars, block_items):
    """One array column of matches for each block of items."""
    known = items.select(items[item_id_column].alias("item"), text_or_empty(item_text_column).alias("text"))
    blocks = max(1, -(-known.count() // block_items))
    kind = T.ArrayType(
        T.StructType(
            [
                T.StructField("item", items.schema[item_id_column].dataType),
                T.StructField("distance", T.IntegerType()),
                T.StructField("match_end", T.IntegerType()),
            ]
        )
    )
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        kept = [(r["item"], plain(r["text"])) for r in rows]
        kept = [(item, text) for item, text in kept if text]
        yield _matches_udf(docs.sparkSession.sparkContext.broadcast(kept), error_rate, min_chars, kind)(text_or_empty(text_column))


def _matches_udf(items, error_rate: float, min_chars: int, kind: T.DataType):
    @F.pandas_udf(kind)
    def matches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        ids = [item for item, _ in items.value]
        matcher = ItemMatcher([text for _, text in items.value], error_rate, min_chars)
        for texts in batches:
            yield pd.Series(
                [
                    [{"item": ids[i], "distance": d, "match_end": end} for i, d, end in matcher.find(plain(text))]
                    for text in texts
                ]
            )

    return matches
