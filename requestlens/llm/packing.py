"""Pack tokenized documents into fixed windows, best fit first.

Each task tokenizes its own documents, cuts overlong ones into full windows
and packs the remainders, so no text or token crosses the network. Packing
orders the remainders by falling length and puts each one into the open
window it fills most tightly; a segment tree over the remaining capacities
finds that window in log(window) steps. A task holds a few numbers per
document, for at most `group_size` documents at a time.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from requestlens.llm.tables import text_or_empty

CACHED_WORDS = 800_000
WORDS_AT_ONCE = 4096
PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,;:!?|()*#-]*)")
NOTHING = re.compile(r"(?!)")


class WordTokenizer:
    """Token ids of a text as packed unsigned 32-bit little-endian integers.

    The vocabulary never joins text across a blank, so each stretch between
    blanks is tokenized once and its ids are looked up from then on. The
    lookup table, `known` if given, starts anew when it holds CACHED_WORDS
    entries. Most new stretches are an English word with or without
    punctuation behind it, which the vocabulary's model can take as they are;
    the full tokenizer gets the others, many in one text.
    """

    def __init__(self, tokenizer_json: str, known: dict[str, bytes] | None = None):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._ids = {} if known is None else known
        sample = "Word?!"
        whole = self._tokenizer.encode(sample, add_special_tokens=False).ids
        self._plain = PLAIN_WORD if self._by_model("word") + self._by_model("?!") == _packed(whole) else NOTHING

    def encode(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self._ids.__getitem__, words))
        except KeyError:
            if len(self._ids) > CACHED_WORDS:
                self._ids.clear()
            self._learn(set(words).difference(self._ids))
            return b"".join(map(self._ids.__getitem__, words))

    def _learn(self, words: set[str]) -> None:
        known, others = self._ids, []
        for word in words:
            if plain := self._plain.fullmatch(word):
                letters, marks = plain[1].lower(), plain[2]
                for part in (letters, marks):
                    if part not in known:
                        known[part] = self._by_model(part)
                known[word] = known[letters] + known[marks]
            else:
                others.append(word)
        for first in range(0, len(others), WORDS_AT_ONCE):
            part = others[first : first + WORDS_AT_ONCE]
            found = self._tokenizer.encode(" ".join(part), add_special_tokens=False)
            ids, starts = np.array(found.ids, dtype="<u4"), [start for start, _ in found.offsets]
            ends = np.cumsum([len(word) + 1 for word in part])
            cuts = np.searchsorted(starts, ends).tolist()
            for word, low, high in zip(part, [0, *cuts], cuts):
                known[word] = ids[low:high].tobytes()

    def _by_model(self, part: str) -> bytes:
        return _packed([token.id for token in self._tokenizer.model.tokenize(part)]) if part else b""


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TightestWindow:
    """Open windows by remaining capacity, in a segment tree of counts."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._open = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, room: int, window_id: int) -> None:
        self._windows[room].append(window_id)
        node = room + self._leaves
        while node:
            self._open[node] += 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, id) of the window with the least room that fits `length`."""
        node = length + self._leaves
        while not self._open[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if self._open[2 * node] else 2 * node + 1
        room = node - self._leaves
        while node:
            self._open[node] -= 1
            node >>= 1
        return room, self._windows[room].pop()


def best_fit_decreasing(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """(window number, offset) of every length, none above `window`."""
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    tree, opened = TightestWindow(window), 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take(lengths[i])
        if found is None:
            found, opened = (window, opened), opened + 1
        room, window_id = found
        placed[i] = (window_id, window - room)
        if room > lengths[i]:
            tree.add(room - lengths[i], window_id)
    return placed


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    window: int = 2048,
    end_id: int = 1,
    group_size: int = 200_000,
) -> DataFrame:
    """One row per piece of a document and the place it takes in a sequence.

    A document is its token ids and `end_id`; a NULL or empty text is
    `end_id` alone. Repeated rows are packed once each, and a NULL id stays
    NULL. An empty table gives no rows. Columns other than the id and the
    text are ignored. `tokenizer_json` is the tokenizer's file content, so
    executors need no copy of the file. Returns the id column, start,
    length, ids_crc32, doc_tokens, sequence_id and offset.
    """
    if not 1 <= window < 2**31:
        raise ValueError("window must be positive")
    # A worker keeps a broadcast value between tasks, and with it the words tokenized so far.
    content = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))
    names = ["_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    end = struct.pack("<I", end_id)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(*content.value)
        next_sequence = TaskContext.get().partitionId() << 32
        rest: list[tuple] = []

        def packed() -> pd.DataFrame:
            nonlocal next_sequence, rest
            places = best_fit_decreasing([r[2] for r in rest], window)
            rows = [(*r, next_sequence + w, offset) for r, (w, offset) in zip(rest, places)]
            next_sequence += 1 + max((w for w, _ in places), default=-1)
            rest = []
            return pd.DataFrame(rows, columns=names).astype({"_id": object})

        for batch in batches:
            full = []
            for doc_id, text in zip(batch["_id"].astype(object), batch["_text"]):
                doc_id = None if pd.isna(doc_id) else doc_id
                ids = tokenizer.encode(text) + end
                total = len(ids) // 4
                for start in range(0, total, window):
                    piece = ids[4 * start : 4 * (start + window)]
                    row = (doc_id, start, len(piece) // 4, zlib.crc32(piece), total)
                    if row[2] == window:
                        full.append((*row, next_sequence, 0))
                        next_sequence += 1
                    else:
                        rest.append(row)
            if full:
                yield pd.DataFrame(full, columns=names).astype({"_id": object})
            if len(rest) >= group_size:
                yield packed()
        if rest:
            yield packed()

    schema = T.StructType(
        [T.StructField("_id", docs.schema[id_column].dataType)] + [T.StructField(n, T.LongType()) for n in names[1:]]
    )
    given = docs.select(docs[id_column].alias("_id"), text_or_empty(text_column).alias("_text"))
    return given.mapInPandas(pack, schema).withColumnRenamed("_id", id_column)
