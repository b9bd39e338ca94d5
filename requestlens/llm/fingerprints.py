"""Order MinHash fingerprints: likeness of texts under edits and moved passages.

A text is taken as its k-character pieces, each numbered by its occurrence
so that repeats count. A hash deals the pieces into bins, and each bin keeps
the pieces with the smallest hashes. These are put back in text order
and hashed together, so a bin agrees between two texts only when they share
those pieces in the same order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.llm.tables import text_or_empty
from requestlens.operators.materialize import materialize

PIECE_CHARS = 8  # a power of two
BINS = 64
PICKS = 2
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _ODD[0]
    return (values ^ (values >> np.uint64(29))) * _ODD[1]


def _in_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys sorted, and their positions; equal keys stay in text order."""
    bits = np.uint64(max(1, int(len(keys)).bit_length()))
    if bits <= 24:  # a 40-bit key and its position fit one integer, which sorts much faster
        low = np.uint64(24)
        packed = np.sort((keys >> low << low) | np.arange(len(keys), dtype=np.uint64))
        return packed >> low, (packed & np.uint64((1 << 24) - 1)).astype(np.int64)
    order = np.argsort(keys >> np.uint64(24), kind="stable")
    return keys[order] >> np.uint64(24), order


def signature(text: str) -> np.ndarray:
    """BINS numbers of 16 bits; 0 marks a bin that got no piece."""
    out = np.zeros(BINS, dtype=np.uint16)
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    if not len(chars):
        return out
    if len(chars) < PIECE_CHARS:
        chars = np.concatenate([chars, np.zeros(PIECE_CHARS - len(chars), dtype=np.uint64)])
    pieces, width = chars + np.uint64(1), 1
    while width < PIECE_CHARS:
        pieces = _mixed(pieces[:-width] * _ODD[2] + pieces[width:])
        width *= 2
    keys, at = _in_order(pieces)
    first = np.concatenate([[True], keys[1:] != keys[:-1]])
    index = np.arange(len(keys))
    occurrence = (index - np.maximum.accumulate(np.where(first, index, 0))).astype(np.uint64)
    numbered = np.empty_like(keys)
    numbered[at] = _mixed(keys + occurrence * _ODD[2])
    keys, at = _in_order(numbered)
    bins = (keys >> np.uint64(40 - (BINS - 1).bit_length())).astype(np.int64)
    starts = np.searchsorted(bins, np.arange(BINS + 1))
    for b in range(BINS):
        picked = slice(starts[b], min(starts[b] + PICKS, starts[b + 1]))
        if picked.start < picked.stop:
            value = 0
            for key in keys[picked][np.argsort(at[picked])].tolist():
                value = (value * 0x9E3779B97F4A7C15 + key + 1) & 0xFFFFFFFFFFFFFFFF
            out[b] = 1 + ((value ^ value >> 32) * 0x165667B19E3779F9 >> 40 & 0xFFFFFF) % 65535
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """Share of the bins in use that agree; 1 for two empty texts."""
    used = np.count_nonzero(one | other)
    return float(np.count_nonzero((one == other) & (one != 0)) / used) if used else 1.0


def _hex(values: np.ndarray) -> str:
    return values.astype(">u2").tobytes().hex()


def fingerprint_texts(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, fingerprint) row for row; a NULL text counts as empty, whose fingerprint is all zeros."""

    @F.pandas_udf("string")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _hex(signature(text)))

    return docs.select(docs[id_column].alias("_id"), fingerprint(text_or_empty(text_column)).alias("fingerprint")).withColumnRenamed("_id", id_column)


def edited(text: str, following: str) -> str:
    """The text with its last third replaced by as much of the start of the next one."""
    size = len(text) // 3
    return text[: len(text) - size] + following[:size]


_COMPARED = (
    "_id {id}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double, _part int, _edge string, _text string"
)
_FIELDS = [f.split()[0] for f in _COMPARED.split(", ")]


def _compare(doc_id, text: str, own: np.ndarray, next_text: str, following: np.ndarray) -> tuple:
    changed = edited(text, next_text)
    other = signature(changed)
    digest = hashlib.sha256(changed.encode("utf-8", "surrogatepass")).hexdigest()
    return (doc_id, len(text), digest, _hex(own), _hex(other), likeness(own, other), likeness(own, following))


def edit_sensitivity(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited form, and how alike they come out.

    The edited form replaces the last third of a text by the start of the
    next document's, in falling order of id; the last document is followed
    by the first. One range partitioning by id brings neighbours together,
    and each task streams its range. Where two ranges meet, the two texts at
    the edge are kept in the written result and compared afterwards: a few
    rows per task.

    NULL texts count as empty, NULL ids come last, and rows with the same id
    follow each other by falling text. A single document is its own next
    one; an empty table gives no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    order = [F.col("_id").desc_nulls_last(), F.col("_text").desc()]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    given = docs.select(docs[id_column].alias("_id"), text_or_empty(text_column).alias("_text"))
    ranges = given.repartitionByRange(parts, order[0]).sortWithinPartitions(*order)

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, held, rows = TaskContext.get().partitionId(), None, []

        def edge(name: str, doc) -> tuple:
            return (doc[0], *[None] * 6, part, name, doc[1])

        for batch in batches:
            for doc_id, text in zip(batch["_id"].astype(object), batch["_text"]):
                doc = (None if pd.isna(doc_id) else doc_id, text, signature(text))
                if held is None:
                    rows.append(edge("first", doc))
                else:
                    rows.append((*_compare(*held, *doc[1:]), part, None, None))
                held = doc
            yield pd.DataFrame(rows, columns=_FIELDS).astype({"_id": object})
            rows = []
        if held:
            yield pd.DataFrame([edge("last", held)], columns=_FIELDS).astype({"_id": object})

    schema = _COMPARED.format(id=docs.schema[id_column].dataType.simpleString())
    written = materialize(ranges.mapInPandas(stream, schema), "fingerprints")

    edges = written.where(F.col("_edge").isNotNull()).select("_part", "_edge", "_id", "_text")
    firsts = edges.where(F.col("_edge") == "first").select("_part", F.col("_text").alias("_next"))
    # One small row per task: the range after each range, and the first range after the last.
    ring = firsts.select("_part").withColumn("_after", F.lead("_part").over(Window.orderBy("_part")))
    ring = ring.withColumn("_after", F.coalesce("_after", firsts.agg(F.min("_part")).scalar()))
    meeting = (
        edges.where(F.col("_edge") == "last")
        .join(ring, "_part")
        .join(firsts.withColumnRenamed("_part", "_after"), "_after")
        .select("_id", "_text", "_next")
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                _compare(None if pd.isna(i) else i, text, signature(text), following, signature(following))
                for i, text, following in zip(batch["_id"].astype(object), batch["_text"], batch["_next"])
            ]
            yield pd.DataFrame(rows, columns=_FIELDS[:7]).astype({"_id": object})

    result = T.StructType(written.schema.fields[:7])
    whole = written.where(F.col("_edge").isNull()).select(*_FIELDS[:7])
    return whole.unionByName(meeting.mapInPandas(compare, result)).withColumnRenamed("_id", id_column)
