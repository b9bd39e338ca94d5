"""Score texts with a language model: prediction by partial matching over bytes.

The model is a trie of byte contexts of up to ORDER bytes, counted over all texts
to learn from. A byte is predicted from the longest context that was seen. If
it never followed there, the model escapes to the next shorter context, where
the bytes that the longer one would have predicted are excluded. An escape is the
likelier, the more different bytes followed. Beside it stands a plain model
of word frequencies.

Neither the trie nor the vocabulary fits into one machine. They are tables with
a row per context and byte, or word, and the texts are dealt in bundles. A
bundle lists what it holds, gets the probabilities of exactly that back, and adds
them up text by text. So memory depends on the size of a bundle, not of the
corpus, and all of the corpus counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from requestlens.llm.tables import text_or_empty
from requestlens.operators.materialize import materialize

ORDER = 5
BUNDLE_BYTES = 32 << 20
CHUNK_BYTES = 1 << 20
SLICE_ROWS = 500
END = b"\xff"  # never a byte of UTF-8
SMOOTHING = 0.1


def normalized(text: bytes) -> bytes:
    """The words in lower case (A to Z only), each followed by a blank."""
    return b" ".join([*text.lower().split(), b""])


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[bytes], list[bool]]]:
    """The ids, normalized texts and learn flags of the rows, in chunks of about CHUNK_BYTES."""
    ids, texts, learn, size = [], [], [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            rows = batch.slice(start, SLICE_ROWS)
            for row_id, text, known in zip(*(rows[c].to_pylist() for c in ("id", "text", "learn"))):
                ids.append(row_id)
                texts.append(normalized(text))
                learn.append(known)
                size += len(texts[-1])
                if size >= CHUNK_BYTES:
                    yield ids, texts, learn
                    ids, texts, learn, size = [], [], [], 0
    if ids:
        yield ids, texts, learn


def contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts and their ends, with the ORDER bytes before it, as one number; and where texts start."""
    data = np.frombuffer(b"".join(chain.from_iterable((END * ORDER, t, END) for t in texts)), np.uint8).astype(np.int64)
    grams = np.zeros(len(data) - ORDER, np.int64)
    for i in range(ORDER + 1):
        grams = (grams << 8) | data[i : len(data) - ORDER + i]
    lengths = np.array([len(t) + 1 for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    real = np.ones(len(grams), bool)  # not the padding before the texts
    real[(starts[1:] + np.arange(len(texts) - 1) * ORDER)[:, None] + np.arange(ORDER)] = False
    return grams[real], starts


class Lookup:
    """Places of many numbers in an array of distinct ones, by hashing with linear probing."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.bits = keys, max(4, int(2 * len(keys)).bit_length())
        self.slots = np.full(1 << self.bits, -1, np.int32)
        left, at = np.arange(len(keys), dtype=np.int32), self._spot(keys)
        while len(left):
            free = self.slots[at] < 0
            self.slots[at[free]] = left[free]
            lost = self.slots[at] != left
            left, at = left[lost], self._next(at[lost])

    def _spot(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, at: np.ndarray) -> np.ndarray:
        return (at + 1) & ((1 << self.bits) - 1)

    def places(self, numbers: np.ndarray) -> np.ndarray:
        """Where each number stands; all of them must be among the keys."""
        at = self._spot(numbers)
        found = self.slots[at]
        left = np.flatnonzero(self.keys[found] != numbers)
        at = at[left]
        while len(left):
            at = self._next(at)
            found[left] = self.slots[at]
            wrong = self.keys[found[left]] != numbers[left]
            left, at = left[wrong], at[wrong]
        return found


def _merged(*counted: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct numbers and the sums of their counts, from several such lists, each in ascending order."""
    grams = np.concatenate([g for g, _ in counted])
    order = np.argsort(grams, kind="stable")  # merges what is in order already
    grams = grams[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.add.reduceat(np.concatenate([n for _, n in counted])[order], first)


class _Bundle:
    """Texts with their words and byte contexts. It grows by chunks and keeps the texts compressed."""

    def __init__(self):
        self.ids, self.texts, self.size = [], [], 0
        self.words, self.unlearned = Counter(), Counter()
        self.counted = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, ids: list, texts: list[bytes], learn: list[bool]) -> None:
        for text, known in zip(texts, learn):
            self.words.update(found := text.split(b" "))
            if not known:
                self.unlearned.update(found)
        for kind in (True, False):
            if some := [t for t, known in zip(texts, learn) if known == kind]:
                grams, n = np.unique(contexts(some)[0], return_counts=True)
                self.counted = _merged(self.counted, (grams, n * kind))
        self.ids += ids
        self.texts.append(zstandard.compress(END.join([*texts, b""])))
        self.size += sum(map(len, texts))

    def row(self, number: int, schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {
                "bundle": [number],
                "ids": [self.ids],
                "texts": [self.texts],
                "words": [list(self.words)],
                "word_counts": [[c - self.unlearned[w] for w, c in self.words.items()]],
                "grams": [self.counted[0]],
                "gram_counts": [self.counted[1]],
            },
            schema,
        )


def _bundles(docs: DataFrame) -> DataFrame:
    """The texts in bundles of about BUNDLE_BYTES, with their words and byte contexts, and how often each may be learned."""
    kind = "bundle long, texts array<binary>, words array<binary>, word_counts array<long>, grams array<long>, gram_counts array<long>"
    schema = T._parse_datatype_string(kind).add("ids", T.ArrayType(docs.schema["id"].dataType))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        words, numbers = pa.list_(pa.binary()), pa.list_(pa.int64())
        arrow = {"bundle": pa.int64(), "texts": words, "words": words, "word_counts": numbers, "grams": numbers, "gram_counts": numbers}
        arrow = pa.schema([*arrow.items(), ("ids", pa.list_(first.schema.field("id").type))])
        number, bundle = TaskContext.get().partitionId() << 32, _Bundle()
        for chunk in _chunks(chain([first], batches)):
            bundle.add(*chunk)
            if bundle.size >= BUNDLE_BYTES:
                yield bundle.row(number, arrow)
                number, bundle = number + 1, _Bundle()
        if bundle.ids:
            yield bundle.row(number, arrow)

    return materialize(docs.mapInArrow(deal, schema), "text_bundles")


def _follows(n: Column, total: Column) -> Column:
    """log10 probability of a byte that followed n times: half a count of each kind is left for escapes."""
    return F.log10(F.try_divide(n - 0.5, total))


def _escape(kinds: Column, total: Column) -> Column:
    """log10 probability of a byte of another kind, 0 where no kind is left."""
    return F.when(kinds > 0, F.log10(F.try_divide(0.5 * kinds, total))).otherwise(0.0)


def context_trie(counts: DataFrame) -> DataFrame:
    """log10 probability of every byte after its context: (gram, chance).

    `counts` has gram, ORDER bytes and the byte behind them as a number, and n,
    how often it was learned, which may be 0. No context has more than 256
    bytes behind it, and no byte more than 256 longer contexts, so no join or
    window has a hot key.
    """
    levels = [counts]
    for order in reversed(range(ORDER)):
        suffix = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1))
        levels.append(materialize(levels[-1].groupBy(suffix.alias("gram")).agg(F.sum("n").alias("n")), "byte_contexts"))
    within = Window.partitionBy("context")
    shorter = None
    for order, level in enumerate(reversed(levels)):
        level = level.withColumn("context", F.shiftright("gram", 8))
        level = level.withColumns({"total": F.sum("n").over(within), "kinds": F.count_if(F.col("n") > 0).over(within)})
        seen = F.col("n") > 0
        if shorter is None:
            # Bytes never seen share what is left evenly.
            level = level.withColumn("escaped", -F.log10(F.greatest(F.lit(1), 256 - F.col("kinds")).cast("double")))
            unseen_context = F.col("escaped")
        else:
            low = shorter.select(F.col("gram").alias("low"), *[F.col(c).alias(f"low_{c}") for c in ("n", "total", "kinds", "escaped", "chance")])
            level = level.join(low, F.col("gram").bitwiseAND(F.lit((1 << 8 * order) - 1)) == F.col("low"))
            excluded = F.sum(F.when(seen, F.col("low_n"))).over(within)
            level = level.withColumn("rest", F.col("low_total") - F.coalesce(excluded, F.lit(0)))
            again = _escape(F.col("low_kinds") - F.col("kinds"), F.col("rest")) + F.col("low_escaped")
            level = level.withColumn("escaped", F.when(F.col("low_n") > 0, _follows(F.col("low_n"), F.col("rest"))).otherwise(again))
            unseen_context = F.col("low_chance")
        chance = F.when(F.col("total") == 0, unseen_context).when(seen, _follows(F.col("n"), F.col("total")))
        level = level.withColumn("chance", chance.otherwise(_escape(F.col("kinds"), F.col("total")) + F.col("escaped")))
        shorter = materialize(level.select("gram", "n", "total", "kinds", "escaped", "chance"), "byte_contexts")
    return shorter.select("gram", "chance")


def _scored(words: int, kinds: int):
    """Adds up what a bundle's texts get from the word counts and byte contexts that it was sent."""

    def score(bundle: pa.Table, sent: pa.Table) -> pa.Table:
        key, value = sent["key"].to_numpy(), sent["value"].to_numpy()
        is_gram = sent["is_gram"].to_numpy(zero_copy_only=False)
        count = np.zeros(int((~is_gram).sum()))
        count[key[~is_gram]] = value[~is_gram]
        grams, chances = Lookup(key[is_gram]), value[is_gram]
        log_share = np.log10((count + SMOOTHING) / (words + SMOOTHING * (kinds + 1)))

        places: dict[bytes, int] = {}
        out: dict[str, list] = {"n_tokens": [], "n_known": [], "base_score": [], "score": []}
        for packed in bundle["texts"][0]:
            chunk = zstandard.decompress(packed.as_py()).split(END)[:-1]
            found = [t.split(b" ") for t in chunk]
            for word in dict.fromkeys(chain.from_iterable(found)):  # in the order in which the bundle lists them
                places.setdefault(word, len(places))
            sizes = np.array([len(f) for f in found])
            at = np.fromiter(map(places.__getitem__, chain.from_iterable(found)), np.int64, sizes.sum())
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            out["n_tokens"].append(sizes)
            out["n_known"].append(np.add.reduceat((count[at] > 0).astype(np.int64), starts))
            out["base_score"].append(np.add.reduceat(log_share[at], starts))
            held, starts = contexts(chunk)
            out["score"].append(np.add.reduceat(chances[grams.places(held)], starts))
        columns = {name: np.concatenate(parts) for name, parts in out.items()}
        return pa.table({"id": bundle["ids"].combine_chunks().flatten(), **columns})

    return score


def score_texts(docs: DataFrame, learn: Column, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """log10 probability of every text, by word frequencies and by byte contexts.

    Both learn from the rows where `learn` holds. A text is its words in lower
    case (A to Z), split at ASCII white space, and an end. Returns the id,
    n_tokens (words and the end), n_known of them that were learned,
    train_tokens, base_score (word frequencies, each count raised by SMOOTHING)
    and score (byte contexts). NULL texts are empty: only their end counts.
    Repeated rows and NULL ids keep their rows, and without rows the result is
    empty. If there is nothing to learn from, all bytes are equally likely.
    """
    docs = docs.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).cast("binary").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn")
    )
    bundles = _bundles(docs)

    words = bundles.select("bundle", F.posexplode(F.arrays_zip("words", "word_counts")).alias("place", "w"))
    words = words.select("bundle", "place", "w.words", "w.word_counts")
    same = Window.partitionBy("words")
    words = words.select(
        "bundle",
        F.col("place").cast("long").alias("key"),
        F.sum("word_counts").over(same).alias("n"),
        "word_counts",
        (F.col("bundle") == F.min("bundle").over(same)).alias("first"),
    )
    words = materialize(words, "word_counts")
    tokens, kinds = words.agg(F.sum("word_counts"), F.count_if(F.col("first") & (F.col("n") > 0))).first()

    grams = bundles.select("bundle", F.explode(F.arrays_zip("grams", "gram_counts")).alias("g"))
    counts = grams.groupBy(F.col("g.grams").alias("gram")).agg(F.sum("g.gram_counts").alias("n"))
    trie = context_trie(materialize(counts, "byte_contexts"))
    asked = bundles.select("bundle", F.explode("grams").alias("gram"))

    sent = words.select("bundle", "key", F.col("n").cast("double").alias("value"), F.lit(False).alias("is_gram"))
    sent = sent.unionByName(asked.join(trie, "gram").select("bundle", F.col("gram").alias("key"), F.col("chance").alias("value"), F.lit(True).alias("is_gram")))
    kind = T.StructType([T.StructField("id", docs.schema["id"].dataType)])
    for name, of in (("n_tokens", T.LongType()), ("n_known", T.LongType()), ("base_score", T.DoubleType()), ("score", T.DoubleType())):
        kind = kind.add(name, of)
    texts = bundles.select(F.col("bundle").alias("of"), "ids", "texts")
    scored = texts.groupBy("of").cogroup(sent.groupBy("bundle")).applyInArrow(_scored(tokens or 0, kinds or 0), kind)
    return scored.select(F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(tokens or 0).cast("long").alias("train_tokens"), "base_score", "score")
