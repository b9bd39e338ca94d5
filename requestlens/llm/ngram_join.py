"""Groups of documents whose word n-grams overlap by Jaccard similarity.

The order of all n-grams, by hash, is cut into fragments, and every document
is cut along with it. Two similar documents differ in so few n-grams that many
fragments hold no difference. Documents that agree on SHARED_KEYS fragments
are candidates. A fragment holds several n-grams, so a passage that very many
documents share makes few of them. For each candidate pair, the overlap is
counted in every fragment separately and summed.

There is one fragment for every DIFFERENCES n-grams in which similar documents
of a size can differ. A pair right at the threshold then agrees on a fragment
with a chance of at least 0.2, and on fewer than SHARED_KEYS of KEYS with one
of about one in 100,000. Long documents have many fragments, of which KEYS are
enough. Short ones are cut several times, in differently hashed orders.

Documents with the same n-grams count as one from the start. In a large group
of near copies not every pair is compared. First each document meets one
pivot, and what that links is one group. In the first turn pivots are the
documents whose fragments are most widely shared: copies with different edits
resemble their original more than each other. When pivots link little more, the
rest is compared in full, so no link is lost: documents of different groups that
are similar share one of their rarest n-grams, and only those that do are pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.llm.key_filter import keep_possible
from requestlens.llm.tables import text_or_empty
from requestlens.operators.components import connected_components
from requestlens.operators.materialize import materialize

KEYS = 60
SHARED_KEYS = 2
DIFFERENCES = 1.5
OVERLAP_FRAGMENTS = 8
PIVOTS_WORTH = 0.5  # share of sets that a turn with pivots must link for another one
ROWS = 1000
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _ODD[0]
    values = (values ^ (values >> np.uint64(29))) * _ODD[1]
    return values ^ (values >> np.uint64(32))


def _size_class(size: int) -> int:
    """Classes whose sizes differ by a factor below the square root of two."""
    return (size * size).bit_length()


@dataclass
class Shingler:
    """Hashed sets of word n-grams, and the keys under which similar sets meet.

    Words are what stands between blanks, tabs and line ends, with A-Z in
    lower case. A text with fewer words than `words` has its whole sequence
    as one n-gram; one without words has none.
    """

    words: int
    similar: int  # in percent

    def shingles(self, text: bytes) -> np.ndarray:
        from xxhash import xxh3_64_digest

        words = text.lower().split()
        if not words:
            return np.zeros(0, dtype=np.uint64)
        values = np.frombuffer(b"".join(map(xxh3_64_digest, words)), dtype=">u8").astype(np.uint64)
        width = min(self.words, len(values))
        grams = values[: len(values) - width + 1] + np.uint64(width)
        for i in range(1, width):
            grams = _mixed(grams) + values[i : len(values) - width + 1 + i]
        return np.unique(_mixed(grams))

    def most_differences(self, size: int) -> int:
        """In how many n-grams a set of this size can differ from a similar one."""
        return (100 - self.similar) * size // self.similar

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Hashes of fragments; similar but different sets have several in common."""
        size, found = len(grams), []
        if not size:
            return np.zeros(0, dtype=np.int64)
        # Partners are cut alike when their sizes lie in one class; near its upper end a set joins the next one too.
        for size_class in range(_size_class(size), _size_class(size * 100 // self.similar) + 1):
            differences = self.most_differences(math.isqrt((1 << size_class) - 1))
            if not differences:
                continue
            fragments = max(2, math.ceil((differences + 1) / DIFFERENCES))
            for order in range(math.ceil(KEYS / fragments)):
                tag = np.array([size_class << 16 | order], dtype=np.uint64)
                ordered = _mixed(grams + tag * _ODD[2])
                at = ((ordered >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int64)
                used = at < KEYS
                at = at[used]
                content = np.zeros(min(fragments, KEYS), dtype=np.uint64)
                np.add.at(content, at, _mixed(ordered[used]))
                filled = np.unique(at)
                found.append(_mixed(content[filled] + filled.astype(np.uint64) * _ODD[0] + tag))
        return np.concatenate(found).view(np.int64) if found else np.zeros(0, dtype=np.int64)


def _texts(column: pa.Array) -> Iterator[bytes]:
    return (text.as_buffer().to_pybytes() for text in column)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, to keep little in memory."""
    return (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS))


def _read_sets(docs: DataFrame, words: int, similar: int) -> DataFrame:
    """(_id, _hash, n, set, keys) row for row; `set` identifies the set of n-grams."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_128_digest

        shingler = Shingler(words, similar)
        for batch in _few_rows(batches):
            sizes, names, keys = [], [], []
            for text in _texts(batch.column("_text")):
                grams = shingler.shingles(text)
                sizes.append(len(grams))
                names.append(xxh3_128_digest(grams.tobytes()))
                keys.append(shingler.keys(grams))
            found = [pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), _lists(keys)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_hash"), *found], ["_id", "_hash", "n", "set", "keys"]
            )

    kind = docs.schema["_id"].dataType.simpleString()
    return docs.select("_id", "_hash", "_text").mapInArrow(read, f"_id {kind}, _hash long, n long, set binary, keys array<long>")


def _read_fragments(docs: DataFrame, words: int, similar: int) -> DataFrame:
    """(set, fragment, grams): the n-grams of each set, cut by their hash."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(words, similar)
        cuts = np.arange(1, OVERLAP_FRAGMENTS, dtype=np.uint64) << np.uint64(64 - (OVERLAP_FRAGMENTS - 1).bit_length())
        for batch in _few_rows(batches):
            names, places, parts = [], [], []
            for name, text in zip(batch.column("set").to_pylist(), _texts(batch.column("_text"))):
                grams = shingler.shingles(text)
                for i, part in enumerate(np.split(grams, np.searchsorted(grams, cuts))):
                    if len(part):
                        names.append(name)
                        places.append(i)
                        parts.append(part)
            if parts:
                columns = [pa.array(names, pa.int64()), pa.array(places, pa.int32()), _lists(parts)]
                yield pa.RecordBatch.from_arrays(columns, ["set", "fragment", "grams"])

    return docs.select("set", "_text").mapInArrow(read, "set long, fragment int, grams array<long>")


def _similar_pairs(pairs: DataFrame, fragments: DataFrame, similar: int) -> DataFrame:
    """Links between similar ones of the pairs (a, b, size_a, size_b): overlaps counted per fragment and summed."""
    # Later turns have few pairs: without this, each would shuffle the n-grams of all sets.
    a = keep_possible(fragments, "set", pairs, "a").select(F.col("set").alias("a"), "fragment", F.col("grams").alias("_a"))
    b = keep_possible(fragments, "set", pairs, "b").select(F.col("set").alias("b"), "fragment", F.col("grams").alias("_b"))
    partial = pairs.join(a, "a").join(b, ["b", "fragment"])
    partial = partial.select("a", "b", "size_a", "size_b", F.size(F.array_intersect("_a", "_b")).alias("_n"))
    total = partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("_n").alias("_n"))
    union = F.col("size_a") + F.col("size_b") - F.col("_n")
    return total.where(F.col("_n") * 100 >= union * similar).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _between_groups(meetings: DataFrame) -> DataFrame:
    """The meetings under keys that sets of different groups have."""
    apart = meetings.groupBy("key").agg(F.min("component").alias("_low"), F.max("component").alias("_high"))
    apart = materialize(apart.where("_low != _high").select("key"), "ngrams")
    return meetings.join(apart, "key")


def _met_pivots(meetings: DataFrame, draw: Column, similar: int) -> DataFrame:
    """For each set the pivot of another group with which it has most keys: one pair for each set at most."""
    pivots = meetings.groupBy("key").agg(F.min(F.struct(draw.alias("draw"), "set", "n", "component")).alias("_pivot"))
    met = meetings.join(materialize(pivots, "ngrams"), "key").where("component != _pivot.component")
    met = met.select(F.col("set").alias("a"), F.col("_pivot.set").alias("b"), F.col("n").alias("size_a"), F.col("_pivot.n").alias("size_b"))
    met = met.where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * similar)
    met = met.groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("_keys")).where(F.col("_keys") >= SHARED_KEYS)
    best = met.groupBy("a", "size_a").agg(F.max(F.struct("_keys", "b", "size_b")).alias("_best"))
    return best.select("a", "_best.b", "size_a", "_best.size_b")


def _rarest_grams(meetings: DataFrame, fragments: DataFrame, similar: int) -> DataFrame:
    """(gram, at, set, n, component): the n-grams of which similar sets of different groups share at least one.

    A set's n-grams are put in order: first those no other group has, then the
    rarer ones. Of two similar sets, each holds so much of the other that they
    meet before place `at` exceeds what may differ. Copies that were edited too
    much to be linked with anything have so many n-grams of their own that
    nothing of what they share with all other copies comes up.
    """
    sets = materialize(meetings.select("set", "n", "component").distinct(), "ngrams")
    grams = keep_possible(fragments, "set", sets, "set").join(sets.select("set", "component"), "set")
    grams = materialize(grams.select("set", "component", F.explode("grams").alias("gram")), "ngrams")
    common = grams.groupBy("gram").agg(F.min("component").alias("_low"), F.max("component").alias("_high"), F.count(F.lit(1)).alias("sets"))
    common = materialize(common.where("_low != _high").select("gram", "sets"), "ngrams")
    shared = grams.select("set", "gram").join(common, "gram").groupBy("set").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("_shared"))
    own = F.col("n") - F.size("_shared")
    first = shared.join(sets, "set").withColumn("_first", F.slice("_shared", F.lit(1), F.greatest(_may_differ("n", "n", similar, least=True) + 1 - own, F.lit(0)).cast("int")))
    first = first.select("set", "n", "component", own.alias("_own"), F.posexplode("_first").alias("_i", "_gram"))
    return materialize(first.select("_gram.gram", (F.col("_own") + F.col("_i")).alias("at"), "set", "n", "component"), "ngrams")


def _may_differ(size: str, other: str, similar: int, least: bool = False) -> Column:
    """How many n-grams of a set a similar one of size `other` can lack; with `least`, one of any size."""
    needed = F.col(size) * similar / 100 if least else (F.col(size) + F.col(other)) * similar / (100 + similar)
    return F.col(size) - F.ceil(needed - 1e-6)


def _pairs_left(meetings: DataFrame, fragments: DataFrame, similar: int) -> DataFrame:
    """All pairs of sets of different groups that may be similar."""
    rare = _rarest_grams(meetings, fragments, similar)
    members = rare.select("set", "component").distinct().groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    rare = materialize(rare.join(members, "component"), "ngrams")
    # The largest group under an n-gram is met by the others, but not by itself.
    largest = rare.groupBy("gram").agg(F.max(F.struct("members", "component")).alias("_top"), F.min("component").alias("_low"), F.max("component").alias("_high"))
    largest = materialize(largest.where("_low != _high").select("gram", F.col("_top.component").alias("_largest")), "ngrams")
    rare = rare.join(largest, "gram")
    a, b = (
        rare.select("gram", F.col("set").alias(x), F.col("n").alias(f"size_{x}"), F.col("component").alias(f"_c{x}"), F.col("at").alias(f"_at_{x}"), *more)
        for x, more in (("a", []), ("b", ["_largest"]))
    )
    pairs = a.join(b.where("_cb != _largest"), "gram").where("_ca != _cb AND (a < b OR _ca = _largest)")
    pairs = pairs.where((F.col("_at_a") <= _may_differ("size_a", "size_b", similar)) & (F.col("_at_b") <= _may_differ("size_b", "size_a", similar)))
    return pairs.select("a", "b", "size_a", "size_b").distinct()


def _grouped(meetings: DataFrame, fragments: DataFrame, similar: int) -> DataFrame:
    """(set, component) of the sets that are linked with another one."""
    spark = meetings.sparkSession
    links = spark.createDataFrame([], "src long, dst long")
    groups = spark.createDataFrame([], "set long, component long")
    turn, pivots = 0, True
    while True:
        at = meetings.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set"))
        at = materialize(_between_groups(at), "ngrams")
        if pivots:
            pairs = _met_pivots(at, F.xxhash64("set", F.lit(turn)) if turn else -F.col("reach"), similar)
        else:
            pairs = _pairs_left(at, fragments, similar)
        pairs = materialize(pairs, "ngrams")
        found = materialize(_similar_pairs(pairs, fragments, similar), "ngrams")
        linked = found.count()
        if linked:
            links = links.unionByName(found)
            ends = links.select(F.explode(F.array("src", "dst")).alias("node"))
            groups = connected_components(ends, links).withColumnRenamed("node", "set")
        if not pivots:
            return groups
        turn, pivots = turn + 1, linked > PIVOTS_WORTH * pairs.count()


def similar_groups(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", words: int = 5, similar: int = 80
) -> DataFrame:
    """Group documents that are linked by similar n-grams, directly or through others.

    Two documents are linked when the n-grams they share are at least
    `similar` percent of those that either has. Returns the id column,
    n_shingles and component_id, the smallest id of the group. Texts without
    words, NULL ones included, are linked with nothing. Every row is kept,
    repeated ones too; a NULL id never names a group that has another id. An
    empty table gives no rows. Other columns are ignored.
    """
    text = text_or_empty(text_column)
    given = docs.select(docs[id_column].alias("_id"), F.xxhash64(text).alias("_hash"), text.alias("_text"))
    sets = materialize(_read_sets(given, words, similar), "ngrams")
    # Equal sets have equal keys: they collapse before the shuffle.
    one = sets.where("n > 0").groupBy(F.col("set").alias("name")).agg(
        F.min(F.struct("_id", "_hash")).alias("_at"),
        F.min("_id").alias("_least"),
        F.any_value("n").alias("n"),
        F.any_value("keys").alias("keys"),
    )
    one = materialize(one.withColumn("set", F.monotonically_increasing_id()), "ngrams")
    keys = one.select(F.explode("keys").alias("key"), "set", "n")
    shared = keys.groupBy("key").agg(F.min("set").alias("_a"), F.max("set").alias("_b"), F.count(F.lit(1)).alias("sets"))
    shared = materialize(shared.where("_a != _b").select("key", "sets"), "ngrams")
    meetings = materialize(keep_possible(keys, "key", shared, "key").join(shared, "key"), "ngrams")
    reach = meetings.groupBy("set").agg(F.sum("sets").alias("reach"), F.count(F.lit(1)).alias("_keys"))
    reach = reach.where(F.col("_keys") >= SHARED_KEYS).select("set", "reach")
    meetings = materialize(meetings.drop("sets").join(reach, "set"), "ngrams")

    wanted = one.join(meetings.select("set").distinct(), "set").select("set", F.col("_at._id").alias("_i"), F.col("_at._hash").alias("_h"))
    wanted = materialize(wanted, "ngrams")
    texts = keep_possible(given, "_hash", wanted, "_h")
    texts = texts.join(wanted, F.col("_id").eqNullSafe(F.col("_i")) & (F.col("_hash") == F.col("_h"))).select("set", "_text")
    fragments = materialize(_read_fragments(texts.dropDuplicates(["set"]), words, similar), "ngrams")
    groups = _grouped(meetings, fragments, similar)

    named = one.join(groups, "set", "left").select("name", "_least", F.coalesce("component", "set").alias("component"))
    names = named.groupBy("component").agg(F.min("_least").alias("component_id"))
    by_name = named.join(names, "component").select(F.col("name").alias("set"), "component_id")
    return sets.select("_id", "n", "set").join(by_name, "set", "left").select(
        F.col("_id").alias(id_column),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") == 0, F.col("_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def first_of_groups(docs: DataFrame, *, id_column: str = "doc_id", **settings) -> DataFrame:
    """The rows of `docs` whose document comes first in its group of similar ones, all columns unchanged.

    Rows without words or without an id belong to no group and stay.
    """
    groups = similar_groups(docs, id_column=id_column, **settings)
    later = groups.where(F.col("component_id") != F.col(id_column)).select(F.col(id_column).alias("_later"))
    return docs.join(later, docs[id_column] == F.col("_later"), "left_anti")
