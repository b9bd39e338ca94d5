"""Keep the first of every group of equal or nearly equal lines in a corpus.

Two lines are nearly equal when one word is replaced, inserted or deleted
between them, or a few words in long lines. Leaving out each word in turn gives a line's deletion
neighbourhood; nearly equal lines share a member of it. The members are
hashed and joined by value, so no two lines are compared that do not match,
and a line repeated in a third of all documents is one row after the first
aggregation.

The neighbourhood has as many members as words, so it is built only for lines
that can have a neighbour: one edit leaves either the first or the second
half of a line as it was, and few halves occur twice. Every hash of a word
sequence is the exclusive or of the hashes of its words and their places.
This gives all members of a neighbourhood in one pass over the words.

Long lines may differ in more words, one for every WORDS_PER_EDIT. An edit
touches only the few passages that hold its word. So in any order of all
passages, nearly equal lines share one of their first, if one more is taken than
the edits can touch. The order by hash finds nearly all; where many lines hold a
passage, the order by rarity finds the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from requestlens.llm.key_filter import keep_possible
from requestlens.llm.tables import text_or_empty
from requestlens.operators.materialize import materialize

WORDS_PER_EDIT = 25
LONG = 2 * WORDS_PER_EDIT - 2  # words of the shortest line that may differ from another in two
PASSAGE = 8  # words
CROWD = 64  # lines that hold one passage and are all compared with each other
LINE = ["line", "check"]  # two hashes that stand for a line


def _words(line: Column) -> Column:
    return F.split(F.trim(line), " ")


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """(place, line, check, text, words) of the lines long enough to compare."""
    each = docs.select("_id", F.xxhash64("_text").alias("_hash"), F.posexplode(F.split("_text", "\n")).alias("_at", "_line"))
    each = each.withColumn("_words", _words(F.col("_line"))).where(F.size("_words") >= min_words)
    line = F.trim("_line")
    return each.select(
        F.struct("_id", "_hash", "_at").alias("place"),
        F.xxhash64(line).alias("line"),
        F.xxhash64(F.lit(1), line).alias("check"),
        line.alias("text"),
        F.col("_words").alias("words"),
    )


def _halves(words: Column) -> Column:
    """Hashes of the halves that a neighbour of equal length, one more or one less word may share."""
    size = F.size(words)

    def front(n: Column) -> Column:
        return F.xxhash64(F.lit("front"), F.slice(words, F.lit(1), F.floor(n / 2).cast("int")))

    def back(n: Column) -> Column:
        count = F.ceil(n / 2).cast("int")
        return F.xxhash64(F.lit("back"), F.slice(words, size - count + 1, count))

    return F.array_distinct(F.array(front(size), back(size), front(size - 1), back(size - 1)))


def _folded(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total.bitwiseXOR(x))


def _neighbourhood(lines: DataFrame) -> DataFrame:
    """(key, whole, left_out, line): keys that only nearly equal lines share.

    Replaced words: equal keys without word i of n. Inserted words: the key
    of a line without a word equals the key of a whole shorter line.
    """
    rows = lines.select(
        "line",
        F.size("words").alias("n"),
        F.transform("words", lambda w, i: F.xxhash64(w, i)).alias("_at"),
        F.transform("words", lambda w, i: F.xxhash64(w, i - 1)).alias("_back"),
    )
    rows = rows.withColumns({"_at_all": _folded(F.col("_at")), "_back_all": _folded(F.col("_back"))})

    def before(name: str, i: Column) -> Column:
        return _folded(F.slice(name, F.lit(1), i))

    def member(here: Column, i: Column) -> Column:
        front = before("_at", i)
        back = F.col("_back_all").bitwiseXOR(before("_back", i + 1))
        return F.array(
            F.xxhash64(F.lit("replaced"), "n", i, F.col("_at_all").bitwiseXOR(here)),
            F.xxhash64(F.lit("deleted"), F.col("n") - 1, front.bitwiseXOR(back)),
        )

    whole = F.xxhash64(F.lit("deleted"), "n", "_at_all")
    keys = F.concat(F.array(F.array(whole)), F.transform("_at", member))
    place = rows.select("line", F.posexplode(keys).alias("_i", "_keys")).select("line", "_i", F.posexplode("_keys").alias("_family", "key"))
    return place.select("key", (F.col("_family") == 0).alias("whole"), (F.col("_i") > 0).alias("left_out"), "line")


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether two word arrays differ by at most one replaced, inserted or deleted word."""

    def equal_start(x: Column, y: Column) -> Column:
        same = F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False)))
        first = F.array_position(same, F.lit(False))
        return F.when(first > 0, first - 1).otherwise(F.size(same))

    return equal_start(a, b) + equal_start(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def _near_lines(lines: DataFrame, first: DataFrame) -> DataFrame:
    """The hashes `line` of lines that have a nearly equal line in an earlier place."""
    halves = first.select("line", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.min("line").alias("_a"), F.max("line").alias("_b")).where("_a != _b")
    able = materialize(halves.join(shared.select("half"), "half").select("line").distinct(), "lines")
    # One copy of each line that can have a neighbour, at its first place.
    places = first.join(able, "line").select("line", "place")
    texts = keep_possible(lines.select("line", "place", "text"), "line", able, "line")
    candidates = texts.join(places, ["line", "place"]).dropDuplicates(["line"])
    candidates = materialize(candidates.select("line", "place", _words(F.col("text")).alias("words")), "lines")

    members = materialize(_neighbourhood(candidates), "lines")
    shared = members.groupBy("key").agg(F.min("line").alias("_a"), F.max("line").alias("_b")).where("_a != _b")
    shared = materialize(shared.select("key"), "lines")
    members = keep_possible(members, "key", shared, "key").join(shared, "key").join(candidates.select("line", "place"), "line")
    members = materialize(members, "lines")
    met = members.groupBy("key").agg(
        F.min(F.when(F.col("whole"), F.struct("place", "line"))).alias("_whole"),
        F.min(F.when(F.col("left_out"), F.struct("place", "line"))).alias("_left_out"),
    )
    # A whole line is one edit from those that match it after leaving a word out, and the other way round.
    earlier = F.when(F.col("whole"), F.col("_left_out")).otherwise(F.col("_whole"))
    pairs = members.join(met, "key").select("line", "place", earlier.alias("_e")).where(F.col("_e.place") < F.col("place"))
    pairs = pairs.groupBy("line").agg(F.min("_e").alias("_e")).select("line", F.col("_e.line").alias("_other"))
    words = candidates.select("line", "words")
    others = words.select(F.col("line").alias("_other"), F.col("words").alias("_words"))
    return pairs.join(words, "line").join(others, "_other").where(one_edit_apart(F.col("words"), F.col("_words"))).select("line")


def _reach(n: Column) -> Column:
    """How many passages of a line of n words to take, so that nearly equal lines share one of them."""
    return (PASSAGE * F.floor(n / (WORDS_PER_EDIT - 1)) + 1).cast("int")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _first_passages(words: Column) -> Column:
    """The first passages of a line, ordered by the hash of their first word; of equal ones, all."""

    def first(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.size(h) - PASSAGE + 1)
        # Bound by transform, so that the starts are sorted once for all of them.
        last = F.array(F.get(F.sort_array(starts), _reach(F.size(h)) - 1))
        taken = F.transform(last, lambda x: F.filter(F.sequence(F.lit(1), F.size(starts)), lambda i: F.get(h, i - 1) <= x))
        return F.transform(F.flatten(taken), lambda i: F.xxhash64(F.slice(h, i, F.lit(PASSAGE))))

    return F.array_distinct(F.flatten(F.transform(F.array(_hashes(words)), first)))


def _coded(words: Column) -> Column:
    """A string with one character for each word, so that its edit distance counts words."""
    code = F.transform(words, lambda w: F.lpad(F.hex(F.pmod(F.xxhash64(w), F.lit(50_000)) + 256), 4, "0"))
    return F.decode(F.unhex(F.array_join(code, "")), "UTF-16BE")


def _allowed(n: Column, other: Column) -> Column:
    """In how many words two lines of these lengths may differ."""
    return F.greatest(F.floor(F.greatest(n, other) / WORDS_PER_EDIT), F.lit(1)).cast("int")


def _earlier_pairs(rows: DataFrame, others: DataFrame) -> DataFrame:
    """(line, other, edits) of the rows with the earlier lines that have their key and a length that fits."""
    others = others.select("key", F.col("line").alias("other"), F.col("place").alias("_place"), F.col("n").alias("_n"))
    edits = _allowed(F.col("n"), F.col("_n"))
    pairs = rows.join(others, "key").where((F.col("_place") < F.col("place")) & (F.abs(F.col("n") - F.col("_n")) <= edits))
    return pairs.select("line", "other", edits.alias("edits")).distinct()


def _confirmed(pairs: DataFrame, long: DataFrame) -> DataFrame:
    """The lines of the pairs that differ in no more words than allowed."""
    pairs = materialize(pairs, "lines")
    ends = materialize(pairs.select("line").union(pairs.select("other")).distinct(), "lines")
    codes = keep_possible(long.select("line", "words"), "line", ends, "line").select("line", _coded(F.col("words")).alias("code"))
    codes = materialize(codes.groupBy("line").agg(F.max("code").alias("code")), "lines")
    others = codes.select(F.col("line").alias("other"), F.col("code").alias("_code"))
    distance = F.call_function("levenshtein", F.col("code"), F.col("_code"), F.col("edits"))
    near = pairs.join(codes, "line").join(others, "other").where(distance >= 0)
    return materialize(near.select("line").distinct(), "lines")


def _near_long_lines(lines: DataFrame) -> DataFrame:
    """The hashes `line` of long lines that differ from an earlier one in few words for their length."""
    long = lines.where(F.size("words") >= LONG)
    keys = long.select("line", "place", F.size("words").alias("n"), F.explode(_first_passages(F.col("words"))).alias("key"))
    keys = materialize(keys, "lines")
    shared = keys.groupBy("key").agg(F.min("line").alias("_a"), F.max("line").alias("_b")).where("_a != _b")
    shared = materialize(shared.select("key"), "lines")
    # One row for each line that holds a passage, with the line's first place.
    held = keep_possible(keys, "key", shared, "key").groupBy("key", "line", "n").agg(F.min("place").alias("place"))
    held = materialize(held, "lines")
    met = held.groupBy("key").agg(F.count(F.lit(1)).alias("lines"), F.min(F.struct("place", "line", "n")).alias("_e"))
    met = materialize(met.where("lines > 1"), "lines")
    few = held.join(met.where(F.col("lines") <= CROWD).select("key"), "key")
    crowded = met.where(F.col("lines") > CROWD)
    near = _confirmed(_earlier_pairs(few, few).union(_earlier_pairs(held, crowded.select("key", "_e.*"))).distinct(), long)

    # Lines that meet only in crowded passages, and are not near the first that holds one, meet in their rarest ones.
    crowd = materialize(held.join(crowded.select("key"), "key").groupBy("line", "n").agg(F.min("place").alias("place")), "lines")
    if crowd.isEmpty():
        return near
    texts = keep_possible(long.select("line", "place", "words"), "line", crowd, "line").join(crowd, ["line", "place"]).dropDuplicates(["line"])
    texts = texts.select("line", "place", "n", _hashes(F.col("words")).alias("hashes"))
    starts = F.sequence(F.lit(1), F.col("n") - PASSAGE + 1)
    each = F.transform(starts, lambda i: F.xxhash64(F.slice("hashes", i, F.lit(PASSAGE))))
    passages = texts.select("line", "place", "n", F.explode(each).alias("key"))
    passages = materialize(passages, "lines")
    counts = passages.groupBy("key").agg(F.count(F.lit(1)).alias("count")).where("count > 1")
    counts = materialize(counts, "lines")
    common = keep_possible(passages, "key", counts, "key").join(counts, "key")
    # The passages that occur once come first in the order; they are only counted.
    line = Window.partitionBy("line")
    rank = F.col("n") - PASSAGE + 1 - F.count(F.lit(1)).over(line) + F.row_number().over(line.orderBy("count", "key"))
    rare = common.withColumn("_rank", rank).where(F.col("_rank") <= _reach(F.col("n")))
    rare = materialize(rare.select("key", "line", "place", "n").distinct(), "lines")
    return near.union(_confirmed(_earlier_pairs(rare.join(near, "line", "left_anti"), rare), long))


def drop_repeated_lines(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 5,
    count_column: str = "lines_removed",
) -> DataFrame:
    """All rows with repeated lines taken out of their text, and how many were.

    A line goes when an equal or nearly equal one stands earlier: in a
    document with a smaller id, or higher up. Nearly equal lines differ in one
    word, or in one for every WORDS_PER_EDIT words of the longer line. Blanks
    around a line don't matter. Lines of fewer than `min_words` words always stay, as headings
    and list items repeat by nature. Texts without a removed line are
    unchanged, NULL ones included; a text may become empty. NULL ids sort
    first, documents with the same id by a hash of their text, and fully
    repeated rows count as one document. All columns are kept; a column
    named like `count_column` is replaced.
    """
    texts = docs.select(docs[id_column].alias("_id"), text_or_empty(text_column).alias("_text"))
    lines = _lines(texts, min_words)
    halves = F.when(F.size("words") <= LONG, _halves(F.col("words")))  # longer lines are compared by their passages
    known = materialize(lines.select("place", *LINE, halves.alias("halves")), "lines")
    first = known.groupBy(*LINE).agg(
        F.min("place").alias("place"), F.count(F.lit(1)).alias("n"), F.any_value("halves").alias("halves")
    )
    first = materialize(first, "lines")
    near = _near_lines(lines, first).union(_near_long_lines(lines)).distinct().withColumn("near", F.lit(True))
    listed = first.join(near, "line", "left").where("n > 1 OR near").select(*LINE, F.col("place").alias("_first"), "near")
    gone = known.select("place", *LINE).join(listed, LINE).where(F.col("near") | (F.col("place") > F.col("_first")))
    gone = gone.groupBy(F.col("place._id").alias("_gone_id"), F.col("place._hash").alias("_gone_hash")).agg(
        F.collect_set("place._at").alias("_gone")
    )
    text = F.col(text_column)
    matched = docs.join(
        gone, docs[id_column].eqNullSafe(F.col("_gone_id")) & (F.xxhash64(text_or_empty(text_column)) == F.col("_gone_hash")), "left"
    )
    matched = matched.withColumn("_parts", F.when(F.col("_gone").isNotNull(), F.split(text, "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_parts") - 1), F.col("_gone"))
    shorter = F.array_join(F.transform(kept, lambda i: F.get(F.col("_parts"), i)), "\n")
    matched = matched.withColumns(
        {
            text_column: F.when(F.col("_gone").isNull(), text).otherwise(shorter),
            count_column: F.coalesce(F.size("_gone"), F.lit(0)),
        }
    )
    return matched.drop("_gone_id", "_gone_hash", "_gone", "_parts")
