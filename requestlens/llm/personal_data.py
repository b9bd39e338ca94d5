"""Personal data by patterns, and by the contexts in which it occurs.

Addresses, network addresses, card and phone numbers have a form that a
regular expression can tell. Others do not, but turn up in the same places:
"reach me at ...", "card ... expires". The matches of the expressions are
the seeds. The words around them become patterns, and a graph of patterns
and instances is scored in rounds: a pattern by the share of its instances
that are trusted, an instance by its best pattern. Instances of high-scoring
patterns that look like identifiers are found too.

Everything is a DataFrame function. The graph holds only words around
identifier-like tokens, never whole texts, and is joined by key; a frequent
pattern is summed before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.llm.spans import find_spans, overlaps
from requestlens.llm.tables import text_or_empty
from requestlens.operators.materialize import materialize

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    # Starting only where a run of these characters starts, or after a match, saves searching each run again and again.
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A word with a digit or an at sign.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
SIGNS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "other": "[0-9@]"}
PART_TO_255 = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
CONTEXT_CHARS = 48


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    return (
        F.when(span["kind"] == "ip", span["value"].rlike(rf"^{PART_TO_255}(?:\.{PART_TO_255}){{3}}$"))
        .when(span["kind"] == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(span["kind"] == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def _with_context(spans: Column, text: Column) -> Column:
    """Spans with their normalized value and the patterns they occur in."""

    def words(part: Column) -> Column:
        return F.regexp_extract_all(F.lower(part), F.lit(r"\p{L}+"), F.lit(0))

    def context(span: Column) -> Column:
        first = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        before = F.reverse(words(F.substring(text, first + 1, span["start"] - first)))
        after = words(F.substring(text, span["end"] + 1, F.lit(CONTEXT_CHARS)))
        near, far, following = F.get(before, F.lit(0)), F.get(before, F.lit(1)), F.get(after, F.lit(0))
        patterns = F.array(F.concat(far, F.lit(" "), near, F.lit(" _")), F.concat(near, F.lit(" _ "), following))
        return F.struct(
            span["kind"].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.xxhash64(F.lower(span["value"])).alias("instance"),
            F.array_compact(patterns).alias("patterns"),
        )

    return F.transform(spans, context)


def discovered_instances(
    mentions: DataFrame, *, rounds: int = 3, min_score: float = 0.8, min_seeds: int = 5
) -> DataFrame:
    """(instance, kind) of identifiers that patterns find, from (kind, instance, patterns) mentions.

    Seeds have a kind, others NULL. In each round a pattern's score for a
    kind is the summed score of its distinct instances of that kind over
    their number plus one, and an instance takes the kind and score of its
    best pattern with at least `min_seeds` trusted instances. After `rounds`
    rounds, instances with `min_score` or more keep their kind and score like
    seeds, and the others start anew without one, so that guesses can't
    confirm each other for ever. This goes on until no new instance is
    trusted. Seeds keep score 1.
    """
    edges = mentions.select("kind", "instance", F.explode("patterns").alias("pattern"))
    edges = edges.groupBy("pattern", "instance").agg(F.max("kind").alias("kind"))
    # Patterns with too few instances can never count, and those with seeds alone find nothing.
    useful = edges.groupBy("pattern").agg(F.count("kind").alias("_n"), F.count(F.lit(1)).alias("_all"))
    size = materialize(useful.where((F.col("_all") >= min_seeds) & (F.col("_all") > F.col("_n"))).drop("_n"), "personal-data")
    edges = edges.join(size.select("pattern"), "pattern").withColumn("score", F.when(F.col("kind").isNotNull(), 1.0))
    edges = materialize(edges, "personal-data")
    found = None
    while True:
        known = edges.where("kind IS NOT NULL").groupBy("instance", "kind").agg(F.max("score").alias("score"))
        trusted = known
        for _ in range(rounds):
            scores = edges.select("pattern", "instance").join(trusted, "instance").groupBy("pattern", "kind").agg(
                F.sum("score").alias("_sum"), F.sum((F.col("score") >= min_score).cast("int")).alias("_n")
            )
            scores = scores.join(size, "pattern").where(F.col("_n") >= min_seeds)
            scores = scores.select("pattern", F.struct((F.col("_sum") / (F.col("_all") + 1)).alias("score"), "kind").alias("_s"))
            new = edges.where("kind IS NULL").select("pattern", "instance").join(scores, "pattern")
            new = new.groupBy("instance").agg(F.max("_s").alias("_best")).select("instance", "_best.kind", "_best.score")
            guessed = materialize(new, "personal-data")
            trusted = known.unionByName(guessed)
        fresh = guessed.where(F.col("score") >= min_score)
        found = fresh if found is None else found.unionByName(fresh)
        if fresh.isEmpty():
            return found.select("instance", "kind")
        fresh = fresh.select("instance", F.col("kind").alias("_kind"), F.col("score").alias("_score"))
        edges = edges.join(fresh, "instance", "left").select(
            "pattern", "instance", F.coalesce("kind", "_kind").alias("kind"), F.coalesce("score", "_score").alias("score")
        )
        edges = materialize(edges, "personal-data")


def find_personal_data(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", min_digits: int = 5, **settings
) -> DataFrame:
    """Personal data of every document, row for row.

    `matched` lists what the expressions find, by kind and start;
    `discovered` what contexts add, under the kind of the seeds in the same
    contexts: words with an at sign or at least `min_digits` digits that
    overlap no match. Both are arrays of kind, start and end in code points.
    NULL texts count as empty and hold nothing. Repeated rows and NULL ids
    keep their rows; an empty table gives no rows; other columns are ignored.
    `settings` go to `discovered_instances`.
    """
    texts = docs.select(docs[id_column].alias("_id"), text_or_empty(text_column).alias("_text"))
    spans = find_spans(texts, "_text", PATTERNS | {"other": IDENTIFIER}, SIGNS)
    spans = spans.withColumn("_seeds", F.filter(F.concat(*KINDS), _valid))
    spans = spans.withColumn(
        "_others",
        F.filter(
            "other",
            lambda s: (s["value"].contains("@") | (F.length(F.regexp_replace(s["value"], "[^0-9]", "")) >= min_digits))
            & ~overlaps(F.col("_seeds"), s["start"], s["end"]),
        ),
    )
    found = materialize(
        spans.select(
            F.monotonically_increasing_id().alias("_row"),
            "_id",
            _with_context(F.col("_seeds"), F.col("_text")).alias("_seeds"),
            _with_context(F.col("_others"), F.col("_text")).alias("_others"),
        ),
        "personal-data",
    )
    seeds = found.select(F.explode("_seeds").alias("_s")).select("_s.kind", "_s.instance", "_s.patterns")
    others = found.select("_row", F.explode("_others").alias("_s")).select("_row", "_s.start", "_s.end", "_s.instance", "_s.patterns")
    mentions = seeds.unionByName(others.select(F.lit(None).cast("string").alias("kind"), "instance", "patterns"))
    added = others.join(discovered_instances(mentions, **settings), "instance").groupBy("_row")
    added = added.agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("discovered"))
    matched = F.transform("_seeds", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return found.join(added, "_row", "left").select(
        F.col("_id").alias(id_column), matched.alias("matched"), F.coalesce("discovered", none).alias("discovered")
    )
