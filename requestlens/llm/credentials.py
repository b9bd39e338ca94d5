"""Secrets in text, told apart by how widely they are copied.

Expressions find candidates: assignments to names like `password`, access
keys and long hexadecimal numbers. Long mixed tokens are candidates too, but
most of them are harmless. What decides is the whole corpus: a value that
many owners hold is a sample from some manual, while one that a single owner
holds looks live. Only hashes of the values are shuffled and counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from requestlens.llm.spans import find_spans, overlaps
from requestlens.llm.tables import text_or_empty
from requestlens.operators.materialize import materialize

KINDS = ("assign", "access", "hex")
ASSIGNED = r"""(?:(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?)([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": ASSIGNED,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "mixed": r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}",
}
MIN_ASSIGNED = 6


def _secret(span: Column) -> Column:
    """The secret itself: of an assignment, what is assigned."""
    return F.when(span["kind"] == "assign", F.regexp_extract(span["value"], ASSIGNED, 1)).otherwise(span["value"])


def _is_mixed(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[a-z]") & value.rlike("[A-Z]")


def ownership(candidates: DataFrame) -> DataFrame:
    """(hash, n_repositories, n_owners) of (hash, repository, owner) rows; NULL counts as one more name."""
    held = candidates.select("hash", F.struct("repository").alias("repository"), F.struct("owner").alias("owner"))
    # Copies within a repository collapse before they are shuffled by hash.
    return held.distinct().groupBy("hash").agg(
        F.count_distinct("repository").alias("n_repositories"), F.count_distinct("owner").alias("n_owners")
    )


def find_secrets(
    docs: DataFrame,
    *,
    repository: Column | str = "repository",
    owner: Column | str = "owner",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Secrets of every document, row for row.

    `secrets` is an array by start and kind of kind, start, end (code
    points), n_repositories and n_owners: in how many the same value occurs.
    Kinds are assign, access and hex, and `mixed` for other long tokens with
    digits, small and capital letters, which are reported only when one
    owner alone holds them. NULL texts count as empty and hold nothing.
    Repeated rows and NULL ids keep their rows; an empty table gives no rows.
    """
    given = docs.select(
        docs[id_column].alias("_id"),
        (F.col(repository) if isinstance(repository, str) else repository).alias("_repository"),
        (F.col(owner) if isinstance(owner, str) else owner).alias("_owner"),
        text_or_empty(text_column).alias("_text"),
    )
    spans = find_spans(given, "_text", PATTERNS)
    long_enough = F.filter("assign", lambda s: F.length(_secret(s)) >= MIN_ASSIGNED)
    spans = spans.withColumn("_sure", F.concat(long_enough, "access", "hex"))
    unsure = F.filter("mixed", lambda s: _is_mixed(s["value"]) & ~overlaps(F.col("_sure"), s["start"], s["end"]))
    hashed = F.transform(
        F.concat("_sure", unsure),
        lambda s: F.struct(
            s["start"].alias("start"),
            F.array_position(F.array(*[F.lit(k) for k in (*KINDS, "mixed")]), s["kind"]).alias("rank"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
            F.xxhash64(_secret(s)).alias("hash"),
        ),
    )
    found = materialize(
        spans.select(F.monotonically_increasing_id().alias("_row"), "_id", "_repository", "_owner", hashed.alias("_found")),
        "secrets",
    )
    each = found.select("_row", F.col("_repository").alias("repository"), F.col("_owner").alias("owner"), F.explode("_found").alias("_s"))
    each = each.select("_row", "repository", "owner", "_s.*")
    judged = each.join(ownership(each), "hash").where((F.col("kind") != "mixed") | (F.col("n_owners") == 1))
    listed = F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "n_repositories", "n_owners")))
    by_row = judged.groupBy("_row").agg(listed.alias("_all"))
    kept = F.transform("_all", lambda s: F.struct(*[s[n].alias(n) for n in ("kind", "start", "end", "n_repositories", "n_owners")]))
    none = F.array().cast("array<struct<kind:string,start:int,end:int,n_repositories:bigint,n_owners:bigint>>")
    return found.join(by_row, "_row", "left").select(F.col("_id").alias(id_column), F.coalesce(kept, none).alias("secrets"))
