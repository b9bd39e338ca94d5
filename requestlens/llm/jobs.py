"""Named corpus jobs: each takes (spark, tables_dir) and returns a DataFrame.

A data folder holds `documents.parquet` (doc_id, text, lang, source, n_chars),
`labels.parquet` (doc_id, toxic) and `benchmark.parquet` (item_id, text).
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from requestlens.llm import (
    credentials,
    decontamination,
    fingerprints,
    language_model,
    line_dedup,
    merkle,
    ngram_join,
    packing,
    personal_data,
    prefix_trie,
    sharding,
    token_counts,
    toxicity,
)
from requestlens.llm.spans import listed
from requestlens.llm.tables import read_documents, read_table, vocabulary_file

SEQUENCE_TOKENS = 2048


def pack(docs: DataFrame) -> DataFrame:
    tokenizer = Path(vocabulary_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return packing.pack_documents(docs, tokenizer, window=SEQUENCE_TOKENS)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces in sequences of at most 2048 tokens."""
    return pack(read_documents(spark, tables_dir))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or with a few edits."""
    return decontamination.benchmark_matches(read_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))


def order_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited form, with their likeness."""
    return fingerprints.edit_sensitivity(read_documents(spark, tables_dir))


def held_out(column: str = "doc_id"):
    """Whether a document belongs to the fifth of all ids that no model may learn from."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> toxicity.ToxicityModel:
    """A model fitted on labelled documents outside the held-out fifth."""
    return toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the held-out fifth."""
    docs = read_documents(spark, tables_dir)
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, docs, tables_dir))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )


def unigram_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    scores = token_counts.ranked_pieces(vocabulary_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_documents(spark, tables_dir), scores)


def _kind_count(column: str, kind: str):
    return F.size(F.filter(column, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of pattern matches, and all spans."""
    found = personal_data.find_personal_data(read_documents(spark, tables_dir))
    rank = F.array(*[F.lit(k) for k in personal_data.KINDS])
    ordered = F.array_sort(
        F.transform(
            F.concat("matched", "discovered"),
            lambda s: F.struct(F.array_position(rank, s["kind"]).alias("rank"), *[s[n].alias(n) for n in ("start", "end", "kind")]),
        )
    )
    return found.select(
        "doc_id",
        *[_kind_count("matched", kind) for kind in personal_data.KINDS],
        F.sha2(listed(F.col("matched")).cast("binary"), 256).alias("base_sha256"),
        listed(ordered).alias("spans"),
        F.size("discovered").cast("long").alias("n_discovered"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of pattern matches, all spans, and how many look live.

    A source owns its documents and keeps one repository for each language.
    """
    docs = read_documents(spark, tables_dir)
    found = credentials.find_secrets(docs, repository=F.struct("source", "lang"), owner="source")
    matched = F.filter("secrets", lambda s: s["kind"] != "mixed")
    return found.select(
        "doc_id",
        *[_kind_count("secrets", kind) for kind in credentials.KINDS],
        F.sha2(listed(matched).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["n_owners"] == 1)).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: s["n_owners"] > 1)).cast("long").alias("n_copied"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that stand earlier in the corpus."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def even_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of 40 shards with equal row counts, copies together."""
    return sharding.assign_shards(read_documents(spark, tables_dir)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def ngram_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by four-word shingles with a Jaccard similarity of 0.85 or more."""
    return ngram_join.similar_groups(read_documents(spark, tables_dir), words=4, similar=85)


def manifest_proofs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle proofs of all documents, tried on copies of which one in seven has a wrong n_chars."""
    docs = read_documents(spark, tables_dir)
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    wrong = merkle.row_digest([F.col(c) + 1 if c == "n_chars" else F.col(c) for c in fields])
    proved = merkle.prove_rows(docs.withColumn("_claimed", F.when(altered, wrong)), fields, keep=["_claimed"])
    proved = proved.withColumn("folded_root", merkle.folded(F.coalesce("_claimed", "leaf"), F.col("path")))
    return proved.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(merkle.siblings(F.col("path")), "").cast("binary"), 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def conversation_trie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared beginnings of conversations that continue the first of their twenty with up to three of its turns."""
    turns = read_table(spark, tables_dir, "conversations")
    ids = turns.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
    heads = ids.select(
        "conv_id",
        (F.col("conv_id") - F.col("conv_id") % 20).alias("base_id"),
        (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).alias("head"),
    )
    return prefix_trie.prefix_trie(turns, heads)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of every document under models that have not seen a tenth of them."""
    unseen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = language_model.score_texts(read_documents(spark, tables_dir), ~unseen)
    return scored.select("doc_id", unseen.alias("held_out"), *[c for c in scored.columns if c != "doc_id"])
