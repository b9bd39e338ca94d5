"""Scores equal those of a plain trie walk, byte by byte."""

from __future__ import annotations

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from requestlens.llm import language_model as lm

DOCS = "doc_id long, text string, score string"


def walk(learned, texts):
    """log10 probability of each text by byte contexts, one byte after the other."""
    followers = defaultdict(Counter)
    for t in learned:
        data = lm.END * lm.ORDER + t + lm.END
        for i in range(lm.ORDER, len(data)):
            for n in range(lm.ORDER + 1):
                followers[data[i - n : i]][data[i]] += 1
    scores = []
    for t in texts:
        data, score = lm.END * lm.ORDER + t + lm.END, 0.0
        for i in range(lm.ORDER, len(data)):
            excluded = set()
            for n in range(lm.ORDER, -1, -1):
                counts = {b: c for b, c in followers.get(data[i - n : i], {}).items() if b not in excluded}
                total = sum(counts.values())
                if data[i] in counts:
                    score += math.log10((counts[data[i]] - 0.5) / total)
                    break
                if counts:
                    score += math.log10(0.5 * len(counts) / total)
                    excluded |= counts.keys()
            else:
                score -= math.log10(256 - len(excluded))
        scores.append(score)
    return scores


def test_scores_equal_a_plain_walk(spark, monkeypatch):
    texts = ["The cat sat on the mat", "the  CAT\tsat", "a mat, a cat", "", None, "élan vital élan", "cat " * 50, "zebra x the cat", "the mat sat"]
    docs = spark.createDataFrame([(i, t, "kept out") for i, t in enumerate(texts)], DOCS).repartition(3)
    monkeypatch.setattr(lm, "CHUNK_BYTES", 40)
    learn = F.col("doc_id") < 6
    got = {r.doc_id: r for r in lm.score_texts(docs, learn).collect()}
    plain = [lm.normalized((t or "").encode()) for t in texts]
    words = [p.split(b" ") for p in plain]
    counts = Counter(w for ws in words[:6] for w in ws)
    total = sum(counts.values())
    for i, score in enumerate(walk(plain[:6], plain)):
        row = got[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words[i]), sum(w in counts for w in words[i]), total)
        assert math.isclose(row.score, score, rel_tol=1e-9, abs_tol=1e-9)
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words[i])
        assert math.isclose(row.base_score, base, rel_tol=1e-9)


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "ab", ""), (1, "ab", ""), (None, None, "")], DOCS)
    rows = lm.score_texts(docs, F.lit(None).cast("boolean")).orderBy("n_tokens").collect()
    assert [r.train_tokens for r in rows] == [0, 0, 0]
    assert np.allclose([r.score for r in rows], [-math.log10(256), *[-4 * math.log10(256)] * 2])
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_repeated_texts_take_no_more_memory_in_a_bundle():
    """Made-up texts: one long random word, which holds a million different byte contexts."""
    text = np.random.default_rng(1).integers(97, 123, 1 << 20, np.uint8).tobytes()

    def peak(copies: int) -> int:
        batch = pa.record_batch({"id": [*range(copies)], "text": [text] * copies, "learn": [True] * copies})
        tracemalloc.start()
        bundle = lm._Bundle()
        for chunk in lm._chunks(iter([batch.slice(i, 1) for i in range(copies)])):
            bundle.add(*chunk)
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used

    assert peak(12) < 1.3 * peak(3)
