"""Toxic passages by maximum-scoring segments of word log-odds.

Fitting counts the toxic and clean labelled texts that hold a word, and those that
hold any word with the same beginning. The counts become log-odds with Dirichlet
priors: a word expects the share of its beginning, which expects that of its
own beginning, up to the share of all texts. So the forms of a rare word speak
for each other, and a word that was never counted gets the odds of its beginning.

Scanning a text adds the weights up and finds every maximal segment in one linear
pass. By extreme-value theory the best segment of a clean text of n words exceeds a
score S about K * n * exp(-rate * S) times; this expected number says how
surprising a passage is, whatever the length of its text. The surprise of a
text's passages, summed, is mapped to a probability. For that, each half of the
labelled texts is scanned with the weights of the other half; the final weights
come from all of them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from requestlens.llm.tables import text_or_empty

WORD = re.compile(r"[^\W\d_]+")
PRIOR_TEXTS = 10.0
DRIFT = 2.0
MIN_COUNT = 3
BEGINNING = range(4, 11)  # lengths
WHOLE = "$"  # marks a whole word among beginnings
KNOWN_WORDS = 1_000_000
EULER = 0.5772156649
# Stand among the counted words for the number of texts and of words; no word holds a blank.
TEXTS, WORDS = "all texts", "all words"
SIGNIFICANT = 0.01


@dataclass
class ToxicityModel:
    """Weights of words and their beginnings, the extreme-value law of clean texts and the map to a probability."""

    weights: dict[str, float] = field(default_factory=dict)
    rate: float = 1.0
    log_k: float = 0.0
    intercept: float = -20.0
    slope: float = 0.0

    def probability(self, evidence: float) -> float:
        return 1.0 / (1.0 + math.exp(-max(-30.0, min(30.0, self.intercept + self.slope * evidence))))

    def weight(self, word: str) -> float:
        """What a word adds to a segment: the weight of its longest known beginning, or less than nothing."""
        if word[: BEGINNING.start] not in self.weights and word + WHOLE not in self.weights:
            return -DRIFT
        return next((self.weights[b] for b in reversed(beginnings(word)) if b in self.weights), -DRIFT)

    def surprise(self, score: float, words: int) -> float:
        """-log of the expected number of passages as good in a clean text of this length, at least 0."""
        return max(0.0, self.rate * score - self.log_k - math.log(words))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments as (start, end, score), in linear time.

    They are the disjoint segments found by taking the best segment, then
    the best of what remains on either side, and so on.
    """
    # Each kept segment: total before it, total at its end, start, end, and the nearest kept one that began lower.
    kept: list[tuple[float, float, int, int, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, low = i, before
        j = len(kept) - 1
        while True:
            while j >= 0 and kept[j][0] >= low:
                j = kept[j][4]
            if j < 0 or kept[j][1] >= total:
                kept.append((low, total, start, i + 1, j))
                break
            low, start, previous = kept[j][0], kept[j][2], kept[j][4]
            del kept[j:]
            j = previous
    return [(start, end, high - low) for low, high, start, end, _ in kept]


def beginnings(word: str) -> list[str]:
    """The beginnings of a word that are counted, the shortest first, and the whole word."""
    return [*(word[:n] for n in BEGINNING if n <= len(word)), word + WHOLE]


def word_weights(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> dict[str, float]:
    """Log-odds of words and beginnings in toxic against clean texts, less DRIFT, which makes ordinary text fall.

    Each is drawn to the share of its longest shorter beginning, as strongly as
    PRIOR_TEXTS texts. Only what can add to a segment is returned, and what
    lies below such a beginning or on the way to it.
    """
    if not n_toxic or not n_clean:
        return {}
    usual = n_clean / (n_toxic + n_clean)
    shares: dict[str, float] = {}  # of clean texts
    weights: dict[str, float] = {}
    for key in sorted(toxic, key=lambda k: (len(k.rstrip(WHOLE)), k.endswith(WHOLE))):
        stem = key.removesuffix(WHOLE)
        above = next((stem[:n] for n in reversed(BEGINNING) if n <= len(stem) and stem[:n] != key and stem[:n] in shares), None)
        a, b = toxic[key], clean.get(key, 0)
        share = shares[key] = (b + PRIOR_TEXTS * shares.get(above, usual)) / (a + b + PRIOR_TEXTS)
        weight = math.log((1 - share) / share) - math.log((1 - usual) / usual) - DRIFT
        if weight > 0 or weights.get(above, 0) > 0:
            weights[key] = weight if weight > 0 else -DRIFT
            if weight > 0 and len(stem) > BEGINNING.start:
                weights.setdefault(stem[: BEGINNING.start], -DRIFT)
    return weights


def _clean_rate(weights: dict[str, float], clean: dict[str, int], words: int) -> float:
    """The rate at which high segment scores die out in clean text: where the mean of exp(rate * weight) is 1."""
    total = words + len(weights)
    shares = [((clean.get(w, 0) + 1) / total, s) for w, s in weights.items() if s > 0]
    rest = 1.0 - sum(p for p, _ in shares)
    low, high = 1e-6, 20.0
    for _ in range(60):
        rate = (low + high) / 2
        mean = rest * math.exp(-rate * DRIFT) + sum(p * math.exp(min(rate * s, 500.0)) for p, s in shares)
        low, high = (rate, high) if mean < 1 else (low, rate)
    return low


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = 40_000,
) -> ToxicityModel:
    """Learn from at most `max_rows` labelled rows, those with the smallest hash of their id.

    Rows with a NULL id or label are left out, and NULL texts count as empty.
    Without toxic or without clean rows, the model finds no passage and gives
    every text the share of toxic labels.
    """
    known = labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
    known = known.select(F.col(id_column).alias("_id"), F.col(label_column).cast("int").alias("_toxic"))
    known = known.withColumn("_order", F.xxhash64("_id")).orderBy("_order", "_id", "_toxic").limit(max_rows)
    texts = docs.select(docs[id_column].alias("_id"), text_or_empty(text_column).alias("_text"))
    # The labelled sample is at most max_rows narrow rows.
    sample = texts.join(F.broadcast(known), "_id").select("_text", "_toxic", F.pmod("_order", F.lit(2)).cast("int").alias("_half"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {(toxic, half): Counter() for toxic in (0, 1) for half in (0, 1)}
        for batch in batches:
            for text, toxic, half in zip(batch["_text"], batch["_toxic"], batch["_half"]):
                words = set(WORD.findall(text.lower()))  # repeats in one text say little
                found = counts[int(toxic != 0), half]
                found.update({b for w in words for b in beginnings(w)})
                found.update({TEXTS: 1, WORDS: len(words)})
        for (toxic, half), words in counts.items():
            yield pd.DataFrame({"word": list(words), "toxic": toxic, "half": half, "n": list(words.values())}).astype({"word": object})

    counted = sample.mapInPandas(count, "word string, toxic int, half int, n long")
    kinds = {f"{name}{half}": (toxic, half) for toxic, name in enumerate(("clean", "toxic")) for half in (0, 1)}
    by_word = counted.groupBy("word").agg(
        *[F.sum(F.when((F.col("toxic") == t) & (F.col("half") == h), F.col("n")).otherwise(0)).alias(c) for c, (t, h) in kinds.items()]
    )
    in_toxic = F.col("toxic0") + F.col("toxic1")
    telling = (in_toxic >= 2) & (in_toxic + F.col("clean0") + F.col("clean1") >= MIN_COUNT)
    rows = by_word.where(telling | F.col("word").isin(TEXTS, WORDS)).toPandas().set_index("word")

    def fitted(halves: tuple[int, ...]) -> ToxicityModel:
        toxic, clean = (sum(rows[f"{name}{h}"] for h in halves).astype(int).to_dict() for name in ("toxic", "clean"))
        sizes = [(c.pop(TEXTS, 0), c.pop(WORDS, 0)) for c in (toxic, clean)]
        toxic = {w: n for w, n in toxic.items() if n + clean[w] > 0}
        model = ToxicityModel(word_weights(toxic, clean, sizes[0][0], sizes[1][0]))
        if model.weights:
            model.rate = _clean_rate(model.weights, clean, sizes[1][1])
        return model

    # Each half is scanned with what the other half taught.
    found = []
    for half in (0, 1):
        other = fitted((1 - half,))
        scanned = sample.where(F.col("_half") == half).select("_toxic", _passages(other)("_text").alias("_f"))
        found += [(t, n, [s * other.rate for s in scores]) for t, n, scores in scanned.select("_toxic", "_f.words", "_f.segments").collect()]
    model = fitted((0, 1))
    # The mean of an extreme-value law lies Euler's constant above its mode.
    usual = [max(scores) - math.log(words) for toxic, words, scores in found if not toxic and scores]
    if usual:
        model.log_k = float(np.mean(usual)) - EULER
    evidence = [sum(max(0.0, s - model.log_k - math.log(words)) for s in scores) for _, words, scores in found]
    if evidence:
        model.intercept, model.slope = _logistic(np.array(evidence), np.array([float(t != 0) for t, _, _ in found]))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic fit with a weak pull towards zero."""
    design = np.column_stack([np.ones_like(x), x])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * beta
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.clip(np.linalg.solve(curve, slope), -2, 2)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0]), float(max(0.0, beta[1]))


def _passages(model: ToxicityModel):
    """The scan as a column function: probability, number of words, segment scores and significant passages."""

    @F.pandas_udf("score double, words int, segments array<double>, passages array<struct<start:int,end:int,expected:double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        weights: dict[str, float] = {}
        for texts in batches:
            if len(weights) > KNOWN_WORDS:
                weights.clear()
            rows = []
            for text in texts:
                lowered = text.lower()
                words = WORD.findall(lowered)
                for word in set(words).difference(weights):
                    weights[word] = model.weight(word)
                scores = list(map(weights.__getitem__, words))
                if max(scores, default=0) <= 0:
                    rows.append((model.probability(0.0), len(words), [], []))
                    continue
                segments = maximal_segments(scores)
                surprises = [model.surprise(s, len(words)) for _, _, s in segments]
                # Lower-casing can change the length of a text, so places are taken from the text itself.
                spans = [m.span() for m in WORD.finditer(text if len(text) == len(lowered) else lowered)]
                passages = [
                    {"start": spans[a][0], "end": spans[b - 1][1], "expected": math.exp(-x)}
                    for (a, b, _), x in zip(segments, surprises)
                    if x >= -math.log(SIGNIFICANT)
                ]
                scores = [s for _, _, s in segments]
                rows.append((model.probability(sum(surprises)), len(words), scores, passages))
            yield pd.DataFrame(rows, columns=["score", "words", "segments", "passages"])

    return scan


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Probability of being toxic and the toxic passages, row for row.

    `passages` lists the segments of which a clean text of that length has
    fewer than SIGNIFICANT on average, as character positions. NULL, empty
    and wordless texts have none and get the lowest score. Repeated rows and
    NULL ids keep their rows; other columns are ignored.
    """
    scan = _passages(model)
    found = docs.select(docs[id_column].alias("_id"), scan(text_or_empty(text_column)).alias("_f"))
    return found.select(F.col("_id").alias(id_column), "_f.score", "_f.passages")


def without_toxic(docs: DataFrame, model: ToxicityModel, *, text_column: str = "text", threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores below the threshold, all columns unchanged."""
    return docs.where(_passages(model)(text_or_empty(text_column))["score"] < threshold)
