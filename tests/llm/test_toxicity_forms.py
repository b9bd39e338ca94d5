"""Toxic words in many forms are found in texts that hold forms never counted."""

from __future__ import annotations

import random

import pytest

from requestlens.llm import toxicity

ENDINGS = [a + b for a in "aeiou" for b in "nrstlmk"]


@pytest.fixture(scope="module")
def scored(spark):
    """Invented texts in two languages; one in five holds several forms of that language's made-up insult."""
    pick = random.Random(11)
    rows = []
    for i in range(1000):
        lang, insult = (("x", "grumbl"), ("y", "schnort"))[i % 2]
        words = [lang + pick.choice(ENDINGS) + pick.choice(ENDINGS) for _ in range(40)]
        toxic = pick.random() < 0.2
        if toxic:
            at = pick.randrange(30)
            words[at : at + 4] = [insult + pick.choice(ENDINGS) for _ in range(4)]
        rows.append((i, " ".join(words), lang, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity(docs.drop("toxic"), docs.where("doc_id < 700").select("doc_id", "toxic"))
    held = docs.where("doc_id >= 700").drop("toxic")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(held, model).collect()}
    return [(lang, toxic, scores[i] >= 0.5) for i, _, lang, toxic in rows if i >= 700]


@pytest.mark.parametrize("lang", ["x", "y"])
def test_recall_in_each_language(scored, lang):
    found = [hit for of, toxic, hit in scored if of == lang and toxic]
    clean = [hit for of, toxic, hit in scored if of == lang and not toxic]
    assert sum(found) >= 0.9 * len(found) and sum(clean) <= 0.03 * len(clean)
    assert found and clean


def test_no_labels_give_a_model_that_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.passages for r in toxicity.score_toxicity(docs, model).collect()] == [[], []]
