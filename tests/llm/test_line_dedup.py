"""Line deduplication against a brute-force comparison of every two lines."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from requestlens.llm.line_dedup import drop_repeated_lines, one_edit_apart
from requestlens.llm.tables import read_documents
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, place string"


def distance(a: list[str], b: list[str]) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        old, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def near(a: list[str], b: list[str]) -> bool:
    """At most one word replaced, inserted or deleted, or one for every 25 words."""
    if len(a) > len(b):
        a, b = b, a
    edits = len(b) // 25
    if edits > 1:
        unlike = (Counter(b) - Counter(a)).total()  # a lower bound that saves most comparisons
        return unlike <= edits and distance(a, b) <= edits
    if len(b) - len(a) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)) :] == b[i + 1 :]


def brute_force(docs: dict[int, str | None], min_words: int = 5) -> dict[int, str | None]:
    seen, out = [], {}
    for doc_id in sorted(docs):
        if docs[doc_id] is None:
            out[doc_id] = None
            continue
        kept = []
        for line in docs[doc_id].split("\n"):
            words = line.strip(" ").split(" ")
            if len(words) >= min_words:
                repeated = any(near(words, other) for other in seen)
                seen.append(words)
                if repeated:
                    continue
            kept.append(line)
        out[doc_id] = "\n".join(kept)
    return out


def deduplicated(df) -> dict:
    return {r["doc_id"]: r["text"] for r in drop_repeated_lines(df).collect()}


def test_given_documents_match_brute_force(spark):
    docs = read_documents(spark, data_dir("sf0.001"))
    assert deduplicated(docs) == brute_force({r["doc_id"]: r["text"] for r in docs.collect()})


def test_edits_ties_and_short_lines(spark):
    base = "one two three four five six seven"
    docs = {
        1: f"{base}\nshort line here",
        2: f" {base} \nshort line here\nbelow",  # blanks around a line don't matter
        3: "one two three four five six 7",
        4: "two three four five six seven",
        5: "one two three four and five six seven",
        6: "one 2 three four five six 7",  # two edits from the first, one from the third
        7: "one 2 3 four five six eight",
        8: "",
        9: None,
        10: f"{base}\n{base}",
        11: "a  b c d e\na  b c d e f g",
    }
    df = spark.createDataFrame([(k, v, "x") for k, v in docs.items()], SCHEMA)
    assert deduplicated(df) == brute_force(docs)
    assert drop_repeated_lines(df).columns == ["doc_id", "text", "place", "lines_removed"]


def test_long_lines_may_differ_in_more_words(spark):
    words = [f"w{i * i % 211}" for i in range(200)]

    def changed(*places: int) -> str:
        return " ".join("new" if i in places else w for i, w in enumerate(words))

    docs = {1: changed(), 2: changed(20, 150), 3: changed(*range(0, 200, 25)), 4: changed(*range(5, 200, 15)), 5: changed() + " end" * 9}
    df = spark.createDataFrame([(k, v, "x") for k, v in docs.items()], SCHEMA)
    assert deduplicated(df) == brute_force(docs) == docs | {2: "", 3: ""}


def test_near_copies_behind_many_lines_with_the_same_passages(spark):
    """Made-up long lines: 70 end in the same notice, and each has a near copy that is far from all others."""
    notice = " ".join(f"notice{i}" for i in range(40))
    docs = {i: " ".join(f"own{i}x{j}" for j in range(20)) + " " + notice for i in range(70)}
    copies = {100 + i: text.replace(f"own{i}x3", "new").replace(f"own{i}x11", "new") for i, text in docs.items()}
    shorter = {200: " ".join(f"cut{j}" for j in range(50)), 201: " ".join(f"cut{j}" for j in range(50) if j not in (16, 33))}
    docs |= copies | shorter
    df = spark.createDataFrame([(k, v, "x") for k, v in docs.items()], SCHEMA)
    assert deduplicated(df) == brute_force(docs) == docs | dict.fromkeys([*copies, 201], "")


def test_a_line_in_every_document_stays_once(spark):
    line = "this notice stands in each of these made up documents"
    df = spark.range(500).select(
        F.col("id").alias("doc_id"), F.concat(F.lit(line + "\n"), F.col("id").cast("string")).alias("text")
    )
    got = drop_repeated_lines(df)
    assert got.where(F.col("text").contains(line)).select("doc_id").collect() == [(0,)]
    assert got.agg(F.sum("lines_removed")).first()[0] == 499


def test_null_ids_repeated_rows_and_empty_tables(spark):
    line = "six words make up this line"
    df = spark.createDataFrame([(None, line, "a"), (3, line, "b"), (3, line, "c")], SCHEMA)
    assert sorted((r["place"], r["text"]) for r in drop_repeated_lines(df).collect()) == [("a", line), ("b", ""), ("c", "")]
    assert drop_repeated_lines(df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [("a b c", "a b c", True), ("a b c", "a x c", True), ("a b c", "b c", True), ("a b c", "b a c", False), ("a a", "a", True)],
)
def test_one_edit_apart(spark, a, b, expected):
    columns = F.split(F.lit(a), " "), F.split(F.lit(b), " ")
    assert spark.range(1).select(one_edit_apart(*columns)).first()[0] is expected
