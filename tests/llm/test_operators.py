"""Corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict
from functools import lru_cache
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from requestlens.llm import credentials, decontamination, fingerprints, ngram_join, packing, personal_data, sharding, token_counts, toxicity
from requestlens.llm.tables import vocabulary_file

SCHEMA = "doc_id long, text string, start string, score string, n string"


def table(spark, docs):
    """Documents with extra columns whose names some operators use too."""
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in docs], SCHEMA)


# Texts made up for the tests; the personal data and secrets are invented.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (4, "word"), (None, "no id here"), (5, "x" * 100_000), (6, "a b " * 20_000)]


def operators(spark):
    items = spark.createDataFrame([(0, None), (1, "")], "item_id long, text string")
    tokenizer = Path(vocabulary_file("word_bpe_49k.json")).read_text(encoding="utf-8")
    return {
        "personal": personal_data.find_personal_data,
        "secrets": lambda d: credentials.find_secrets(d, repository="start", owner="score"),
        "packing": lambda d: packing.pack_documents(d, tokenizer).where("start = 0"),
        "sharding": sharding.assign_shards,
        "ngrams": ngram_join.similar_groups,
        "fingerprints": fingerprints.edit_sensitivity,
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.ToxicityModel({"word": 2.0})),
        "tokens": lambda d: token_counts.count_tokens(d, {"▁word": -1.0, "a": -2.0}),
        "benchmark": lambda d: decontamination.without_benchmark(d, items),
    }


@pytest.mark.parametrize("name", ["personal", "secrets", "packing", "sharding", "ngrams", "fingerprints", "toxicity", "tokens", "benchmark"])
def test_odd_rows_keep_their_rows(spark, name):
    run = operators(spark)[name]
    ids = sorted((r["doc_id"] for r in run(table(spark, ODD)).collect()), key=str)
    assert ids == sorted((i for i, _ in ODD), key=str)
    assert run(table(spark, ODD).limit(0)).collect() == []


def test_personal_data_learns_contexts(spark):
    docs = [(i, f"please write to person{i}@example.org today") for i in range(30)]
    docs += [(100, "please write to 555-12345 today"), (101, "lot 555-12345-9 sold"), (102, "é +1 (017) 555-7713 at 10.0.0.256 or 10.0.0.1")]
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, docs)).collect()}
    assert [tuple(s) for s in got[100]["discovered"]] == [("email", 16, 25)]
    assert got[101]["discovered"] == [] and got[101]["matched"] == []
    assert [tuple(s) for s in got[102]["matched"]] == [("ip", 37, 45), ("phone", 2, 19)]


def test_found_identifiers_bring_in_new_patterns(spark):
    rows = [("email", i, ["strong"]) for i in range(100)] + [(None, i, ["strong", "weak"]) for i in range(100, 147)]
    rows += [("email", i, ["weak"]) for i in range(200, 203)] + [(None, i, ["weak"]) for i in range(203, 206)]
    rows += [("email", i, ["vague"]) for i in range(300, 306)] + [(None, i, ["vague"]) for i in range(306, 400)]
    mentions = spark.createDataFrame(rows, "kind string, instance long, patterns array<string>")
    got = personal_data.discovered_instances(mentions).collect()
    assert sorted(r["instance"] for r in got) == [*range(100, 147), *range(203, 206)]


def test_secrets_tell_copied_from_owned(spark):
    key = "AKIA" + "ABCDEFGH" * 2
    rows = [(i, f"id {key} end", f"repo{i}", f"owner{i}", "") for i in range(3)] + [(9, 'Token = "abc123xyz" token: abc', "repo9", "owner9", "")]
    found = credentials.find_secrets(spark.createDataFrame(rows, SCHEMA), repository="start", owner="score").collect()
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in found}
    assert got[0] == [("access", 3, 23, 3, 3)] and got[9] == [("assign", 0, 18, 1, 1)]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    path = vocabulary_file("word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    rng = random.Random(5)
    words = ["river", "Stone,", "it's", "Über", "42", "naïve!", "don't?!", "a\tb", "😀x"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(0, 300)))) for i in range(60)]
    pieces = packing.pack_documents(table(spark, docs), Path(path).read_text(encoding="utf-8"), window=128).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    for i, text in docs:
        ids = np.array([*whole.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        at = 0
        for p in sorted(by_doc[i], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            assert p["ids_crc32"] == zlib.crc32(ids[at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(ids)
    for members in by_sequence.values():
        at = 0
        for p in sorted(members, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        assert at <= 128


def test_best_fit_takes_the_tightest_window():
    rng = random.Random(3)
    lengths = [rng.randrange(1, 65) for _ in range(400)]
    rooms: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(64 - length)
    assert 1 + max(w for w, _ in packing.best_fit_decreasing(lengths, 64)) == len(rooms)


def test_shards_are_even_and_keep_copies_together(spark):
    docs = [(i, f"text {i // 2 if i < 400 else i}") for i in range(1003)]
    rows = sharding.assign_shards(table(spark, docs), 10).collect()
    slots, homes = defaultdict(list), defaultdict(set)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        homes[dict(docs)[r["doc_id"]]].add(r["shard"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} == {100, 101}
    assert sum(len(h) > 1 for h in homes.values()) <= 15


def test_groups_are_whole_when_most_documents_are_copies(spark):
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 200).alias("text"))
    placed = sharding.assign_shards(docs, 20).join(docs, "doc_id")
    split = placed.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").count()
    assert split <= 19  # one for each border between two shards


def test_closest_match_equals_the_distance_table():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ("".join(rng.choices("abc", k=rng.randrange(1, 12))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            row, old = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
        assert decontamination.closest_match(a, b)[0] == min(row)


def test_benchmark_items_with_few_edits_are_found(spark):
    item = "The quick brown fox jumps over the lazy dog near the old mill by the river"
    changed = item.replace("quick", "quack").replace("dog", "dig")
    docs = table(spark, [(1, f"before {item.upper()}\nafter"), (2, f"x {changed} y"), (3, "the quick brown fox went home")])
    items = spark.createDataFrame([(7, item), (8, "short")], "item_id long, text string")
    got = decontamination.benchmark_matches(docs, items).collect()
    assert sorted((r["doc_id"], r["item_id"], r["distance"]) for r in got) == [(1, 7, 0), (2, 7, 2)]


@pytest.mark.parametrize(("words", "similar"), [(4, 85), (5, 80)])
def test_ngram_groups_match_brute_force(spark, words, similar):
    rng = random.Random(words)
    docs = []
    for base in range(25):
        text = [str(rng.randrange(500)) for _ in range(rng.choice([3, 12, 40, 150]))]
        for _ in range(rng.choice([1, 2, 6])):
            copy = list(text)
            for _ in range(rng.randrange(0, 4)):
                copy[rng.randrange(len(copy))] = str(rng.randrange(500))
            docs.append((len(docs), " ".join(copy)))
    sets = {i: {tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} for i, t in docs for w in [t.split()]}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if 100 * len(sets[a] & sets[b]) >= similar * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = ngram_join.similar_groups(table(spark, docs), words=words, similar=similar).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_groups_of_copies_are_grouped_as_by_brute_force(spark):
    """Copies of one text that is not there itself, most of them edited too much for a link."""
    rng = random.Random(9)
    base = [str(rng.randrange(500)) for _ in range(120)]
    docs = []
    for i in range(300):
        copy = list(base)
        for _ in range(rng.choice([1, 2, 5, 9])):
            copy[rng.randrange(120)] = rng.choice(["the", "of"])
        docs.append((i, " ".join(copy)))
    sets = {i: {tuple(w[k : k + 5]) for k in range(len(w) - 4)} for i, t in docs for w in [t.split()]}
    group = {i: i for i in sets}
    for a, b in combinations(sets, 2):
        if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = ngram_join.similar_groups(table(spark, docs), words=5, similar=80).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert len(set(group.values())) > 50


def test_fingerprints_follow_edits_and_neighbours(spark):
    rng = random.Random(2)
    docs = [(i, "".join(rng.choices("abcdefgh ", k=900))) for i in range(40)]
    got = {r["doc_id"]: r for r in fingerprints.edit_sensitivity(table(spark, docs)).collect()}
    for i, text in docs:
        changed = fingerprints.edited(text, dict(docs)[(i - 1) % 40])
        assert got[i]["edited_fingerprint"] == fingerprints._hex(fingerprints.signature(changed))
        assert got[i]["near_edited"] > got[i]["near_next"]


def test_maximal_segments_match_their_definition():
    def best_first(scores, shift=0):
        spans = [(sum(scores[a:b]), a - b, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        if not spans or max(spans)[0] <= 0:
            return []
        top, _, a, b = max(spans, key=lambda s: (s[0], s[1]))
        return best_first(scores[:a], shift) + [(shift + a, shift + b, top)] + best_first(scores[b:], shift + b)

    rng = random.Random(4)
    for _ in range(200):
        scores = [rng.randrange(-4096, 4096) for _ in range(12)]
        assert toxicity.maximal_segments(scores) == best_first(scores)


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    plain = [f"w{chr(97 + a)}{chr(97 + b)}" for a, b in product(range(20), repeat=2)]
    docs = [(i, " ".join(rng.choices(plain, k=60) + ["vile", "rotten"] * (i % 5 == 0))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, docs), labels)
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(table(spark, docs), model).collect()}
    assert sum((got[i] >= 0.5) == (i % 5 == 0) for i in range(400, 600)) >= 190


def test_token_counts_match_all_segmentations():
    scores = {"▁": -3.0, "▁a": -2.0, "a": -2.5, "ab": -2.2, "b": -2.6, "ba": -2.1, "bab": -4.0, "▁ab": -3.7}

    @lru_cache
    def best(text):
        return max(((scores[text[:n]] + best(text[n:])[0], best(text[n:])[1] + 1) for n in range(1, len(text) + 1) if text[:n] in scores), default=(0.0, 0)) if text else (0.0, 0)

    words = {"".join(w) for n in range(1, 8) for w in product("ab", repeat=n)}
    counter = token_counts.TrieCounter(scores)
    counter.learn(words)
    unsure = {w for w in words if counter.counts[w] != best("▁" + w)[1]}
    assert not unsure
