"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np

import corpus_pipeline
from trackyard.llm import set_sketch
from trackyard.llm.components import connected
from trackyard.llm.set_sketch import SHINGLE_WORDS, near_duplicates, registers
from trackyard.llm.words import codes_of, shingle_set


def shingles(text):
    words = (text or "").lower().split()
    if len(words) < SHINGLE_WORDS:
        return {tuple(words)} if words else set()
    return {tuple(words[start : start + SHINGLE_WORDS]) for start in range(len(words) - SHINGLE_WORDS + 1)}


def groups_by_all_pairs(rows):
    sets, label = {own: shingles(text) for own, text in rows}, {own: own for own, _ in rows}

    def top(own):
        while label[own] != own:
            own = label[own]
        return own

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                label[high] = low
    return {own: top(own) for own in sets}


def edited(words, share, rng):
    return [f"new{rng.random()}" if rng.random() < share else word for word in words]


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    rows = [(0, None), (1, ""), (2, "two words"), (3, "Two Words"), (4, "other words")]
    for _ in range(12):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.choice((8, 40, 300)))]
        rows += [(len(rows) + number, " ".join(edited(base, rng.choice((0, 0.01, 0.03, 0.06)), rng))) for number in range(8)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == groups_by_all_pairs(rows)
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in found)
    assert {row["doc_id"]: row["n_shingles"] for row in found} == {own: len(shingles(text)) for own, text in rows}


def test_large_families_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(set_sketch, "BLOCK_SHINGLES", 2_000)
    rng = random.Random(8)
    rows = []
    for share in (0.01, 0.02, 0.03):
        base = [f"w{rng.randrange(4000)}" for _ in range(200)]
        for _ in range(60):
            rows.append((len(rows), " ".join(edited(base, share, rng))))
    # A chain of texts, in which far links do not touch the head.
    words = [f"c{number}" for number in range(1500)]
    rows += [(len(rows) + step, " ".join(words[20 * step : 20 * step + 200])) for step in range(60)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == groups_by_all_pairs(rows)


def test_repeated_ids_link_their_texts_and_lose_none(spark):
    first, second, third = (" ".join(f"{start}{number}" for number in range(30)) for start in "abc")
    rows = [(1, first), (5, first), (5, second), (5, third), (7, second), (8, third), (9, "another text of six words")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(row["doc_id"], row["component_id"]) for row in near_duplicates(documents).collect()}
    assert groups == {(1, 1), (5, 1), (7, 1), (8, 1), (9, 9)}
    left = corpus_pipeline.near_dedup(spark, documents, "").collect()
    assert sorted(map(tuple, left)) == sorted([rows[0], *rows[1:4], rows[6]])


def test_sketches_merge_by_maximum():
    codes = codes_of([f"w{number}".encode() for number in range(900)])
    left, right = shingle_set(codes[:500]), shingle_set(codes[400:])
    merged = np.maximum(registers(left), registers(right))
    assert (merged == registers(np.union1d(left, right))).all()


def test_equal_registers_estimate_similarity():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 2**63, 1250).astype(np.uint64)
    equal = np.mean([(registers(codes[:1000] + np.uint64(s)) == registers(codes[250:] + np.uint64(s))).mean() for s in range(30)])
    assert abs(equal - 0.6) < 0.04


def test_chain_of_links(spark):
    links = spark.createDataFrame([(number, number + 1) for number in range(5, 60)] + [(100, 101)], "a long, b long")
    assert {(row["node"], row["component"]) for row in connected(links).collect()} == {
        *((number, 5) for number in range(5, 61)),
        (100, 100),
        (101, 100),
    }
