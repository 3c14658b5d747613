"""Exact and near copies against brute force over all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from clientpulse.llm.components import connected_components
from clientpulse.llm.exact_dedup import exact_duplicates
from clientpulse.llm.simhash import near_duplicates
from corpus_pipeline import drop_exact_copies, drop_near_copies


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def classes(nodes, linked) -> dict:
    """Smallest node that each one reaches, over all pairs."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if label[b] < label[a] and linked(a, b):
                    label[a], changed = label[b], True
    return label


def test_exact_copies(docs, no_docs, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(ascii_lower(text), []).append(i)
    for keep, first in (("largest", max), ("smallest", min)):
        found = {r.id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(docs, keep=keep).collect()}
        assert found == {i: (first(g), len(g), i == first(g)) for g in groups.values() for i in g}
    assert exact_duplicates(no_docs).count() == 0


def test_equal_hashes_of_different_texts_stay_apart(docs, texts):
    found = exact_duplicates(docs, digest=F.length).collect()
    assert len(found) == len(texts)
    assert len({r.keep_id for r in found}) == len({ascii_lower(t) for t in texts.values()})


def test_near_copies(docs, no_docs, texts):
    prints = {}
    for i, text in texts.items():
        words = ascii_lower(text).encode().split()
        shingles = [b" ".join(words[j : j + 4]) for j in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    expected = classes(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    found = near_duplicates(docs).collect()
    assert {r.id: (r.fingerprint % 2**64, r.component_id) for r in found} == {i: (prints[i], expected[i]) for i in prints}
    assert near_duplicates(no_docs).count() == 0


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(20)] + [(50, 50)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).groupBy("root").agg(F.count("*").alias("n"))
    assert sorted(r.n for r in found.collect()) == [20, 41]


def edited(text: str, most: int) -> str:
    letters = [*text]
    for _ in range(random.randint(0, most)):
        at = random.randint(0, len(letters))
        letters[at : at + random.randint(0, 1)] = random.choice(["", "x", "é"])
    return "".join(letters)


def word_distance(a: list[str], b: list[str]) -> int:
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(before + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


@pytest.mark.parametrize("stage, kept_id", [(drop_exact_copies, 7), (drop_near_copies, 5)])
def test_copies_are_dropped_by_row(spark, stage, kept_id):
    random.seed(9)
    # Made-up texts; ids are missing or repeated.
    lone, copied, unique = (" ".join("".join(random.choices("etaoinshr", k=6)) for _ in range(60)) for _ in range(3))
    held = [(None, lone), (None, lone), (None, copied), (5, copied), (5, copied), (7, copied), (7, unique), (5, None)]
    found = stage(spark, spark.createDataFrame(held, "doc_id long, text string"), "")
    assert found.columns == ["doc_id", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(None, lone), (kept_id, copied), (7, unique), (5, None)], key=str)
