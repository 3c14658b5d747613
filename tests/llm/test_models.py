"""Search, packing, language and scoring: brute force, exact layouts and held-out accuracy."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientpulse.llm.language_id import identify_language, language_dictionaries
from clientpulse.llm.lm_scoring import score_documents
from clientpulse.llm.packing import Capacity, document_pieces, pack_best_fit
from clientpulse.llm.topk_search import top_k_inner_product


def test_search_equals_all_scores(spark):
    numbers = np.random.default_rng(4)
    vectors = [(i, numbers.normal(size=24).astype(np.float32).tolist()) for i in range(300)]
    vectors += [(300, vectors[7][1]), (301, vectors[7][1]), (302, [1e30] * 24), (310, [0.5] * 5), (320, [0.25] * 5)]
    odd = [(400, None), (410, [None] * 24), (420, [math.nan] * 24), (430, [math.inf] * 24), (440, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    expected = []
    for q in (i for i in whole if i % 10 == 0):
        scores = [(-sum(a * b for a, b in zip(v, whole[q])), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
        scores = sorted((max(min(s, 2**63), 1 - 2**63), i) for s, i in scores)
        expected += [(q, n + 1, i, -s if s < 0 or -s < 2**63 else 2**63 - 1) for n, (s, i) in enumerate(scores[:10])]
    found = top_k_inner_product(table, F.col("vec_id") % 10 == 0).collect()
    assert sorted(map(tuple, found)) == sorted((q, n, i, min(s, 2**63 - 1)) for q, n, i, s in expected)
    assert top_k_inner_product(table.where("false"), F.lit(True)).count() == 0


@pytest.mark.parametrize("choose", ["dot", "norm"])
@pytest.mark.parametrize("capacity", [Capacity(256), Capacity(256, documents=3, attention=256**2)])
def test_packing_keeps_every_limit(docs, texts, tokenizer_folder, capacity, choose):
    pieces = document_pieces(docs, f"{tokenizer_folder}/byte_bpe_50k.json", capacity.tokens)
    found = pack_best_fit(pieces, capacity, choose).toPandas()
    assert set(found["id"]) == set(texts)
    for _, cut in found.sort_values("piece").groupby("id"):
        assert cut["start"].tolist() == [0, *np.cumsum(cut["length"])[:-1]] and (cut["length"][1:] == capacity.tokens).all()
        assert np.frombuffer(b"".join(map(bytes, cut["ids"])), "<u4")[-1] == 0
    for _, held in found.sort_values("offset").groupby("sequence_id"):
        assert held["offset"].tolist() == [0, *np.cumsum(held["length"])[:-1]]
        assert held["length"].sum() <= capacity.tokens and len(held) <= (capacity.documents or 256)
    least = math.ceil(found["length"].sum() / capacity.tokens)
    assert found["sequence_id"].nunique() <= 1.05 * least + 1 or capacity.documents


def test_nothing_packs_into_nothing(no_docs, tokenizer_folder):
    assert pack_best_fit(document_pieces(no_docs, f"{tokenizer_folder}/byte_bpe_50k.json")).count() == 0


def test_languages_of_held_out_texts(spark):
    random.seed(6)
    # Two made-up languages that share letters but no words.
    words = {lang: ["".join(random.choices(letters, k=random.randint(2, 8))) for _ in range(200)] for lang, letters in (("aa", "etaoins"), ("bb", "etaoinkz"))}
    made = [(i, " ".join(random.choices(words[lang], k=40)), lang) for i in range(200) for lang in words]
    labelled = spark.createDataFrame(made[:200] + [(900, None, "aa"), (901, "x", None)], "doc_id long, text string, lang string")
    dictionaries = language_dictionaries(labelled)
    odd = [(-1, None, "und"), (-2, "", "und"), (-3, "12 ½ !!", "und")]
    table = spark.createDataFrame(made[200:] + odd, "doc_id long, text string, lang string")
    found = table.select("lang", identify_language(F.col("text"), dictionaries).alias("found")).select("lang", "found.*").toDF("given", "lang", "score", "rejected")
    assert found.where("given = lang").count() >= 0.98 * 203
    assert found.where("lang = 'und'").collect() == [("und", "und", 0.0, True)] * 3
    assert found.where("score between 0 and 1").count() == 203
    assert table.select(identify_language(F.col("text"), {})["lang"].alias("lang")).where("lang <> 'und'").count() == 0


def test_texts_of_an_unlearned_language_are_rejected(spark):
    random.seed(12)
    # Three made-up languages of the same letters; the last one has no dictionary.
    words = {lang: ["".join(random.choices("etaoinshr", k=random.randint(2, 8))) for _ in range(300)] for lang in ("aa", "bb", "cc")}
    made = [(i, " ".join(random.choices(words[lang], k=150)), lang) for i in range(200) for lang in words]
    table = spark.createDataFrame(made, "doc_id long, text string, lang string")
    dictionaries = language_dictionaries(table.where("doc_id < 100 and lang <> 'cc'"))
    found = table.where("doc_id >= 100").select("lang", identify_language(F.col("text"), dictionaries)["rejected"].alias("rejected"))
    rejected = {r.lang: r.n for r in found.groupBy("lang").agg(F.count_if("rejected").alias("n")).collect()}
    assert rejected["aa"] + rejected["bb"] == 0 and rejected["cc"] >= 80


def test_scores_beat_single_words_on_held_out_texts(spark, docs, no_docs, texts):
    random.seed(8)
    follow = {w: random.choices("abcdefghij", k=2) for w in "abcdefghij"}
    made = []
    for i in range(200):
        words = ["a"]
        for _ in range(random.randint(5, 80)):
            words.append(random.choice(follow[words[-1]]))
        made.append((i, " ".join(words)))
    found = score_documents(spark.createDataFrame(made, "doc_id long, text string"), F.col("doc_id") % 5 != 1).where("not training")
    assert found.where("score > base_score").count() == found.count() == 40

    tokens = {i: t.encode().lower().split() + [b""] for i, t in texts.items()}
    known = Counter(w for i, ws in tokens.items() if i % 2 for w in ws)
    total = sum(known.values())
    for row in score_documents(docs, F.col("doc_id") % 2 == 1).collect():
        words = tokens[row.id]
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in known for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0
    assert score_documents(no_docs, F.lit(True)).count() == 0
