"""The pipeline's stages, one by one and as a whole, on small made-up documents."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from corpus_pipeline import drop_exact_copies, drop_near_copies, keep_known_languages, pack_sequences

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row int, id string, `group` int"


def words_of(seed: int, letters: str) -> list[str]:
    random.seed(seed)
    return ["".join(random.choices(letters, k=random.randint(2, 8))) for _ in range(150)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Two made-up languages, copies, near copies, nulls, an unlabelled language and columns with names that stages use."""
    north, south, other = words_of(1, "etanrs"), words_of(2, "oiuklm"), words_of(3, "бвгдеж")
    random.seed(4)
    texts = [(" ".join(random.choices(words, k=120)), lang) for words, lang in ((north, "n"), (south, "s")) for _ in range(20)]
    near = texts[0][0].split()
    near[60] = "changed"
    texts += [(texts[1][0].upper(), None), (" ".join(near), "n"), (" ".join(random.choices(other, k=120)), None), (None, None), ("", "n"), ("123 !", None)]
    rows = [(i, text, lang, "x", 0, 7, "left", 1) for i, (text, lang) in enumerate(texts)]
    return rows + [rows[5], (None, texts[6][0], "n", "x", 0, 7, "left", 1)]


def ids(df) -> list:
    return sorted((r["doc_id"] for r in df.select("doc_id").collect()), key=str)


def test_unclear_languages_go_but_unlabelled_tables_stay(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert set(range(42)) <= {i for i in ids(kept) if i is not None} <= set(range(43))
    unlabelled = docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert keep_known_languages(spark, unlabelled, "").count() == len(rows)


def test_one_of_each_group_of_copies_stays(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    exact = drop_exact_copies(spark, docs, "")
    # 40 is a copy of 1 in upper case, and a null text equals an empty one; rows without an id give way.
    assert sorted(exact.columns) == sorted(docs.columns) and ids(exact) == sorted(set(range(46)) - {1, 43}, key=str)
    near = drop_near_copies(spark, exact, "")
    assert sorted(near.columns) == sorted(docs.columns)
    assert 0 in ids(near) and 41 not in ids(near) and set(range(2, 40)) <= set(ids(near))
    for stage in (keep_known_languages, drop_exact_copies, drop_near_copies, pack_sequences):
        assert stage(spark, docs.limit(0), "").count() == 0


def test_the_whole_pipeline(spark, rows, scratch_dir, tokenizer_folder):
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    packed = corpus_pipeline.run(spark, scratch_dir)
    found = {r["doc_id"] for r in packed.collect()}
    assert set(range(2, 41)) <= found and not found & {1, 41, 43, None}
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").isEmpty()
