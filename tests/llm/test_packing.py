"""Tokens of packed pieces against the library, and the plan against a simple packer."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clientpulse.llm.packing import Capacity, document_pieces, pack_best_fit


def test_pieces_hold_the_tokens_of_the_library(docs, texts, tokenizer_folder):
    from tokenizers import Tokenizer

    path = f"{tokenizer_folder}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    found = {}
    for r in document_pieces(docs, path, max_tokens=100).orderBy("id", "piece").collect():
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert r["start"] == len(found.setdefault(r["id"], [])) and r["length"] == len(ids) <= 100
        found[r["id"]] += ids
    assert found == {i: [*library.encode(text, add_special_tokens=False).ids, 0] for i, text in texts.items()}


def test_no_more_sequences_than_first_fit_needs_and_no_column_lost(spark):
    random.seed(7)
    lengths = [random.choice([random.randint(1, 2048), random.randint(1, 200), 2048]) for _ in range(2000)]
    rows = [(i, 0, length, "kept", 5, 6, 7, 8) for i, length in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "id long, piece int, length long, `group` string, number int, `to` int, before int, offset int")
    packed = pack_best_fit(pieces, Capacity(tokens=2048))
    assert packed.columns == ["id", "piece", "length", "group", "number", "to", "before", "sequence_id", "offset"]
    assert packed.where("`group` = 'kept' and number = 5 and `to` = 6 and before = 7").count() == len(rows)
    left = []
    for length in sorted(lengths, reverse=True):  # a simple packer: the longest first, each into the first sequence with room
        at = next((i for i, room in enumerate(left) if room >= length), None)
        if at is None:
            left.append(2048 - length)
        else:
            left[at] -= length
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert used.where("n > 2048 or n <> end").isEmpty() and used.count() <= len(left) * 1.005
