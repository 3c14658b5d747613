"""Token operators against the tokenizer libraries, text by text."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clientpulse.llm.byte_bpe import decode_documents, encode_documents, read_ranks
from clientpulse.llm.token_counts import count_tokens
from clientpulse.llm.token_files import CanonicalCode, code_lengths, read_token_files, write_token_files

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_byte_bpe_equals_the_rank_library_and_decodes_back(docs, no_docs, texts, tokenizer_folder):
    import tiktoken

    path = f"{tokenizer_folder}/byte_bpe_multi_50k.tiktoken"
    expected = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=read_ranks(path), special_tokens={})
    tokens = encode_documents(docs, path, with_offsets=True)
    found = decode_documents(tokens, path).collect()
    assert len(found) == len(texts)
    for row in found:
        assert row.token_ids == expected.encode_ordinary(texts[row.id])
        assert bytes(row.decoded).decode() == texts[row.id]
        assert (row.token_ends or [0])[-1] == len(texts[row.id].encode())
    assert encode_documents(no_docs, path).count() == 0


def test_counts_equal_the_piece_library(docs, no_docs, texts, tokenizer_folder):
    from sentencepiece import SentencePieceProcessor

    path = f"{tokenizer_folder}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=path)
    found = count_tokens(docs, path).collect()
    assert {r.id: (r.n_bytes, r.n_tokens) for r in found} == {i: (len(t.encode()), len(library.encode(t))) for i, t in texts.items()}
    assert count_tokens(no_docs, path).count() == 0


def test_token_files_hold_all_ids_in_order(spark, docs, no_docs, texts, scratch_dir, tokenizer_folder):
    from tokenizers import Tokenizer

    path = f"{tokenizer_folder}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    write_token_files(docs, f"{scratch_dir}/tokens", path, end_id=1)
    found, start = {r.id: r for r in read_token_files(spark, f"{scratch_dir}/tokens").collect()}, 0
    for i in sorted(texts):
        ids = library.encode(texts[i], add_special_tokens=False).ids + [1]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[i].tokens, "<u4").tolist() == ids
        start += len(ids)
    write_token_files(no_docs, f"{scratch_dir}/none", path)
    assert read_token_files(spark, f"{scratch_dir}/none").count() == 0


def test_code_lengths_are_limited_and_as_short_as_can_be():
    counts = np.array([1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 89])
    assert code_lengths(counts, 20)[-1] == 1 and code_lengths(counts, 20)[0] == 10
    for limit in (4, 5, 7):
        lengths = code_lengths(counts, limit)
        assert lengths.max() <= limit and (0.5 ** lengths.astype(float)).sum() == 1
        code = CanonicalCode(np.arange(11), lengths, 20)
        ids = np.random.default_rng(limit).integers(0, 11, 5000)
        words, starts = code.encode(ids)
        assert (code.decode(np.frombuffer(words.tobytes(), np.uint8), starts[::1000], np.full(5, 1000)) == ids).all()


@pytest.mark.parametrize("row", [(None, "a b"), (None, None)])
def test_null_ids_are_encoded_too(spark, row, tokenizer_folder):
    odd = spark.createDataFrame([row, row], "doc_id long, text string")
    counts = count_tokens(odd, f"{tokenizer_folder}/piece_bpe_32k.model")
    assert counts.where(F.col("id").isNull()).count() == 2
