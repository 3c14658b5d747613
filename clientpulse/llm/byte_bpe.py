"""Byte-level BPE over Arrow batches, from a file of token ranks: encoding, and decoding back to bytes."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientpulse.llm.arrow_text import WordMemo, bounded_slices, library_encoder, list_array, ragged


def byte_characters() -> list[str]:
    """A printable character for every byte: itself where it is printable, else the next free one from U+0100."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def tokenizer_from_ranks(ranks: dict[bytes, int]):
    """A tokenizer that merges as the ranks say: every pair that forms a token may merge, lowest rank first."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    letters = byte_characters()
    spell = {token: "".join(letters[b] for b in token) for token in ranks}
    merges = [
        (spell[token[:cut]], spell[token[cut:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    model = models.BPE(vocab={spell[t]: r for t, r in ranks.items()}, merges=merges, ignore_merges=True)
    tokenizer = Tokenizer(model)
    # The built-in pattern splits contractions, letters, numbers, other signs and white space, each with a space before it.
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer


@cache
def _encoder(ranks_path: str) -> WordMemo:
    return WordMemo(library_encoder(tokenizer_from_ranks(read_ranks(ranks_path))))


@cache
def _token_bytes(ranks_path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many bytes each token has, where they start, and the bytes of all tokens, read back from their characters."""
    table = {letter: byte for byte, letter in enumerate(byte_characters())}
    vocabulary = tokenizer_from_ranks(read_ranks(ranks_path)).get_vocab()
    size = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        size[i] = len(token)
    starts = np.cumsum(size) - size
    pool = np.zeros(int(size.sum()), np.uint8)
    for token, i in vocabulary.items():
        pool[starts[i] : starts[i] + size[i]] = [table[letter] for letter in token]
    return size, starts, pool


def encode_documents(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", with_offsets: bool = False) -> DataFrame:
    """`id` and `token_ids` of every whole text; with `with_offsets` also where each token ends, in bytes of the text.

    A null or empty text has no tokens. Repeated rows and null ids are encoded like any other.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, (size, _, _) = _encoder(ranks_path), _token_bytes(ranks_path)
        for part in bounded_slices(batches, "text"):
            ids, bounds = memo(part.column("text"))
            columns = {"id": part.column("id"), "token_ids": list_array(ids, bounds)}
            if with_offsets:
                ends = np.concatenate([[0], np.cumsum(size[ids])])
                ends = ends[1:] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
                columns["token_ends"] = list_array(ends.astype(np.int32), bounds)
            yield pa.RecordBatch.from_pydict(columns)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, token_ids array<int>" + ", token_ends array<int>" * with_offsets)


def decode_documents(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """`tokens` (with `id` and `token_ids`) and `decoded`: the bytes that the tokens stand for.

    Tokens may end inside a character; their bytes are joined before anything reads them as
    text, so such characters come back whole. Null token lists decode to no bytes.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size, starts, pool = _token_bytes(ranks_path)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column("token_ids").fill_null([])
                ids = lists.flatten().to_numpy()
                bounds = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)
                data = ragged(pool, size[ids], starts[ids])
                ends = np.concatenate([[0], np.cumsum(size[ids])])[bounds]
                decoded = pa.Array.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=[*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(decode, f"{schema}, decoded binary")
