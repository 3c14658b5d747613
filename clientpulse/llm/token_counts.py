"""Token counts of whole texts under a BPE piece model, by merging all words of a batch at once in arrays."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clientpulse.llm.arrow_text import WordMemo, bounded_slices

_SPACE = "▁"  # stands for a space in the pieces
_words = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+").findall
_NEVER = np.iinfo(np.int32).max


class PieceCounter:
    """Counts the pieces of words under a sentencepiece BPE model whose unknown characters fall back to bytes.

    All words stand in one array of symbols. In each round every word merges its pair of lowest
    rank (the leftmost, if several); a merge that cannot bring up a pair of as low a rank is made
    at all its places in the word at once. Words without a pair left are counted and taken out.
    """

    def __init__(self, processor):
        kept = [
            i for i in range(processor.get_piece_size())
            if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i))
        ]
        pieces = {processor.id_to_piece(i): processor.get_score(i) for i in kept}
        symbols = dict.fromkeys([*pieces, *(c for piece in pieces for c in piece)])
        number = {symbol: i for i, symbol in enumerate(symbols)}
        # Unknown characters are the four symbols after the last, by their length in bytes.
        self._cost = np.array([1 if s in pieces else len(s.encode()) for s in symbols] + [1, 2, 3, 4])
        self._of_char = np.full(0x110000, len(symbols) + 3, np.int32)
        for size, end in ((3, 0x10000), (2, 0x800), (1, 0x80)):
            self._of_char[:end] = len(symbols) + size - 1
        for symbol, i in number.items():
            if len(symbol) == 1:
                self._of_char[ord(symbol)] = i
        self._width = len(self._cost)
        order = {score: rank for rank, score in enumerate(sorted({*pieces.values()}, reverse=True))}
        pairs = [
            (number[piece[:cut]] * self._width + number[piece[cut:]], number[piece], order[score])
            for piece, score in pieces.items()
            for cut in range(1, len(piece))
            if piece[:cut] in number and piece[cut:] in number
        ]
        keys, merged, ranks = np.array(sorted(pairs) or [(-1, 0, 0)], np.int64).T
        self._keys, self._merged, self._ranks = keys, merged.astype(np.int32), ranks.astype(np.int32)
        next_rank = np.full(self._width, _NEVER, np.int64)  # lowest rank of a pair that holds the symbol
        np.minimum.at(next_rank, keys // self._width, ranks)
        np.minimum.at(next_rank, keys % self._width, ranks)
        self._everywhere = next_rank[merged] > ranks

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair and its place in the table."""
        key = left.astype(np.int64) * self._width + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        return np.where(self._keys[at] == key, self._ranks[at], _NEVER), at

    def __call__(self, words: list[str]) -> np.ndarray:
        total = np.zeros(len(words), np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        word = np.repeat(np.arange(len(words)), lengths)
        symbol = self._of_char[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        rank, place = self._pairs(symbol, np.append(symbol[1:], 0))
        rank[np.diff(word, append=-1) != 0] = _NEVER  # the last symbol of a word has no pair
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=len(word))
            lowest = np.minimum.reduceat(rank, starts)
            if (lowest == _NEVER).any():
                over = np.repeat(lowest == _NEVER, sizes)
                total += np.bincount(word[over], self._cost[symbol[over]], len(words)).astype(np.int64)
                word, symbol, rank, place = (x[~over] for x in (word, symbol, rank, place))
                continue
            found = np.flatnonzero(rank == np.repeat(lowest, sizes))
            first = np.diff(word[found], prepend=-1) != 0
            # After a first place that must merge alone, the other places of its word wait.
            alone = np.maximum.accumulate(np.where(first, np.arange(len(found)), 0))
            found = found[first | self._everywhere[place[found[alone]]] & self._everywhere[place[found]]]
            # Of places in a row, which share symbols, every second one merges, from the left.
            index = np.arange(len(found))
            run = np.maximum.accumulate(np.where(np.diff(found, prepend=-2) != 1, index, 0))
            found = found[(index - run) % 2 == 0]
            symbol[found] = self._merged[place[found]]
            rank[found] = np.where(rank[found + 1] == _NEVER, _NEVER, rank[found])
            stay = np.ones(len(word), bool)
            stay[found + 1] = False
            moved = np.cumsum(stay)[found] - 1
            word, symbol, rank, place = (x[stay] for x in (word, symbol, rank, place))
            near = np.unique(np.concatenate([moved, moved - 1]))
            near = near[(near >= 0) & (near < len(word) - 1)]
            new, at = self._pairs(symbol[near], symbol[near + 1])
            rank[near] = np.where(word[near] == word[near + 1], new, _NEVER)
            place[near] = at
            rank[-1] = _NEVER
        return total


@cache
def _counter(model_path: str) -> tuple:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=model_path)
    counter = PieceCounter(processor)
    return processor, WordMemo(lambda words: (np.ones(len(words), np.int64), counter(words)), split=_words)


def count_tokens(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `n_bytes` and `n_tokens` of every whole text, as the model's own library counts them.

    Strings that look like special tokens are ordinary text. A null or empty text has no
    tokens. Repeated rows and null ids are counted like any other.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, memo = _counter(model_path)
        for part in bounded_slices(batches, "text"):
            counts, bounds = memo([processor.normalize(t) for t in part.column("text").to_pylist()])
            n_tokens = np.diff(np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[bounds])
            n_bytes = pc.binary_length(part.column("text")).cast(pa.int64())
            yield pa.RecordBatch.from_pydict({"id": part.column("id"), "n_bytes": n_bytes, "n_tokens": pa.array(n_tokens)})

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInArrow(tokens, f"id {texts.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
