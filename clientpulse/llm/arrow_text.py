"""Helpers for work on whole texts inside Arrow batches: bounded slices, and each word encoded once."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain, compress, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Unicode's white space.
WHITE_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
#: Characters of a word that is remembered for long.
LONGEST_KEPT = 100
#: How byte-level vocabularies write the bytes of ASCII white space.
_SPACE_BYTES = tuple("ĠĉĊċČč")
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
#: Words with a space before them, apart from signs that follow, or any other run of white space and signs. No
#: tokenizer here joins characters across the end of such a chunk.
words_with_space = re.compile(
    rf" ?[{_LATIN}]+(?=[\x00-@\[-`{{-\x7f]|\Z)|[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+"
).findall


def _byte_classes() -> np.ndarray:
    """For each byte value: 1 for ASCII white space, 2 for an ASCII letter, 4 for any other ASCII character."""
    classes = np.zeros(256, np.uint8)
    classes[:128] = 4
    classes[[9, 10, 11, 12, 13, 32]] = 1
    classes[[*range(65, 91), *range(97, 123)]] = 2
    return classes


_CLASSES = _byte_classes()


def _ends_wide_space(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the character before each place is white space beyond ASCII."""
    last, middle, first = (np.where(places >= n, data[places - n], 0) for n in (1, 2, 3))
    wide = (middle == 0xC2) & ((last == 0x85) | (last == 0xA0))
    wide |= (first == 0xE2) & (middle == 0x80) & ((last <= 0x8A) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF))
    return wide | (first == 0xE2) & (middle == 0x81) & (last == 0x9F) | (first == 0xE1) & (middle == 0x9A) & (last == 0x80) | (first == 0xE3) & (middle == 0x80) & (last == 0x80)


def cut_column(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The chunks of all texts, one after another, and how many each text has.

    They are cut as `words_with_space` does, but white space beyond ASCII stays inside a chunk. The texts' bytes are
    searched at once, without a Python string for each word.
    """
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    if not len(data):
        return pa.array([], pa.string()), np.zeros(len(texts), np.int64)
    classes = _CLASSES[data]
    latin = np.flatnonzero(data == 0xC3)  # the first byte of À to ÿ, × and ÷
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    classes[latin] = classes[latin + 1] = 2

    space = classes == 1
    starts = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    is_start = np.zeros(len(data), bool)
    is_start[starts[~_ends_wide_space(data, starts)]] = True
    is_start[bounds[bounds < len(data)]] = True
    starts = np.flatnonzero(is_start)
    # A sign right after a word starts a chunk of its own, if only letters stand between the word's start and the sign.
    others = np.flatnonzero(classes != 2)
    before = np.concatenate([[-1], others[:-1]])
    signs = (classes[others] == 4) & (others - before > 1)
    signs, before = others[signs], before[signs]
    start = starts[np.searchsorted(starts, signs) - 1]
    is_start[signs[(start > before) | (start == before) & (data[start] == 32)]] = True

    starts = np.flatnonzero(is_start)
    chunks = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(np.append(starts, len(data)).astype(np.int32)), pa.py_buffer(data)])
    return chunks, np.diff(np.searchsorted(starts, bounds))


def bounded_slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 2_000_000) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts of a slice have about `max_bytes` together; a longer text is a slice of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = np.cumsum(size) // max_bytes
        starts = [*np.flatnonzero(np.diff(part, prepend=-1)), batch.num_rows]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)


def ragged(values: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The runs `values[starts[i] : starts[i] + lengths[i]]`, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - lengths), lengths) + np.arange(total)]


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A list column with `values[bounds[i] : bounds[i + 1]]` in row i."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


class WordMemo:
    """Encodes texts word by word and remembers the words, as most of a text repeats them.

    `encode` turns a list of distinct chunks into integers: how many each has, and all of them in order. `split`
    cuts a text into chunks that are encoded alike wherever they stand. Beyond `most_words` words or `most_characters` in them,
    those that came only once since the last time are forgotten, so memory stays bounded on any vocabulary and
    frequent words stay known.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        split: Callable[[str], list[str]] = words_with_space,
        most_words: int = 250_000,
        most_characters: int = 16_000_000,
    ):
        self._encode, self._split, self._most, self._most_characters = encode, split, most_words, most_characters
        self._known: dict[str, int] = defaultdict(count().__next__)
        self._lengths = self._starts = self._seen = np.zeros(0, np.int64)
        self._pool = np.zeros(0, np.int32)
        self._characters = 0

    def _forget(self) -> None:
        """Keep the words seen most often, at most half of what may be remembered, and none of excessive length."""
        words = [*self._known]
        size = np.fromiter(map(len, words), np.int64, len(words))
        often = np.flatnonzero((self._seen > 1) & (size <= LONGEST_KEPT))
        often = np.sort(often[np.argsort(-self._seen[often], kind="stable")[: self._most // 2]])
        self._known = defaultdict(count(len(often)).__next__, {words[i]: n for n, i in enumerate(often)})
        self._pool = ragged(self._pool, self._lengths[often], self._starts[often])
        self._lengths, self._seen, self._characters = self._lengths[often], np.zeros(len(often), np.int64), int(size[often].sum())
        self._starts = np.cumsum(self._lengths) - self._lengths

    def _numbers(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))

    def __call__(self, texts: list[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All integers, and the bounds of each text among them (one more than texts).

        A column of texts is cut by `cut_column`, a list by `split`.
        """
        if len(self._known) > self._most or self._characters > self._most_characters:
            self._forget()
        before = len(self._known)
        if isinstance(texts, pa.Array):
            chunks, per_text = cut_column(texts)
            chunks = chunks.dictionary_encode()
            words = self._numbers(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())[chunks.indices.to_numpy()]
        else:
            parts = [self._split(t) for t in texts]
            per_text = np.fromiter(map(len, parts), np.int64, len(parts))
            words = self._numbers([*chain.from_iterable(parts)])
        if new := len(self._known) - before:
            self._learn([*islice(reversed(self._known), new)][::-1])
        self._seen += np.bincount(words, minlength=len(self._seen))
        lengths = self._lengths[words]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(per_text)])]
        return ragged(self._pool, lengths, self._starts[words]), bounds

    def _learn(self, words: list[str]) -> None:
        lengths, pool = self._encode(words)
        self._lengths = np.concatenate([self._lengths, lengths])
        self._pool = np.concatenate([self._pool, pool.astype(np.int32)])
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._seen = np.concatenate([self._seen, np.zeros(len(words), np.int64)])
        self._characters += sum(map(len, words))


def library_encoder(tokenizer, words_at_once: int = 1000) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]]:
    """An `encode` for WordMemo by a byte-level tokenizer of the tokenizers library, without added special tokens.

    Words that start with a single space or line end are encoded as one text, which spares most of the cost of a call.
    The tokens that start with white space tell the words apart; where a tokenizer changes white space, the tokens' offsets do.
    """
    vocabulary = tokenizer.get_vocab()
    opens = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
    if tokenizer.normalizer is None:
        opens[[token for text, token in vocabulary.items() if text[:1] in _SPACE_BYTES]] = True

    def joins(word: str) -> bool:
        return word[0] in " \t\n\v\f\r" and not word[1:2].isspace() and not word[-1].isspace()

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = [*map(joins, words)]
        together, order = [*compress(words, joined)], np.argsort(~np.array(joined, bool), kind="stable")
        # One text at a time: the library's threads for a batch take more CPU time in all, and other tasks use the cores.
        lengths, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(together), words_at_once):
            part = together[at : at + words_at_once]
            found = tokenizer.encode("".join(part), add_special_tokens=False)
            ids.append(np.array(found.ids, np.int64))
            first = np.flatnonzero(opens[ids[-1]])
            if len(first) != len(part):
                ends = np.cumsum(np.fromiter(map(len, part), np.int64, len(part)))
                starts = np.fromiter(chain.from_iterable(found.offsets), np.int64, 2 * len(found))[::2]
                first = np.append(0, np.searchsorted(starts, ends[:-1]))
            lengths.append(np.diff(first, append=len(found)))
        alone = [tokenizer.encode(word, add_special_tokens=False).ids for word, known in zip(words, joined) if not known]
        lengths.append(np.fromiter(map(len, alone), np.int64, len(alone)))
        ids.append(np.fromiter(chain.from_iterable(alone), np.int64, int(lengths[-1].sum())))
        found, place = np.concatenate(lengths), np.empty((2, len(order)), np.int64)
        place[:, order] = found, np.cumsum(found) - found
        return place[0], ragged(np.concatenate(ids), *place)

    return encode


@cache
def file_encoder(path: str, most_words: int = 250_000) -> WordMemo:
    """The encoder of a tokenizer file, which remembers up to `most_words`; special tokens' strings in texts are ordinary text.

    It stays in the worker process, so later tasks there find the words known, and memory is taken once.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return WordMemo(library_encoder(tokenizer), most_words=most_words)
