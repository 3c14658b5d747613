"""Encoding word by word with bounded memory against the library on whole texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from clientpulse.llm.arrow_text import WordMemo, cut_column, library_encoder, words_with_space
from tests.llm.conftest import TEXTS


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_forgotten_in_between_change_no_result(tokenizer_folder, name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tokenizer_folder}/{name}")
    library.encode_special_tokens = True
    random.seed(2)
    # Made-up texts; one of 5 MB has no space at all.
    vocabulary = ["".join(random.choices("etaoinéß漢", k=random.randint(1, 12))) for _ in range(900)]
    texts = [t or "" for t in TEXTS] + [random.choice(["", "\n"]) + random.choice([" ", ", "]).join(random.choices(vocabulary, k=120)) for _ in range(150)]
    memo = WordMemo(library_encoder(library), most_words=300, most_characters=4000)
    for at in range(0, len(texts), 10):
        ids, bounds = memo(texts[at : at + 10])
        found = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert found == [e.ids for e in library.encode_batch(texts[at : at + 10], add_special_tokens=False)]
    long = "ab" * 2_500_000
    assert memo([long])[0].tolist() == library.encode(long, add_special_tokens=False).ids
    memo(["short"])
    assert memo._characters < 4000 and len(memo._known) <= 151


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_columns_are_encoded_like_whole_texts(tokenizer_folder, name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tokenizer_folder}/{name}")
    library.encode_special_tokens = True
    random.seed(3)
    # Made-up texts of letters, signs and white space of many kinds.
    texts = [t or "" for t in TEXTS] + ["".join(random.choices("abZé×÷ÿ漢ж’…,.'-9  \n\t\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000", k=random.randint(0, 40))) for _ in range(3000)]
    ids, bounds = WordMemo(library_encoder(library))(pa.array(texts).slice(2))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [e.ids for e in library.encode_batch(texts[2:], add_special_tokens=False)]


def test_columns_are_cut_like_lists():
    random.seed(4)
    texts = ["".join(random.choices("abé×漢,.' \n", k=random.randint(0, 30))) for _ in range(3000)]
    chunks, per_text = cut_column(pa.array(texts))
    assert per_text.tolist() == [len(words_with_space(t)) for t in texts]
    assert chunks.to_pylist() == [word for t in texts for word in words_with_space(t)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_new_words_are_encoded_together_also_at_line_starts(tokenizer_folder, name):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(f"{tokenizer_folder}/{name}")

    class Counted:
        calls, normalizer, get_vocab = 0, library.normalizer, library.get_vocab

        def encode(self, text, **options):
            self.calls += 1
            return library.encode(text, **options)

    counted = Counted()
    # Made-up words; one ends with wide white space, which would join the spaces that follow.
    words = [f"{space}{a}{b}é" for space in " \n" for a in "abcdefghij" for b in "klmnopqrst"] + [" wide\u2003", "  two", "\n\nlines", "none", " "]
    lengths, ids = library_encoder(counted)(words)
    expected = [library.encode(word, add_special_tokens=False).ids for word in words]
    assert lengths.tolist() == [*map(len, expected)] and ids.tolist() == [i for found in expected for i in found]
    assert counted.calls == 6
