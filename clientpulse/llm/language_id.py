"""Languages of texts by compression: the language whose dictionary compresses a text best."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Bound of the labelled sample: passages per language, characters of each, and bytes of a dictionary.
SAMPLE_PASSAGES, PASSAGE_CHARACTERS, DICTIONARY_BYTES = 600, 500, 100_000
#: Sizes closer than this share of the second smallest are too close to tell. It lies just below the margins of texts
#: in a learned language; texts in a language that was left out of the dictionaries are mostly closer.
MIN_MARGIN = 0.02
_BLOCK = 1 << 14
_not_letters = re.compile(r"[\W\d_]+")


def _letters(text: str) -> str:
    """Lower-case words without digits and signs, so that neither case nor decoration counts."""
    return _not_letters.sub(" ", text.lower())


def language_dictionaries(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """Raw-content dictionaries, one per language, from passages of texts whose language is known.

    A sample of at most SAMPLE_PASSAGES texts per language is enough to know its words. It goes by a
    hash of the id, and copies in it count once. Rows without text or language are left out;
    without any labelled row there are no dictionaries.
    """
    text = F.col(text_col)
    middle = F.greatest(F.lit(1), ((F.length(text) - PASSAGE_CHARACTERS) / 2).cast("int"))
    known = labelled.where(text.isNotNull() & F.col(lang_col).isNotNull())
    known = known.select(
        F.col(lang_col).alias("lang"), F.xxhash64(F.lit(7), F.col(id_col)).alias("order"), F.substring(text, middle, F.lit(PASSAGE_CHARACTERS)).alias("passage")
    )
    # Each language is cut in parts first, so that the rows that meet in one task are bounded however many tasks send some.
    for group in (["lang", F.pmod("order", F.lit(32))], ["lang"]):
        number = F.row_number().over(Window.partitionBy(*group).orderBy("order"))
        known = known.withColumn("number", number).where(F.col("number") <= SAMPLE_PASSAGES)
    sample = known.toPandas()
    passages = sample.sort_values(["lang", "number"]).drop_duplicates(["lang", "passage"]).groupby("lang")["passage"]
    return {lang: " ".join(map(_letters, texts)).encode()[:DICTIONARY_BYTES] for lang, texts in passages}


def identify_language(text: Column, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN) -> Column:
    """Struct of `lang`, `score` and `rejected` for a text column.

    The whole text is compressed with each dictionary, in blocks; the smallest total names the
    language (the first by name, if equal). `score`, from 0 to 1, is how much smaller it is than the next.
    `rejected` is true below `min_margin`. Texts that are null or without letters, and all
    texts where there are no dictionaries, are `und`, with score 0, and rejected.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        import zstandard

        settings = zstandard.ZstdCompressionParameters.from_level(
            6, source_size=_BLOCK, dict_size=DICTIONARY_BYTES, min_match=3, strategy=zstandard.STRATEGY_BTOPT,
            write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        compressors = {}
        for lang, content in sorted(dictionaries.items()):
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=settings)
            compressors[lang] = zstandard.ZstdCompressor(dict_data=words, compression_params=settings)

        def best(text: str | None) -> tuple[str, float, bool]:
            words = _letters(text or "")
            if not compressors or not any(map(str.isalpha, words)):
                return UNDETERMINED, 0.0, True
            data = words.encode()
            blocks = [data[i : i + _BLOCK] for i in range(0, len(data), _BLOCK)]
            sizes = sorted((sum(len(c.compress(b)) for b in blocks), lang) for lang, c in compressors.items())
            margin = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
            return sizes[0][1], margin, margin < min_margin

        return pd.DataFrame([best(t) for t in texts], columns=["lang", "score", "rejected"])

    return identify(text)
