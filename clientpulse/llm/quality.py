"""Quality rules for documents: fixed limits first, then outliers among documents of one language and source.

All of it is DataFrame functions: the statistics are array functions on each text, and the outliers are found by
aggregations over a narrow table of those statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientpulse.llm.columns import SPACE, once, words_of
from clientpulse.llm.outliers import chi_square_quantile, robust_estimates, squared_distances
from clientpulse.llm.tables import stored

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3
MIN_WORDS = 50
#: Up to this share of a document's words may stand in repeated windows.
MAX_REPEATED = 0.5
#: A group of fewer documents has no estimate of its own.
MIN_GROUP = 50
#: Standard deviations that are usual even where most documents have none of it: one line in ten may be repeated.
USUAL_SPREAD = {"word_length": 0.05, "symbols": 0.05, "repeats": 0.1, "same_lines": 0.12}


def repeated_words(words: Column) -> Column:
    """How many words stand in a window of WINDOW_WORDS words that the text holds more than once."""

    def covered(places: Column) -> Column:
        new = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        def like(window: Column, other: Column) -> Column:
            return F.coalesce(window["hash"] == other["hash"], F.lit(False))

        twice = F.filter(windows, lambda w, i: like(w, F.get(windows, i - 1)) | like(w, F.get(windows, i + 1)))
        return once(F.sort_array(F.transform(twice, lambda w: w["place"])), covered)

    def search(hashes: Column) -> Column:
        in_order = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(once(in_order, repeated))

    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    return once(F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + n) for n in range(1, WINDOW_WORDS)])), search)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """One row per document: `id`, `lang`, `source` (null ones as empty strings) and the counts that the rules use.

    `n_words`, `word_chars` (characters in words), `n_symbols` (those in SYMBOLS), `n_lines` with a word, `n_dup_lines`
    (equal to an earlier one), `n_repeat_words` (see `repeated_words`).
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    return docs.select(
        F.col(id_col).alias("id"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang_col, "lang"), (source_col, "source"))],
        once(words_of(text), lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).cast("long").alias("n_repeat_words"),
        )).alias("w"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        once(lines, lambda found: F.struct(
            F.size(found).cast("long").alias("n_lines"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        )).alias("l"),
    ).select("id", "lang", "source", "w.*", "n_symbols", "l.*")


def _vector() -> dict[str, Column]:
    """What is compared between documents. Square roots spread out small shares, most of which are near zero."""
    root = lambda part, whole: F.sqrt(F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)))
    return {
        "word_length": F.ln(F.greatest(F.coalesce(F.try_divide("word_chars", "n_words"), F.lit(1.0)), F.lit(1.0))),
        "symbols": root("n_symbols", "word_chars"),
        "repeats": root("n_repeat_words", "n_words"),
        "same_lines": root("n_dup_lines", "n_lines"),
    }


def judge_quality(docs: DataFrame, confidence: float = 0.99999, **columns: str) -> DataFrame:
    """One row per document: the columns of `text_statistics`, then `base_failed`, `distance` and `kept`.

    Documents of fewer than MIN_WORDS words, or mostly of repeated windows, fail the base rules. The others are compared
    with those of their language and source, by the length of their words and their shares of symbols, repeated
    windows and repeated lines; one stays if its squared Mahalanobis `distance` is below the `confidence` quantile that
    clean documents would have. Sources with under MIN_GROUP such documents in a language are judged together,
    and if these are too few as well, they stay, without a distance.

    Null texts count as empty. Repeated rows are judged alike, and an empty table gives no rows.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    found = stored(text_statistics(docs, **columns).withColumn("base_failed", failed), "quality")
    vector, groups = _vector(), ["lang", "group"]
    sizes = found.where("not base_failed").groupBy("lang", "source").count()
    sizes = sizes.select("lang", "source", F.when(F.col("count") >= MIN_GROUP, F.concat(F.lit("="), "source")).otherwise("").alias("group"))
    points = found.where("not base_failed").join(sizes, ["lang", "source"])
    points = stored(points.select("id", *groups, *[x.alias(name) for name, x in vector.items()]), "quality")
    large = points.groupBy(*groups).count().where(F.col("count") >= MIN_GROUP).select(*groups)
    estimates = robust_estimates(points.join(large, groups, "left_semi"), groups, USUAL_SPREAD)
    judged = found.join(sizes, ["lang", "source"], "left").select(*found.columns, "group", *[x.alias(name) for name, x in vector.items()])
    judged = squared_distances(judged, stored(estimates, "quality"), groups, list(vector))
    distance = F.when(~F.col("base_failed"), F.col("distance"))
    limit = chi_square_quantile(confidence, len(vector))
    return judged.select(*found.columns, distance.alias("distance"), (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) < limit)).alias("kept"))
