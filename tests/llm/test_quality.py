"""Quality rules against a plain count of each text, and outliers planted among made-up points."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clientpulse.llm.outliers import chi_square_cdf, chi_square_quantile, robust_estimates, squared_distances
from clientpulse.llm.quality import judge_quality


def plain_counts(text: str | None) -> tuple:
    """n_words, word_chars, n_repeat_words, n_symbols, n_dup_lines, base_failed, counted one by one."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + n for i, w in enumerate(windows) if often[w] > 1 for n in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(repeated), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), failed


def test_counts_equal_a_plain_count(spark, rows):
    words = "one two three four five".split()
    random.seed(4)
    # Made-up texts with many repeated windows and lines.
    texts = [r[1] for r in rows] + [" ".join(random.choices(words, k=k)) for k in (3, 4, 9, 60, 500)] + ["a b\na b\n\n \na b c # | <x>\n" * n for n in (1, 2, 40)]
    docs = spark.createDataFrame([(i, t, None, "s", 0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, id int")
    found = {r["id"]: r for r in judge_quality(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_symbols"], r["n_dup_lines"], r["base_failed"]) == plain_counts(text), text[:80]
        assert not (r["base_failed"] and r["kept"])


def test_unusual_documents_go_and_usual_ones_stay(spark):
    random.seed(5)
    words = ["".join(random.choice("etaoinshr") for _ in range(random.randint(2, 9))) for _ in range(500)]
    texts = [" ".join(random.choices(words, k=random.randint(60, 300))) for _ in range(300)]
    texts += [" ".join(random.choice(["#", "|", "<>"]) + w for w in random.choices(words, k=100)) for _ in range(20)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    kept = {r["id"] for r in judge_quality(docs).where("kept").collect()}
    assert kept == set(range(300))
    few = docs.where("doc_id between 290 and 319")
    assert judge_quality(few).where("kept and distance is null").count() == 30
    assert judge_quality(docs.where("doc_id < 0")).count() == 0


def test_estimate_is_not_drawn_to_a_cluster_of_outliers(spark):
    random.seed(6)
    clean = [(random.gauss(0, 1), random.gauss(5, 2)) for _ in range(2000)]
    points = [("g", x, y + x) for x, y in clean] + [("g", 9.0 + random.gauss(0, 0.1), -9.0) for _ in range(400)] + [("one value", 1.0, 1.0)] * 60
    points = spark.createDataFrame(points, "g string, x double, y double")
    estimates = robust_estimates(points, ["g"], {"x": 0.01, "y": 0.01})
    near = estimates.where("g = 'g'").first()
    assert near["m0"] == pytest.approx(0, abs=0.15) and near["m1"] == pytest.approx(5, abs=0.3)
    # Three quarters of all points are nine tenths of the clean ones, so their spread is taken for somewhat larger.
    assert 1 < near["l0_0"] < 1.3 and 2 < near["l1_1"] < 2.6
    found = squared_distances(points, estimates, ["g"], ["x", "y"])
    limit = chi_square_quantile(0.999, 2)
    assert found.where(f"x > 8 and distance > {limit}").count() == 400
    assert found.where(f"x < 8 and g = 'g' and distance > {limit}").count() < 20
    assert found.where("g = 'one value' and distance < 1e-9").count() == 60


def test_chi_square():
    assert chi_square_cdf(5.991, 2) == pytest.approx(0.95, abs=1e-4)
    assert chi_square_quantile(0.95, 4) == pytest.approx(9.488, abs=1e-3)
