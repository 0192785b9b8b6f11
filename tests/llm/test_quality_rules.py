"""Quality counts against a direct reading of small invented texts, and verdicts on texts of two kinds."""

import random
import re

import pytest

from trialgrid.llm import quality_rules


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    again = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: prose of common words, jumbles of rare ones, repeated lines and runs, and odd ones."""
    rng = random.Random(4)
    prose, jumble = [f"word{i}é" for i in range(60)], [f"{i * 7919 % 10007}x" for i in range(3000)]
    out = [" ".join(rng.choice(prose if i % 4 else jumble) for _ in range(rng.randint(25, 90))) for i in range(400)]
    line = " ".join(prose[:9])
    odd = [None, "", " \n\t\n", "one", f"{line}\n{line}\n {line}\n\n\n{line}", "a b " * 40, "Same\nsame\nSame\rSame", "# * $ % & | < > ##", "x" * 5000,
           f"{line} {' '.join(prose[20:50])} {line}", "w " * 7, "v " * 8, "u " * 9, " ".join(jumble) * 2]
    return out + odd


def test_counts_equal_a_direct_reading(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, score string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(0, 400)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs, labels).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        want = direct(t)
        assert tuple(got[i][1:6]) == want, t
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (got[i].base_failed and got[i].kept)
    prose = [got[i].kept for i in range(400) if i % 4]
    assert sum(prose) >= 0.97 * len(prose) and not any(got[i].kept for i in range(0, 400, 4))


@pytest.mark.parametrize("labels", [[], [(None, 1), (1, None), (2, 0), (3, 1), (3, 0)]])
def test_without_trusted_texts_the_base_rules_decide(spark, texts, labels):
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[1]), (1, texts[1])]
    got = quality_rules.quality_verdicts(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert len(got) == len(rows) and all(r.kept != r.base_failed for r in got)


def test_no_texts_give_no_verdicts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert quality_rules.quality_verdicts(none, spark.createDataFrame([(1, 1)], "doc_id long, quality int")).count() == 0


def test_every_labelled_text_sets_the_cut(spark):
    # One bad text below 120,000 good ones, and one good text below it; leaving out any of the two would move the cut.
    scores = spark.range(120_000).selectExpr("1 + id / 1e6 as score", "true as good")
    odd = spark.createDataFrame([(0.5, False), (0.25, True)], "score double, good boolean")
    assert quality_rules.best_cut(scores.union(odd)) == pytest.approx(0.75)
    assert quality_rules.best_cut(scores.union(odd.where("good"))) == pytest.approx(0.25)
    assert quality_rules.best_cut(odd.where("not good")) == float("-inf")
