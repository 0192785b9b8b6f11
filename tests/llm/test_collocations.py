"""Mined phrases against counting every phrase of small invented texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from trialgrid.llm import collocations


def counted(rows, longest):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    return counts, words


def expected(rows, top, least, longest=3):
    counts, words = counted(rows, longest)
    out = set()
    for lang, f in counts.items():
        ranked = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            around = [n for p, n in f.items() if n >= least and len(p) > len(phrase) and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if any(100 * n >= 50 * a for n in around):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with set phrases, signs that part words, other white space, and missing values."""
    rng = random.Random(3)
    vocabulary = ["Ab", "cd", "é", "x y", "don't", "#1", "ef", "GH", "ij", "kl"]
    phrases = ["new york city", "red  tape", "Ångström unit", "a\tb c"]
    rows = []
    for i in range(150):
        words = [rng.choice(phrases) if rng.random() < 0.2 else rng.choice(vocabulary) + rng.choice(["", "", "", ",", ".", "\n", "\x0b", "; "]) for _ in range(rng.randrange(40))]
        rows.append((["en", "de", None, "und"][i % 4], " ".join(words)))
    return [*rows, ("en", None), ("en", ""), ("de", " \t"), ("fr", "one two"), ("en", "far away " * 3000)]


@pytest.mark.parametrize("longest,top", [(3, 2000), (3, 7), (4, 2000)])
def test_phrases_equal_direct_counts(spark, rows, longest, top):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    got = [tuple(r) for r in collocations.collocations(docs, top, longest).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows, top, 10, longest)


@pytest.mark.parametrize("share,often", [(0.0, 2), (0.02, 1), (1.0, 50)])
def test_a_poor_sample_costs_passes_but_no_phrase(spark, rows, monkeypatch, share, often):
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", share)
    monkeypatch.setattr(collocations, "SAMPLE_COUNT", often)
    monkeypatch.setattr(collocations, "MIN_BITS", 64)
    monkeypatch.setattr(collocations, "MAX_BITS", 64)
    docs = spark.createDataFrame(rows, "lang string, text string")
    counts, words = counted(rows, 3)
    want = {(lang, len(p), " ".join(p), n) for lang, f in counts.items() for p, n in f.items() if n >= 10}
    got = {tuple(r) for r in collocations.frequent_phrases(docs).where("size > 0").collect()}
    assert got == want


@pytest.mark.parametrize("share", [0.0, 0.1])
def test_two_full_passes_find_long_phrases(spark, rows, monkeypatch, share):
    passes = []
    monkeypatch.setattr(collocations, "SAMPLE_SHARE", share)
    monkeypatch.setattr(collocations, "often_counted", lambda *args, count=collocations.often_counted: passes.append(args[2]) or count(*args))
    docs = spark.createDataFrame(rows, "lang string, text string")
    counts, _ = counted(rows, 4)
    want = {(lang, len(p), " ".join(p), n) for lang, f in counts.items() for p, n in f.items() if n >= 10}
    assert {tuple(r) for r in collocations.frequent_phrases(docs, 4).where("size > 0").collect()} == want
    assert [len(bitmaps) for bitmaps in passes] == [0, 1, 2]


def test_no_texts_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
