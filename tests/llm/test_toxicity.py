"""Nearest labelled examples against comparing every pair, on invented texts."""

import random
from collections import Counter

import numpy as np
import pytest

from trialgrid.llm import toxicity


@pytest.fixture(scope="module")
def index():
    rng = random.Random(9)
    idf = {f"t{i}": 1 + rng.random() for i in range(80)}
    examples = [(i // 2 * 2 if i < 50 else i, Counter(rng.choices(sorted(idf), k=rng.randint(0, 12))), int(rng.random() < 0.3)) for i in range(900)]
    return toxicity.ExampleIndex(idf, examples), examples


def test_neighbours_equal_comparing_every_pair(index):
    index, examples = index
    dense = np.zeros((len(index.keys), len(index.idf)))
    vectors = sorted(((k, index.vector(c)) for k, c, _ in examples if c), key=lambda v: (v[1][0][np.argmax(v[1][1])], v[0]))
    for n, (_, (terms, weights)) in enumerate(vectors):
        dense[n, terms] = weights
    found, scores = index.nearest([v for _, v in vectors], [k for k, _ in vectors])
    cosines = dense @ dense.T
    cosines[index.keys[:, None] == index.keys] = 0
    want = -np.sort(-cosines, axis=1)[:, :toxicity.NEIGHBOURS]
    assert np.abs(scores - want).max() < 2e-5
    assert np.abs(np.where(scores > 0, np.take_along_axis(cosines, found, 1) - scores, 0)).max() < 2e-5


def test_own_label_has_no_say(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(40)]
    # Made-up texts; every fourth holds an invented insult.
    rows = [(i, " ".join(rng.choices(words, k=12) + ["vilewort"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, evidence int")
    got = toxicity.toxicity_scores(table, table.select("doc_id", table.evidence.alias("toxic"))).collect()
    assert len(got) == 200 and not any(r.doc_id in r.evidence for r in got)
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in got)
