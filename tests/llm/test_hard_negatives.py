"""Mined negatives against scoring every pair of small invented vectors."""

import math

import numpy as np
import pytest

from trialgrid.llm import hard_negatives


def expected(rows):
    scaled = {i: ((label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and v and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a, (label, v) in scaled.items():
        if a % 100:
            continue
        score = {i: sum(x * y for x, y in zip(v, w, strict=True)) for i, (_, w) in scaled.items() if i != a and len(w) == len(v)}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if scaled[i][0] == label][:5]:
            near = [i for i in order if scaled[i][0] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, rank, i, score[p], score[i]) for rank, i in enumerate(near[:5], 1)}
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors around a few centres: ties, copies, another length, one very large label, odd values."""
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(5, 32))
    rows = [(i, (centres[i % 5] + 0.5 * rng.normal(size=32)).round(2).tolist(), int(rng.integers(10)) if i % 3 else 1) for i in range(900)]
    rows += [(i, rows[i % 20][1], i % 4) for i in range(900, 1000)] + [(i, [float(i % 3), 1.0], i % 3) for i in range(1000, 1211)]
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32]
    return rows + [(2000 + 100 * i, v, 1) for i, v in enumerate(odd)] + [(3000, rows[0][1], None), (None, rows[0][1], 1), (3100, [0.0] * 32, 1)]


@pytest.mark.parametrize("sizes", [(8192, 2048), (70, 3)])
def test_negatives_equal_scoring_every_pair(spark, rows, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", sizes[0])
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", sizes[1])
    vectors = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, rank int")
    got = [tuple(r) for r in hard_negatives.mine_embeddings(vectors).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)


def test_rows_that_share_an_id_count_once(spark, rows):
    vectors = spark.createDataFrame(rows + rows[:200], "vec_id long, embedding array<double>, label int")
    assert {tuple(r) for r in hard_negatives.mine_embeddings(vectors).collect()} == expected(rows)


def test_positives_of_an_anchor_share_its_scores(monkeypatch):
    rng = np.random.default_rng(4)
    ids, labels, vectors = np.arange(400), rng.integers(0, 3, 400), rng.integers(-3, 9, (400, 20)).astype(float)
    scores = (vectors[:4] @ vectors.T).astype(int)
    questions = [(a, p, scores[a, p]) for a in range(4) for p in np.flatnonzero(labels == labels[a])[:9].tolist() if p != a] + [(0, 399, -50)]
    block = {"n": 400, "vec_id": ids.tobytes(), "label": labels.tobytes(), "vector": vectors.tobytes()}
    anchors = {"a_n": 4, "a_vec_id": ids[:4].tobytes(), "a_label": labels[:4].tobytes(), "a_vector": vectors[:4].tobytes()}
    asked = {name: np.array(column).tobytes() for name, column in zip(("anchor_id", "positive_id", "positive_score"), zip(*questions, strict=True), strict=True)}
    calls, best = [], hard_negatives.Block.best
    monkeypatch.setattr(hard_negatives.Block, "best", lambda self, *args: calls.append(args[1]) or best(self, *args))
    got = hard_negatives.negatives_below(block | anchors | asked, 3, 80)
    want = set()
    for a, p, s in questions:
        near = [i for i in range(400) if labels[i] != labels[a] and 80 * s <= 100 * scores[a, i] <= 100 * s]
        want |= {(a, p, s, i, scores[a, i]) for i in sorted(near, key=lambda i: (-scores[a, i], i))[:3]}
    assert set(zip(*[x.to_pylist() for x in got.values()], strict=True)) == want and want
    assert sorted(calls) == [0, 1, 2, 3]


def test_no_vectors_give_no_negatives(spark):
    assert hard_negatives.mine_embeddings(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0
