"""Scores of the backoff model against one that keeps all counts in dictionaries."""

from collections import Counter
from math import log10

import pytest
from pyspark.sql import functions as F

from trialgrid.llm import language_model as lm

END, UNKNOWN = "</s>", "an unseen word"
# Made up for the test, with repeated, empty and missing texts.
TEXTS = ["the cat sat on the mat", "The cat sat on the hat", "the dog sat on the mat and the cat sat", "", None, "a cat", "the cat", "the cat sat on",
         "on the mat the dog sat", "mat", "the unseen cat sat on the moon", "cat sat on the mat on the mat on the mat", "a a a a a", "the cat sat on the mat"]


class Katz:
    def __init__(self, texts, order):
        self.order, self.counts, self.followers = order, Counter(), {}
        for words in texts:
            self.counts.update((w,) for w in words)
            for i in range(len(words)):
                for n in range(2, order + 1):
                    if n == 2 or i >= n - 2:
                        self.counts[self.before(words, i, n - 1) + (words[i],)] += 1
        for gram in self.counts:
            self.followers.setdefault(gram[:-1], []).append(gram[-1])
        levels = [[c for g, c in self.counts.items() if len(g) == n] for n in range(1, order + 1)]
        self.factors = [lm.discounts([level.count(r) for r in range(1, lm.RELIABLE + 2)]) for level in levels]
        self.words = lm.Unigrams(sum(levels[0]), len(levels[0]), [levels[0].count(r) for r in range(1, lm.RELIABLE + 2)])

    @staticmethod
    def before(words, i, n):
        """Up to ``n`` words before place ``i``, of which an end mark is the first."""
        return tuple([END, *words[:i]][-n:]) if n else ()

    def discounted(self, gram):
        c = self.counts[gram]
        return c * self.factors[len(gram) - 1][min(c, lm.RELIABLE + 1)]

    def chance(self, context, word):
        if not context:
            return float(self.words.probability(lm.np.array([self.counts[(word,)]]))[0])
        seen = self.followers.get(context, [])
        if not seen:
            return self.chance(context[1:], word)
        total = sum(self.counts[context + (w,)] for w in seen)
        kept = sum(self.discounted(context + (w,)) for w in seen)
        total += abs(kept - total) < 1e-9
        if word in seen:
            return self.discounted(context + (word,)) / total
        return (1 - kept / total) / (1 - sum(self.chance(context[1:], w) for w in seen)) * self.chance(context[1:], word)

    def score(self, words):
        return sum(log10(self.chance(self.before(words, i, self.order - 1), w)) for i, w in enumerate(words))


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_a_model_in_dictionaries(spark, monkeypatch, order):
    # Several parts, also for so few words.
    monkeypatch.setattr(lm, "PART_ENTRIES", 20)
    documents = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").repartition(2)
    got = {r.doc_id: r for r in lm.score_texts(documents, F.col("doc_id") % 5 != 0, order).collect()}
    words = [[*(t or "").lower().split(), END] for t in TEXTS]
    model = Katz([w for i, w in enumerate(words) if i % 5], order)
    for i, w in enumerate(words):
        assert got[i].score == pytest.approx(model.score(w), abs=1e-9) and got[i].n_tokens == len(w)
    vocabulary = [*{w for (w, *rest) in model.counts if not rest}, UNKNOWN]
    for context in [(), (END,), ("the",), ("on", "the"), ("the", "cat"), ("moon",)]:
        assert sum(model.chance(context[-order + 1:] if order > 1 else (), w) for w in vocabulary) == pytest.approx(1)
