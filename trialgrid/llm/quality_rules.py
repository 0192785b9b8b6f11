"""Quality of texts: counts that betray broken ones, and a likeness to trusted texts for the rest.

The likeness compares two multinomials over hashed words and word pairs: one of texts labelled good, one of the
whole corpus.  A text's score is the mean logarithm of the ratio of the two over its words and pairs, so that
long and short texts compare.  Every text at or above one fixed cut is kept, and reruns keep the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialgrid.llm import tokens
from trialgrid.operators.joins import join_summary, materialize

BUCKETS = 2**16
SEGMENT = 2**12
# Scores closer than this count together when the cut is set.
STEP = 1e-4
# The corpus counts as this many further words of trusted text, so that rare words weigh little.
PRIOR = 10_000.0
WINDOW = 8
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[[*b"#*$%&|<>"]] = True
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between each two offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[offsets])


def base_counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """``COUNTS`` of every text of a chunk."""
    inside = tokens.IS_WORD[data]
    start, end = tokens.runs(inside, offsets)
    words = np.searchsorted(start, offsets)
    sums = tokens.prefix_sums(data)
    rows = len(offsets) - 1
    out = {"n_words": np.diff(words), "word_chars": per_row(inside & (data & 0xC0 != 0x80), offsets), "n_symbols": per_row(IS_SYMBOL[data], offsets)}
    # Lines that hold a word and are equal to an earlier one.
    first, last = tokens.runs(data != 10, offsets)
    full = np.searchsorted(start, last) > np.searchsorted(start, first)
    first, last = first[full], last[full]
    row = np.searchsorted(offsets, first, "right") - 1
    apart = tokens.mix(np.arange(rows, dtype=np.uint64))
    _, fresh = np.unique(tokens.spans_hash(sums, first, last) + apart[row], return_index=True)
    out["n_dup_lines"] = np.bincount(row, minlength=rows) - np.bincount(row[fresh], minlength=rows)
    # Words inside runs of WINDOW words that the text has at least twice.
    word = tokens.spans_hash(sums, start, end)
    row = np.searchsorted(offsets, start, "right") - 1
    at = np.flatnonzero(row[:-WINDOW + 1] == row[WINDOW - 1:]) if len(row) >= WINDOW else np.zeros(0, np.int64)
    runs = apart[row[at]]
    for k in range(WINDOW):
        runs = tokens.mix(runs * np.uint64(31) + word[at + k])
    _, place, seen = np.unique(runs, return_inverse=True, return_counts=True)
    again = at[seen[place] > 1] if len(at) else at
    cover = np.bincount(again, minlength=len(word) + WINDOW) - np.bincount(again + WINDOW, minlength=len(word) + WINDOW)
    out["n_repeat_words"] = per_row(np.cumsum(cover)[:len(word)] > 0, words)
    return out


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and of every two neighbouring words of a chunk, and the row of each."""
    word, counts = tokens.words(data, offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    pair = np.flatnonzero(row[:-1] == row[1:])
    hashes = np.concatenate([word, tokens.mix(word[pair] * np.uint64(31) + word[pair + 1])])
    return (hashes % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([row, row[pair]])


def bucket_counts(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each bucket occurs in all ``texts`` and in the ``trusted`` ones.

    Each task sends one row per segment of buckets, and the segments are added up apart.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
            for row, data, offsets in tokens.text_chunks(batch.column("text")):
                bucket, of = features(data, offsets)
                total[0] += np.bincount(bucket, minlength=BUCKETS)
                total[1] += np.bincount(bucket[trusted[row + of]], minlength=BUCKETS)
        parts = total.reshape(2, -1, SEGMENT)
        yield pa.RecordBatch.from_pydict({"segment": np.arange(parts.shape[1], dtype=np.int32), "counts": [parts[:, s].tobytes() for s in range(parts.shape[1])]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for segment, counts in zip(batch.column("segment").to_pylist(), batch.column("counts"), strict=True):
                total[segment] = total.get(segment, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"segment": pa.array(total.keys(), pa.int32()), "counts": pa.array([c.tobytes() for c in total.values()], pa.binary())})

    schema = "segment int, counts binary"
    out = np.zeros((2, BUCKETS // SEGMENT, SEGMENT), np.int64)
    for r in texts.mapInArrow(count, schema).repartition("segment").mapInArrow(add, schema).collect():
        out[:, r["segment"]] = np.frombuffer(r["counts"], np.int64).reshape(2, SEGMENT)
    return out[0].reshape(-1), out[1].reshape(-1)


def log_ratios(corpus: np.ndarray, trusted: np.ndarray) -> np.ndarray:
    """Logarithm of trusted over corpus probability of each bucket; 0 throughout without trusted text."""
    share = (corpus + 1) / (corpus.sum() + BUCKETS)
    return np.log((trusted / share + PRIOR) / (trusted.sum() + PRIOR))


def score_texts(texts: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``texts`` (text and others) with ``COUNTS`` and ``score`` in place of the text; no words score 0."""
    shared = texts.sparkSession.sparkContext.broadcast(ratios)
    kept = [f for f in texts.schema.fields if f.name != "text"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in tokens.text_chunks(batch.column("text")):
                n = len(offsets) - 1
                bucket, of = features(data, offsets)
                sums = np.bincount(of, shared.value[bucket], n) / np.maximum(np.bincount(of, minlength=n), 1)
                yield pa.RecordBatch.from_pydict({f.name: batch.column(f.name)[row:row + n] for f in kept} | base_counts(data, offsets) | {"score": sums})

    schema = texts.select(*[f.name for f in kept]).schema
    for name in COUNTS:
        schema = schema.add(name, "long")
    return texts.mapInArrow(scored, schema.add("score", "double"))


def best_cut(judged: DataFrame) -> float:
    """The score that parts good texts from bad ones (``score``, ``good``) best: the share of good ones from there on,
    less that of bad ones, is highest.  Of equal cuts the lowest is taken, halfway to the text below.

    Without bad texts this is the lowest good one; without good texts nothing is cut off.  All texts are counted, in
    steps of ``STEP``; mean logarithms span few units, so the steps are few however many texts there are.
    """
    steps = judged.groupBy(F.floor(F.col("score") / STEP).alias("step")).agg(
        F.min("score").alias("low"), F.max("score").alias("high"), F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    low, high, good, bad = (c.to_numpy() for c in steps.orderBy("step").select("low", "high", "good", "bad").toArrow().columns)
    if not good.sum():
        return float("-inf")
    gain = (np.cumsum(bad) - bad) / max(1, bad.sum()) - (np.cumsum(good) - good) / good.sum()
    at = int(np.argmax(gain))
    return float((high[at - 1] + low[at]) / 2 if at else low[0])


def quality_verdicts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, score and verdict of every document.

    ``labels`` (doc_id, quality) marks good texts with 1.  Half of the labelled texts, by hash of their ids,
    teach what good text is like; the other half set the cut.  Without good texts only the base rules decide.  A
    text fails these with fewer than 20 words, or when over 30 % of its words lie in repeated runs of 8.

    Returns doc_id, n_words, word_chars (code points in words), n_symbols, n_dup_lines, n_repeat_words,
    base_failed, score, kept.  Null texts have no words.  Repeated rows are judged each by itself; an id with
    contradictory labels counts as bad.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    known = materialize(known.select("doc_id", "good", (F.pmod(F.shiftrightunsigned(F.xxhash64("doc_id"), 32), F.lit(2)) == 0).alias("teaches")))
    marked = join_summary(documents.select("doc_id", "text"), known.where("teaches and good").select("doc_id", "good"), ["doc_id"], "left")
    ratios = log_ratios(*bucket_counts(marked.select("text", F.coalesce("good", F.lit(False)).alias("trusted"))))
    scored = materialize(score_texts(documents.select("doc_id", "text"), ratios))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    cut = best_cut(join_summary(scored.where(~failed).select("doc_id", "score"), known.where("not teaches"), ["doc_id"]))
    return scored.select("doc_id", *COUNTS, failed.alias("base_failed"), "score", (~failed & (F.col("score") >= cut)).alias("kept"))
