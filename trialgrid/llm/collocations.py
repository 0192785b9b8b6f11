"""Phrases whose words stand together more often than apart, mined by Toivonen's sampling algorithm.

A phrase can only be frequent if the two phrases one word shorter inside it are.  A sample of the texts
proposes phrases.  The first full pass counts the proposed phrases and their negative border, which is every
phrase not proposed whose shorter phrases are.  If a phrase of the border turns out to be frequent, longer ones
may have been missed, and a second full pass counts every phrase that the finding leaves possible, whatever its
length.  So the sample decides how much is left to count, never what is found.

These passes count by hash and send whole arrays of counts between tasks, since most phrases are rare.  Phrases
that share a hash can only make each other look too frequent; a last pass counts what is left by its text.
Tasks know the phrases found so far from a bitmap, where a wrong hit likewise costs time only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialgrid.llm import tokens
from trialgrid.llm.arrays import squeeze, squeeze_rising, unsqueeze, unsqueeze_rising
from trialgrid.operators.joins import join_summary, materialize

# Words lie between blanks; a phrase never goes over a break.
BREAKS = np.zeros(256, np.int64)
BREAKS[[*b".,;:!?", *range(10, 14)]] = 1
IS_WORD = BREAKS == 0
IS_WORD[[9, 32]] = False
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Share of the texts in the sample, and how often it must hold a phrase to propose it.
SAMPLE_SHARE = 0.1
SAMPLE_COUNT = 2
# The bitmap has 16 bits for each phrase, up to 32 MB.
MIN_BITS, MAX_BITS = 2**20, 2**28
# Bytes of text whose phrases one task counts, and bytes of a phrase's hash.
PART_BYTES = 8_000_000
HASH_BYTES = 6


def contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64(64 * len(bitmap) - 1)
    return (bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def bitmap_of(phrases: DataFrame) -> np.ndarray:
    """Bitmap of the ``hash`` column of ``phrases``, sized by their number."""
    bits = MIN_BITS
    while bits < min(MAX_BITS, 16 * phrases.count()):
        bits *= 2
    place = phrases.select((F.col("hash").bitwiseAND(F.lit(bits - 1))).alias("place"))
    cells = place.groupBy(F.expr("place div 64").alias("cell")).agg(F.expr("bit_or(shiftleft(1L, int(place % 64)))").alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.uint64)
    out[cells.column("cell").to_numpy()] = cells.column("bits").to_numpy().view(np.uint64)
    return out


class Words:
    """The words of a chunk of texts, with hashes that differ by language."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, seeds: np.ndarray):
        self.start, self.end = tokens.runs(IS_WORD[data], offsets)
        self.row = np.searchsorted(offsets, self.start, "right") - 1
        self.hashes = tokens.mix(tokens.spans_hash(tokens.prefix_sums(data, tokens.LOWER_CODES), self.start, self.end) + seeds[self.row])
        breaks = np.concatenate([[0], np.cumsum(BREAKS[data])])
        # Whether a phrase can go on from each word to the next.
        self.joined = (breaks[self.end[:-1]] == breaks[self.start[1:]]) & (self.row[:-1] == self.row[1:])

    def phrases(self, max_words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(size, first words, hashes) of all phrases, size by size."""
        at, found = np.arange(len(self.hashes)), self.hashes
        for size in range(1, max_words + 1):
            if size > 1:
                more = np.append(self.joined, False)[at + size - 2]
                at, found = at[more], found[more]
                found = tokens.mix(found * np.uint64(31) + self.hashes[at + size - 1])
            yield size, at, found >> np.uint64(64 - 8 * HASH_BYTES)


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, Words]]:
    """(rows, bytes, words) of the texts, a few megabytes at a time."""
    for batch in batches:
        seeds = batch.column("seed").to_numpy().view(np.uint64)
        for row, data, offsets in tokens.text_chunks(batch.column("text")):
            yield batch.slice(row, len(offsets) - 1), data, Words(data, offsets, seeds[row:row + len(offsets) - 1])


def often_counted(texts: DataFrame, max_words: int, bitmaps: list[np.ndarray], least: int, parts: int) -> DataFrame:
    """Phrases of ``texts`` (seed, text) that occur ``least`` times, by hash: size, hash, proposed.

    Without bitmaps all phrases count.  With one, those do whose shorter phrases are in it, and all single words.
    A second one holds what such a pass found; then those count that the pass left out and whose shorter phrases
    it found or left out too.  ``proposed`` says whether the phrase itself is in the last bitmap.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bitmaps)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, words in chunks(batches):
            # By first word, whether the phrase one word shorter is in each bitmap.
            shorter = [np.ones(len(words.hashes) + 1, bool) for _ in shared.value]
            for size, at, hashes in words.phrases(max_words):
                both = [known[at] & known[at + 1] for known in shorter]
                wanted = both[1] & ~both[0] if len(both) > 1 else both[0] if both else np.ones(len(at), bool)
                for known, bitmap in zip(shorter, shared.value, strict=True):
                    known[:] = False
                    known[at] = contains(bitmap, hashes)
                if len(shorter) > 1:
                    # Not counted yet, so longer phrases around it are possible.
                    shorter[-1][at] |= wanted
                found, counts = np.unique(hashes[wanted], return_counts=True)
                cuts = np.searchsorted(owner(found, parts), np.arange(parts + 1))
                used = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(used, pa.int64()), "size": pa.array([size] * len(used), pa.int32()),
                    "hashes": pa.array([squeeze_rising(found[cuts[p]:cuts[p + 1]], HASH_BYTES) for p in used], pa.binary()),
                    "counts": pa.array([squeeze(counts[cuts[p]:cuts[p + 1]].astype(np.uint32)) for p in used], pa.binary())})

    def answer(table: pa.Table) -> pa.Table:
        sizes, out = table.column("size").to_numpy(), []
        for size in np.unique(sizes):
            some = table.filter(pa.array(sizes == size))
            found, place = np.unique(np.concatenate([unsqueeze_rising(x, HASH_BYTES) for x in some.column("hashes").to_pylist()]), return_inverse=True)
            often = found[np.bincount(place, np.concatenate([unsqueeze(x, np.uint32) for x in some.column("counts").to_pylist()])) >= least]
            known = contains(shared.value[-1], often) if shared.value else np.ones(len(often), bool)
            out.append(pa.table({"size": pa.array(np.full(len(often), size, np.int32)), "hash": often.view(np.int64), "proposed": known}))
        return pa.concat_tables(out)

    asked = texts.select("seed", "text").mapInArrow(ask, "part long, size int, hashes binary, counts binary")
    return asked.groupBy("part").applyInArrow(answer, "size int, hash long, proposed boolean")


def owner(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Which part counts each hash; rises with the hash."""
    return (hashes >> np.uint64(8 * HASH_BYTES - 32)) * np.uint64(parts) >> np.uint64(32)


def count_by_text(texts: DataFrame, max_words: int, bitmap: np.ndarray) -> DataFrame:
    """Exact counts of the phrases in ``bitmap``: lang, size, phrase, n.  Size 0 counts all words."""
    shared = texts.sparkSession.sparkContext.broadcast(bitmap)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, words in chunks(batches):
            if not len(words.start):
                continue
            langs = rows.column("lang")
            totals = np.bincount(words.row)
            used = np.flatnonzero(totals)
            yield pa.RecordBatch.from_pydict({"lang": langs.take(pa.array(used)), "size": np.zeros(len(used), np.int32), "phrase": [""] * len(used), "n": totals[used]})
            # Words and the gaps between them as one array over the text.
            edges = np.stack([words.start, words.end], 1).reshape(-1)
            pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(LOWER[data])])
            _, code = np.unique(words.hashes, return_inverse=True)
            for size, at, hashes in words.phrases(max_words):
                at = at[contains(shared.value, hashes)]
                key = code[at]
                for k in range(1, size):
                    key = (np.unique(key, return_inverse=True)[1] if k > 1 else key) * len(code) + code[at + k]
                _, sample, counts = np.unique(key, return_index=True, return_counts=True)
                text = [pieces.take(pa.array(2 * (at[sample] + k))) for k in range(size)]
                phrase = pc.binary_join_element_wise(*text, pa.scalar(" ", pa.large_string())) if size > 1 else text[0]
                yield pa.RecordBatch.from_pydict({
                    "lang": langs.take(pa.array(words.row[at[sample]])), "size": np.full(len(sample), size, np.int32), "phrase": phrase.cast(pa.string()), "n": counts})

    found = texts.select("lang", "seed", "text").mapInArrow(count, "lang string, size int, phrase string, n long")
    return found.groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(documents: DataFrame, max_words: int = 3, min_count: int = 10) -> DataFrame:
    """Every phrase of up to ``max_words`` words that occurs ``min_count`` times in a language, with its exact
    count: lang, size, phrase, n.  The row of size 0 holds a language's number of words.

    Reads ``lang`` (null: ``und``) and ``text`` (null: empty).  A-Z count as a-z.
    """
    lang = F.coalesce("lang", F.lit("und"))
    drawn = F.pmod(F.xxhash64(*[c for c in ("doc_id", "text") if c in documents.columns]), F.lit(1000)) < int(1000 * SAMPLE_SHARE)
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("seed"), "text", drawn.alias("drawn"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    proposed = materialize(often_counted(texts.where("drawn"), max_words - 1, [], SAMPLE_COUNT, parts))
    bitmap = bitmap_of(proposed)
    found = materialize(often_counted(texts, max_words, [bitmap], min_count, parts))
    # Frequent phrases that were not proposed can be part of longer ones that are not counted yet.
    if not found.where((F.col("size") < max_words) & ~F.col("proposed")).isEmpty():
        bitmaps = [bitmap, bitmap_of(found.where(F.col("size") < max_words))]
        found = found.union(materialize(often_counted(texts, max_words, bitmaps, min_count, parts)))
    return count_by_text(texts, max_words, bitmap_of(found)).where((F.col("n") >= min_count) | (F.col("size") == 0))


def joined_words(words: Column, first: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(documents: DataFrame, top: int = 2000, max_words: int = 3, min_count: int = 10, covered_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of each language by how much their words belong together.

    A phrase that occurs a times, cut in two parts that occur l and r times, scores
    floor(1000000 * a * a / (l * r)); the lowest-scoring cut counts, the first of equal ones.  A phrase is left
    out if a longer frequent one around it occurs at least ``covered_percent`` % as often.  Ties go to the more
    frequent phrase, then to the one that comes first in byte order.  Returns lang, rank, phrase, a, l, r, n
    (words of the language), score.  Null and empty texts have no phrases; repeated rows count each time;
    other columns don't matter.
    """
    frequent = materialize(frequent_phrases(documents, max_words, min_count))
    counts = frequent.where("size > 0").select("lang", "phrase", "n")
    phrases = frequent.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.select("lang", "phrase", "a", "k", joined_words(F.col("words"), F.lit(1), F.col("k")).alias("head"),
                       joined_words(F.col("words"), F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"])
    cuts = cuts.join(counts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    wide = lambda c: F.col(c).cast("decimal(16,0)")
    cuts = cuts.withColumn("top", (wide("a") * wide("a") * F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(38,0)")).withColumn(
        "bottom", (wide("l") * wide("r")).cast("decimal(38,0)"))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("top div bottom").alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").withColumn("m", F.explode(F.expr("sequence(2, size - 1)"))).withColumn("i", F.explode(F.expr("sequence(1, size - m + 1)")))
    around = inner.groupBy("lang", joined_words(F.col("words"), F.col("i"), F.col("m")).alias("phrase")).agg(F.max("a").alias("around"))
    kept = weakest.join(around, ["lang", "phrase"], "left").where(f"around is null or 100 * around < {covered_percent} * a")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase"))
    best = kept.withColumn("rank", rank).where(F.col("rank") <= top)
    words = frequent.where("size = 0").select("lang", "n")
    return join_summary(best, words, ["lang"]).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
