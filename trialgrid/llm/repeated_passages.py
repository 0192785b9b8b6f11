"""Removing long passages that occur more than once anywhere in a corpus, byte for byte.

Every stretch of ``length`` bytes has an anchor: its ``ANCHOR``-byte piece with the smallest hash.  Equal
stretches have equal anchors at equal places, so only texts around anchors that occur twice need
comparing, and those of one anchor meet in one group.  There, suffixes from the anchor on and the texts
before it are put in order by deep-shallow sorting, which shows how far each is repeated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialgrid.llm import tokens
from trialgrid.llm.arrays import lean
from trialgrid.llm.suffix_sort import shared_stretches
from trialgrid.operators.joins import join_summary, materialize

LENGTH = 400
ANCHOR = 64
# Different texts around one anchor that are sorted in one task; with more, their stretches are counted.
GROUP_ROWS = 20_000
SPANS = pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))


def anchored(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int):
    """Anchors of a chunk of texts: (position, first byte, end, anchor hash, hash of the text between).

    The text from first byte to end holds all stretches of ``length`` bytes that share the anchor.
    """
    none = [np.zeros(0, np.int64)] * 3 + [np.zeros(0, np.uint64)] * 2
    if len(data) < length:
        return none
    sums = tokens.prefix_sums(data)
    start = np.arange(len(data) - anchor + 1)
    hashes = tokens.spans_hash(sums, start, start + anchor)
    width = length - anchor + 1
    # Hash and position in one number: the smallest hash wins, of equal ones the leftmost.
    low = np.uint64(2**31 - 1)
    keyed = np.full(-(-len(hashes) // width) * width, 2**64 - 1, np.uint64)
    keyed[:len(hashes)] = (hashes & ~low) | start.astype(np.uint64)
    rows = keyed.reshape(-1, width)
    after = np.minimum.accumulate(rows, 1).ravel()
    before = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    windows = len(data) - length + 1
    at = (np.minimum(before[:windows], after[width - 1:width - 1 + windows]) & low).astype(np.int64)
    ends = offsets[np.searchsorted(offsets, np.arange(windows), "right")]
    whole = np.flatnonzero(np.arange(windows) + length <= ends)
    if not len(whole):
        return none
    new = np.ones(len(whole), bool)
    new[1:] = (at[whole[1:]] != at[whole[:-1]]) | (np.diff(whole) > 1)
    first = whole[new]
    last = whole[np.append(np.flatnonzero(new)[1:] - 1, len(whole) - 1)]
    at = at[first]
    return at, first, last + length, hashes[at], tokens.spans_hash(sums, first, last + length) ^ (at - first).astype(np.uint64)


def covered(documents: DataFrame, length: int, group_rows: int) -> DataFrame:
    """Repeated stretches in different texts (``key``, ``text``): ``key`` and a list of (begin, end)."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in tokens.text_chunks(batch.column("text")):
                found, n = np.unique(anchored(data, offsets, length, min(ANCHOR, length))[3], return_counts=True)
                yield pa.RecordBatch.from_pydict({"anchor": found.view(np.int64), "n": n})

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            for row, data, offsets in tokens.text_chunks(batch.column("text")):
                at, first, end, anchor, piece = anchored(data, offsets, length, min(ANCHOR, length))
                text = np.searchsorted(offsets, first, "right") - 1
                # A piece that a text repeats travels once, with all its places.
                order = np.lexsort((first, piece, text))
                at, first, end, anchor, piece, text = (x[order] for x in (at, first, end, anchor, piece, text))
                new = np.flatnonzero(np.append(True, (piece[1:] != piece[:-1]) | (text[1:] != text[:-1]))) if len(at) else np.zeros(0, np.int64)
                raw = data.tobytes()
                places = pa.ListArray.from_arrays(pa.array(np.append(new, len(at)), pa.int32()), pa.array(first - offsets[text], pa.int64()))
                for some in range(0, len(new), 4096):
                    own = new[some:some + 4096]
                    yield pa.RecordBatch.from_pydict({
                        "anchor": anchor[own].view(np.int64), "piece": piece[own].view(np.int64), "before": (at - first)[own],
                        "key": pa.array([keys[row + t] for t in text[own]], pa.string()), "places": places[some:some + 4096],
                        "bytes": pa.array([raw[a:z] for a, z in zip(first[own], end[own], strict=True)], pa.binary())})

    counts = documents.select("text").mapInArrow(lean(anchors), "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
    repeated = counts.where("n > 1").select("anchor")
    held = materialize(join_summary(
        documents.mapInArrow(lean(pieces), "anchor long, piece long, before long, key string, places array<long>, bytes binary"), repeated, ["anchor"]))
    different = materialize(held.groupBy("anchor", "piece").agg(
        F.sum(F.size("places")).alias("copies"), F.first("before").alias("before"), F.first("bytes").alias("bytes")))
    loads = different.groupBy("anchor").agg(F.count(F.lit(1)).alias("load"))
    groups = join_summary(different, loads.where("load > 1"), ["anchor"])

    def sort(table: pa.Table) -> pa.Table:
        before, texts = table.column("before").to_pylist(), table.column("bytes").to_pylist()
        left, right = [t[:b][::-1] for t, b in zip(texts, before, strict=True)], [t[b:] for t, b in zip(texts, before, strict=True)]
        found = shared_stretches(left, right, length, min(ANCHOR, length))
        spans = [[{"begin": b - x, "end": b + y} for x, y in {*f}] for b, f in zip(before, found, strict=True)]
        return pa.table({"piece": table.column("piece"), "spans": pa.array(spans, SPANS)})

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, text in zip(batch.column("piece").to_pylist(), batch.column("bytes").to_pylist(), strict=True):
                begin = np.arange(len(text) - length + 1)
                hashes = tokens.spans_hash(tokens.prefix_sums(np.frombuffer(text, np.uint8)), begin, begin + length)
                yield pa.RecordBatch.from_pydict({"piece": np.full(len(begin), piece), "begin": begin, "stretch": hashes.view(np.int64)})

    sorted_spans = groups.where(F.col("load") <= group_rows).select("anchor", "piece", "before", "bytes").groupBy("anchor").applyInArrow(
        sort, "piece long, spans array<struct<begin:long,end:long>>")
    # Around a passage shared by very many texts, equal stretches are counted; they spread evenly.
    each = groups.where(F.col("load") > group_rows).select("piece", "bytes").mapInArrow(lean(stretches), "piece long, begin long, stretch long")
    twice = each.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = each.join(twice, "stretch").groupBy("piece").agg(F.collect_list(F.struct("begin", (F.col("begin") + length).alias("end"))).alias("spans"))
    full = different.where("copies > 1").select("piece", F.array(F.struct(
        F.lit(0).cast("long").alias("begin"), F.length("bytes").cast("long").alias("end"))).alias("spans"))
    spans = full.union(sorted_spans).union(counted).where(F.size("spans") > 0)
    place = held.select("piece", "key", "places").join(materialize(spans), "piece").select(
        "key", F.explode("places").alias("place"), "spans").select("key", "place", F.explode("spans").alias("s"))
    return place.groupBy("key").agg(F.collect_set(F.struct((F.col("place") + F.col("s.begin")).alias("begin"), (F.col("place") + F.col("s.end")).alias("end"))).alias("spans"))


def remove_repeats(documents: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``documents`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a stretch of ``length`` bytes around it also starts elsewhere, in any text or the same
    one; stretches never cross texts, and all are judged on the input.  A null text is empty.  Columns
    that already have these names are replaced.
    """
    keyed = documents.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_key", F.md5("_text"))
    # Equal texts are repeated as a whole; one of them stands for all against the others.
    copies = materialize(keyed.where(F.octet_length("_text") >= length).groupBy(F.col("_key").alias("key")).agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first")).where("copies > 1"))
    texts = join_summary(keyed.select(F.col("_key").alias("key"), "doc_id", F.col("_text").alias("text")), copies, ["key"], "left")
    found = covered(texts.where("copies is null or doc_id <=> first").select("key", "text"), length, group_rows)
    whole = copies.select("key", F.array(F.struct(F.lit(0).cast("long").alias("begin"), F.lit(2**62).alias("end"))).alias("spans"))
    spans = found.join(copies, "key", "left_anti").union(whole).withColumnRenamed("key", "_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist(), strict=True):
                merged: list[list[int]] = []
                for begin, end in sorted((s["begin"], min(s["end"], len(text))) for s in spans or []):
                    if merged and begin <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([begin, end])
                ends = [0, *(x for span in merged for x in span), len(text)]
                kept.append(b"".join(text[a:z] for a, z in zip(ends[::2], ends[1::2], strict=True)))
                removed.append(len(text) - len(kept[-1]))
                runs.append(len(merged))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.binary()), *(pa.array(x, pa.int64()) for x in ([k + r for k, r in zip(map(len, kept), removed, strict=True)], removed, runs))],
                names=["row", "kept", "n_bytes", "n_removed", "n_spans"])

    others = [c for c in documents.columns if c not in ("kept", "n_bytes", "n_removed", "n_spans")]
    packed = join_summary(keyed.select("_key", F.col("_text").alias("text"), F.struct(*others).alias("row")), spans, ["_key"], "left").select("row", "text", "spans")
    schema = packed.select("row").schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")
    return packed.mapInArrow(lean(cut), schema).select(*[F.col("row").getField(c).alias(c) for c in others], "kept", "n_bytes", "n_removed", "n_spans")


def repeat_digest(documents: DataFrame) -> DataFrame:
    """Per document: what ``remove_repeats`` takes away, and a digest of what it leaves."""
    return remove_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
