"""Packing documents into training sequences of several permitted lengths by variable-capacity best fit.

A document's length is its words and one end mark.  Longer documents than the longest sequence are cut
into pieces of that length, so every word is packed once.  Only ids and lengths are moved, in shares of
similar size that are packed independently.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialgrid.llm.text import word_count
from trialgrid.operators.joins import join_summary, materialize

# A word with the space after it, and before the first one.
SPACED_WORD = r"(?:^[\x20\x09-\x0D]++)?+[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+"
LENGTHS = (512, 1024, 2048, 4096)
# Pieces packed together; large shares waste less, small ones need less memory.
SHARE_ROWS = 20_000


def sequence_cost(length: int, fixed: float = 64.0, quadratic: float = 1 / 16384) -> float:
    """Cost of training on a sequence: a fixed part, one per position, and attention's squared part."""
    return fixed + length + quadratic * length * length


def fill(room: int, first: int, waiting: dict[int, int], present: int) -> int:
    """Words that a new bin of ``room`` would hold: ``first`` and then always the longest waiting piece that fits.

    ``present`` has bit n set while pieces of length n wait.
    """
    left, taken = room - first, {first: 1}
    while left and (fitting := present & ((2 << left) - 1)):
        n = fitting.bit_length() - 1
        free = waiting[n] - taken.get(n, 0)
        if free > 0:
            number = min(free, left // n)
            taken[n] = taken.get(n, 0) + number
            left -= n * number
        present &= ~(1 << n)
    return room - left


def best_fit(lengths: list[int], capacities: tuple[int, ...]) -> tuple[list[int], list[int]]:
    """(bin of each piece, capacity of each bin); ``lengths`` must be in falling order.

    Each piece goes to the open bin it leaves the least room in.  If none has room, a bin is opened of the size that
    costs least per word it can hold of the pieces still waiting.  In the end each bin shrinks to the smallest
    capacity that holds its contents.
    """
    capacities = tuple(sorted(capacities))
    shrunk = lambda used: next(c for c in capacities if c >= used)
    open_bins: dict[int, list[int]] = {}  # room -> bins
    rooms = 0  # bit r is set while some bin has room r
    waiting, present = Counter(lengths), 0
    for n in waiting:
        present |= 1 << n
    bins, room_of, opened = [], [], []
    for n in lengths:
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            b = open_bins[room].pop()
            if not open_bins[room]:
                rooms &= ~(1 << room)
        else:
            held = {c: fill(c, n, waiting, present) for c in capacities if c >= n}
            size = min(held, key=lambda c: (sequence_cost(shrunk(held[c])) / held[c], c))
            b, room = len(opened), size
            opened.append(size)
            room_of.append(size)
        waiting[n] -= 1
        if not waiting[n]:
            present &= ~(1 << n)
        room -= n
        room_of[b] = room
        bins.append(b)
        if room:
            open_bins.setdefault(room, []).append(b)
            rooms |= 1 << room
    return bins, [shrunk(size - room) for size, room in zip(opened, room_of, strict=True)]


def pack_documents(documents: DataFrame, capacities: tuple[int, ...] = LENGTHS, share_rows: int = SHARE_ROWS) -> DataFrame:
    """Sequences holding every document once: capacity, words used, and the pieces in order.

    ``doc_ids``, ``starts`` and ``lengths`` list the pieces: words ``starts[i]`` to ``starts[i] + lengths[i]``
    of ``doc_ids[i]``, the end mark being the word after the last.  Documents without words have only an
    end mark.  Repeated rows are packed as often as they occur.
    """
    longest = max(capacities)
    sizes = materialize(documents.select("doc_id", (word_count() + 1).alias("n")))
    pieces = sizes.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(longest).cast("long"))))
    pieces = pieces.select("doc_id", "start", F.least(F.lit(longest), F.col("n") - F.col("start")).alias("length"))
    shares = max(1, -(-pieces.count() // share_rows))
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "start", "length"), F.lit(shares)))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        bins, capacity = best_fit(part["length"].tolist(), capacities)
        out = part.assign(bin=bins).groupby("bin").agg(
            doc_ids=("doc_id", list), starts=("start", list), lengths=("length", list), used=("length", "sum"))
        ids = [[None if pd.isna(i) else int(i) for i in x] for x in out["doc_ids"]]
        return out.assign(doc_ids=ids, capacity=capacity, sequence_id=int(part["share"][0]) * 2**32 + out.index)[
            ["sequence_id", "capacity", "used", "doc_ids", "starts", "lengths"]]

    return pieces.groupBy("share").applyInPandas(
        pack, "sequence_id long, capacity int, used long, doc_ids array<long>, starts array<long>, lengths array<long>")


def packed_texts(documents: DataFrame, capacities: tuple[int, ...] = LENGTHS, share_rows: int = SHARE_ROWS) -> DataFrame:
    """``pack_documents`` with ``texts``: what each piece says, as this very row of ``documents`` has it.

    Rows are told apart even if they share an id.  The pieces of a row in order give its text, spaces
    included; a text without words is empty.
    """
    rows = materialize(documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row_id")))
    packed = materialize(pack_documents(rows.select(F.col("row_id").alias("doc_id"), "text"), capacities, share_rows))
    longest = max(capacities)
    cut = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"(?:{SPACED_WORD}){{1,{longest}}}+"), F.lit(0))
    # The end mark can be a piece of its own, after the last word.
    said = rows.select("row_id", "doc_id", F.posexplode(F.concat(cut, F.array(F.lit("")))).alias("_n", "text"))
    said = said.select("row_id", (F.col("_n") * F.lit(longest).cast("long")).alias("start"), "doc_id", "text")
    pieces = packed.select("sequence_id", "capacity", "used", F.posexplode(F.arrays_zip("doc_ids", "starts", "lengths")).alias("place", "piece"))
    pieces = pieces.select("sequence_id", "capacity", "used", "place", F.col("piece.doc_ids").alias("row_id"),
                           F.col("piece.starts").alias("start"), F.col("piece.lengths").alias("length"))
    # Places are small beside texts, which then move once, to their sequence.
    held = join_summary(said, pieces, ["row_id", "start"]).groupBy("sequence_id", "capacity", "used").agg(
        F.sort_array(F.collect_list(F.struct("place", "doc_id", "start", "length", "text"))).alias("held"))
    return held.select("sequence_id", "capacity", "used", F.col("held.doc_id").alias("doc_ids"), F.col("held.start").alias("starts"),
                       F.col("held.length").alias("lengths"), F.col("held.text").alias("texts"))
