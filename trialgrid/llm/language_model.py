"""A Katz backoff model of a corpus, of any order, and the probability it gives to every text.

Texts are read in batches of over a million tokens.  Each batch sends its distinct words, then its distinct
word pairs, then its longer runs up to the model's order, to the parts of the count tables that own them, and
gets back what those parts know from all batches.  So every count is exact, no table is held in one place, and
a frequent run travels once per batch, however often it occurs.  Runs that begin with a very frequent
context are spread over several parts.

A word has the discounted share of its context's followers if it was seen there; else its probability after
the context without its first word, times the weight that makes all words sum to one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialgrid.llm import tokens
from trialgrid.llm.arrays import lean, lean_group, squeeze, squeeze_rising, unsqueeze, unsqueeze_rising
from trialgrid.llm.blocks import rows_of
from trialgrid.operators.joins import materialize

BATCH_TOKENS = 1_200_000
PART_ENTRIES = 1_500_000
# Word replies up to this many bytes are sent to every task; larger ones, and the always larger
# replies on longer runs, meet their batches in a shuffle.
BROADCAST_BYTES = 64_000_000
# Counts up to this one are discounted.
RELIABLE = 5
END = np.uint64(0x454E44)


def discounts(spectrum: list[int]) -> np.ndarray:
    """Katz's Good-Turing factors for counts 0 .. RELIABLE + 1, given how many entries have counts 1, 2, ...

    Counts above ``RELIABLE`` keep their value.  Where too few entries make a factor senseless, half a
    count is taken off instead.
    """
    n = [0, *spectrum]
    out = np.ones(RELIABLE + 2)
    excess = (RELIABLE + 1) * n[RELIABLE + 1] / n[1] if n[1] else 1.0
    for r in range(1, RELIABLE + 1):
        found = ((r + 1) * n[r + 1] / (r * n[r]) - excess) / (1 - excess) if n[r] and excess < 1 else 0.0
        out[r] = found if 0 < found < 1 else 1 - 0.5 / r
    return out


class Unigrams:
    """Word probabilities; what discounting frees belongs to the unknown word."""

    def __init__(self, total: int, distinct: int, spectrum: list[int]):
        self.total, self.distinct, self.factor = total, distinct, discounts(spectrum)
        kept = sum((self.factor[r] - 1) * r * spectrum[r - 1] for r in range(1, RELIABLE + 1)) + total
        self.scale = 1 / (total + 1) if kept == total else 1 / max(total, 1)
        self.unknown = 1 - kept * self.scale

    def probability(self, counts: np.ndarray) -> np.ndarray:
        known = counts * self.factor[np.minimum(counts, RELIABLE + 1)] * self.scale
        return np.where(counts > 0, known, self.unknown)


def read_batches(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text, learn) as batches: their ids, and tokens as numbers of a batch vocabulary."""
    def batch_of(parts: list[tuple]) -> dict:
        ids, learn, counts, hashes = (np.concatenate(x) for x in zip(*parts, strict=True))
        ends = np.cumsum(counts + 1)
        stream = np.full(ends[-1], END)
        stream[np.delete(np.arange(ends[-1]), ends - 1)] = hashes
        vocabulary, codes = np.unique(stream, return_inverse=True)
        seen = np.bincount(codes, np.repeat(learn, counts + 1), len(vocabulary)).astype(np.int64)
        return {"batch": int(np.random.default_rng().integers(2**62)), "ids": squeeze(ids), "learn": squeeze(learn), "lengths": squeeze(counts + 1),
                "vocabulary": vocabulary.tobytes(), "codes": squeeze(codes.astype(np.int32)), "seen": squeeze(seen)}

    def read(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for b in arrow:
            ids, learn = b.column("doc_id").to_numpy(zero_copy_only=False), b.column("learn").to_numpy(zero_copy_only=False).astype(np.int8)
            for row, data, offsets in tokens.text_chunks(b.column("text")):
                hashes, counts = tokens.words(data, offsets)
                parts.append((ids[row:row + len(counts)], learn[row:row + len(counts)], counts, hashes))
                held += len(hashes) + len(counts)
                if held >= BATCH_TOKENS:
                    yield pa.RecordBatch.from_pylist([batch_of(parts)])
                    parts, held = [], 0
        if held:
            yield pa.RecordBatch.from_pylist([batch_of(parts)])

    return documents.mapInArrow(
        lean(read), "batch long, ids binary, learn binary, lengths binary, vocabulary binary, codes binary, seen binary")


def owners(hashes: np.ndarray, parts: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def spectrum(counts: np.ndarray) -> list[int]:
    """Total, number of entries, and how many of them have counts 1 .. RELIABLE + 1."""
    seen = counts[counts > 0]
    return [int(seen.sum()), len(seen), *np.bincount(np.minimum(seen, RELIABLE + 2), minlength=RELIABLE + 3)[1:RELIABLE + 2].tolist()]


def totals(table: DataFrame) -> list[int]:
    """Sum of the parts' spectra."""
    row = table.where("batch is null").agg(*[F.sum(F.col("spectrum")[i]) for i in range(RELIABLE + 3)]).first()
    return [int(x or 0) for x in row]


def with_replies(batches: DataFrame, table: DataFrame, name: str, broadcast_bytes: int = 0) -> DataFrame:
    """``batches`` with the answers of all parts of ``table`` to each, in an array ordered by part."""
    answers = table.where("batch is not null")
    size = answers.agg(F.sum(F.length("reply"))).first()[0] or 0
    own = answers.groupBy("batch").agg(F.sort_array(F.collect_list(F.struct("part", "reply"))).alias(name))
    return batches.join(F.broadcast(own) if size <= broadcast_bytes else own.hint("merge"), "batch")


def count_words(batches: DataFrame, parts: int) -> DataFrame:
    """Counts of each batch's words over all batches, by part of the word table."""
    def ask(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(arrow):
            words, seen = np.frombuffer(row["vocabulary"], np.uint64), unsqueeze(row["seen"])
            cuts = np.searchsorted(owners(words, parts), np.arange(parts + 1))
            out = [(p, a, z) for p, (a, z) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if a < z]
            yield pa.RecordBatch.from_pydict({
                "part": [p for p, _, _ in out], "batch": [row["batch"]] * len(out),
                "words": [words[a:z].tobytes() for _, a, z in out], "seen": [squeeze(seen[a:z]) for _, a, z in out]})

    def answer(table: pa.Table) -> pa.Table:
        words = [np.frombuffer(x, np.uint64) for x in table.column("words").to_pylist()]
        seen = np.concatenate([unsqueeze(x) for x in table.column("seen").to_pylist()])
        _, place = np.unique(np.concatenate(words), return_inverse=True)
        counts = np.bincount(place, seen).astype(np.int64)
        replies = [squeeze(x) for x in np.split(counts[place], np.cumsum([len(w) for w in words])[:-1])]
        part = table.column("part")[0].as_py()
        return pa.table({"batch": pa.array([*table.column("batch").to_pylist(), None], pa.int64()), "part": pa.array([part] * (len(words) + 1), pa.int64()),
                         "reply": pa.array([*replies, None], pa.binary()),
                         "spectrum": pa.array([*[None] * len(words), spectrum(counts)], pa.list_(pa.int64()))})

    asked = batches.select("batch", "vocabulary", "seen").mapInArrow(lean(ask), "part long, batch long, words binary, seen binary")
    return asked.groupBy("part").applyInArrow(lean_group(answer), REPLY)


REPLY = "batch long, part long, reply binary, spectrum array<long>"


class Batch:
    """A batch of texts: the run of words that ends at each token, and the token's probability so far."""

    def __init__(self, row: dict, unigrams: Unigrams):
        self.words = np.frombuffer(row["vocabulary"], np.uint64)
        self.word_counts = np.concatenate([unsqueeze(r["reply"]) for r in row["word_replies"]])
        self.lengths, self.learn = unsqueeze(row["lengths"]), unsqueeze(row["learn"], np.int8)
        self.codes = unsqueeze(row["codes"], np.int32)
        self.begins = np.cumsum(self.lengths) - self.lengths
        # Of the distinct runs of the length reached: hash and count; and which one ends at each token.
        self.names, self.counts, self.place = self.words, self.word_counts, self.codes
        self.chance = unigrams.probability(self.word_counts)[self.codes]

    def take(self, runs: Runs, replies: list[dict], factor: np.ndarray) -> None:
        """Go on to longer ``runs`` with what the parts know of them."""
        parts = [unpacked(r["reply"]) for r in replies]
        counts = np.zeros(len(runs.first), np.int64)
        if parts:
            counts[runs.order] = np.concatenate([unsqueeze(x[0]) for x in parts])
        asked = runs.asked[runs.context_order]
        summed = lambda at, kind: np.bincount(asked, np.concatenate([unsqueeze(x[at], kind) for x in parts]), len(self.names)) if parts else np.zeros(len(self.names))
        # What discounts leave of a context's followers; a context without rare followers keeps one count free.
        kept = self.counts + sum((factor[r] - 1) * r * summed(r, np.int64) for r in range(1, RELIABLE + 1))
        full = self.counts + (kept == self.counts)
        backoff = np.where(self.counts > 0, (1 - kept / np.maximum(full, 1)) / (1 - summed(-1, np.float64)), 1.0)
        direct = factor[np.minimum(counts, RELIABLE + 1)] * counts / np.maximum(full, 1)[runs.first]
        del parts, asked
        at, met = runs.tokens, counts > 0
        self.chance[at] *= np.where(met, 0, backoff[runs.first])[runs.place]
        self.chance[at] += np.where(met, direct, 0)[runs.place]
        self.names = tokens.mix(self.names[runs.first] + tokens.mix(self.words[runs.second]))
        self.counts, self.place = counts, np.full(len(self.codes), -1, np.int32)
        self.place[at] = runs.place


class Runs:
    """The distinct runs of ``length`` words of a batch, dealt to the parts that own them in an order any task can repeat.

    A run is its context, which is the run before without its last word, and that word.  The first token of a text
    follows an end mark and nothing longer.
    """

    def __init__(self, batch: Batch, length: int, total: int, parts: int):
        context = np.roll(batch.place, 1)
        self.tokens = slice(None)
        if length > 2:
            context[batch.begins] = -1
            self.tokens = np.flatnonzero(context >= 0).astype(np.int32)
        size = len(batch.words)
        keys = context[self.tokens].astype(np.int64)
        del context
        keys *= size
        keys += batch.codes[self.tokens]
        keys, place = np.unique(keys, return_inverse=True)
        self.place = place.astype(np.int32)
        del place
        self.first, self.second = (keys // size).astype(np.int32), (keys % size).astype(np.int32)
        del keys
        # The more frequent a context, the more parts share its runs.
        shares = 1 + batch.counts * 500 // max(total, 1)
        self.asked = np.repeat(np.arange(len(shares), dtype=np.int32), shares)
        begins = np.cumsum(shares) - shares
        turn = np.arange(len(self.asked)) - np.repeat(begins, shares)
        self.shares = tokens.mix(batch.names[self.asked] + turn.astype(np.uint64))
        owner = owners(self.shares, parts).astype(np.int32)
        slot = (begins[self.first] + (batch.words[self.second] % shares[self.first].astype(np.uint64)).astype(np.int64)).astype(np.int32)
        self.context_order = np.argsort(owner, kind="stable").astype(np.int32)
        self.context_cuts = np.searchsorted(owner[self.context_order], np.arange(parts + 1))
        owned = owner[slot]
        self.order = np.argsort(owned, kind="stable").astype(np.int32)
        self.cuts = np.searchsorted(owned[self.order], np.arange(parts + 1))
        position = np.empty(len(owner), np.int32)
        position[self.context_order] = np.arange(len(owner), dtype=np.int32)
        self.within = position[slot]


class Model:
    """What tasks need to know of the levels counted so far: word probabilities, discounts and numbers of parts."""

    def __init__(self, unigrams: Unigrams):
        self.unigrams, self.factors, self.parts = unigrams, {}, {}

    def read(self, row: dict) -> Batch:
        batch = Batch(row, self.unigrams)
        for length, factor in self.factors.items():
            batch.take(self.runs(batch, length), row.pop(f"replies_{length}"), factor)
        return batch

    def runs(self, batch: Batch, length: int) -> Runs:
        return Runs(batch, length, self.unigrams.total, self.parts[length])


def count_runs(batches: DataFrame, model: Model, length: int) -> DataFrame:
    """Counts of each batch's runs of ``length`` words over all batches, and what backoff weights need about their contexts.

    With each run travels how likely its last word is after the shorter context: for pairs the word's count,
    which tells it and packs better.
    """
    def ask(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(arrow):
            batch = model.read(row)
            runs = model.runs(batch, length)
            learnt = np.repeat(batch.learn, batch.lengths)[runs.tokens]
            seen = np.bincount(runs.place, learnt, len(runs.first)).astype(np.int64)
            if length == 2:
                lower = batch.word_counts[runs.second]
            else:
                lower = np.empty(len(runs.first))
                lower[runs.place] = batch.chance[runs.tokens]
            # Runs are in order of their words, so followers of one context rise; 48 bits tell them apart.
            followers, number = batch.words >> np.uint64(16), row["batch"]
            del batch, learnt, row
            for part in range(model.parts[length]):
                c, o = runs.context_order[runs.context_cuts[part]:runs.context_cuts[part + 1]], runs.order[runs.cuts[part]:runs.cuts[part + 1]]
                if len(c):
                    yield pa.RecordBatch.from_pydict({
                        "part": [part], "batch": [number], "contexts": [runs.shares[c].tobytes()],
                        "followers": [squeeze_rising(followers[runs.second[o]], 6)],
                        "first": [squeeze_rising(runs.within[o] - runs.context_cuts[part], 4)],
                        "lower": [squeeze(lower[o])], "seen": [squeeze(seen[o])]})

    def answer(table: pa.Table) -> pa.Table:
        column = lambda name, read: [read(x) for x in table.column(name).to_pylist()]
        contexts = column("contexts", lambda x: np.frombuffer(x, np.uint64))
        known, context_place = np.unique(np.concatenate(contexts), return_inverse=True)
        context_place = context_place.astype(np.int32)
        context_ends = np.cumsum([len(x) for x in contexts])
        firsts = [context_place[e - len(c):e][f.astype(np.int32)] for f, e, c in zip(
            column("first", lambda x: unsqueeze_rising(x, 4)), context_ends, contexts, strict=True)]
        names = [known[f] + tokens.mix(s) for f, s in zip(firsts, column("followers", lambda x: unsqueeze_rising(x, 6)), strict=True)]
        ends = np.cumsum([len(x) for x in names])
        names = np.concatenate(names)
        distinct, place = np.unique(names, return_inverse=True)
        place, entries = place.astype(np.int32), len(distinct)
        del names, distinct
        counts = np.bincount(place, np.concatenate(column("seen", unsqueeze)), entries).astype(np.int64)
        first = np.empty(entries, np.int32)
        first[place] = np.concatenate(firsts)
        del firsts
        lower = np.empty(entries, np.int64 if length == 2 else np.float64)
        lower[place] = np.concatenate(column("lower", lambda x: unsqueeze(x, lower.dtype)))
        met = counts > 0
        # Per context: followers seen 1 .. RELIABLE times, and the followers' probability after the shorter context.
        about = [np.bincount(first[counts == r], minlength=len(known)).astype(np.int64) for r in range(1, RELIABLE + 1)]
        mass = np.bincount(first[met], model.unigrams.probability(lower[met]) if length == 2 else lower[met], len(known))
        del first, lower, met
        replies = []
        for b, c in enumerate(contexts):
            at, own = context_place[context_ends[b] - len(c):context_ends[b]], place[ends[b - 1] if b else 0:ends[b]]
            blobs = [squeeze(counts[own]), *[squeeze(a[at]) for a in about], squeeze(mass[at])]
            replies.append(b"".join(len(x).to_bytes(8, "little") + x for x in blobs))
        part = table.column("part")[0].as_py()
        return pa.table({"batch": pa.array([*table.column("batch").to_pylist(), None], pa.int64()), "part": pa.array([part] * (len(contexts) + 1), pa.int64()),
                         "reply": pa.array([*replies, None], pa.binary()),
                         "spectrum": pa.array([*[None] * len(contexts), spectrum(counts)], pa.list_(pa.int64()))})

    asked = batches.mapInArrow(lean(ask), "part long, batch long, contexts binary, followers binary, first binary, lower binary, seen binary")
    return asked.groupBy("part").applyInArrow(lean_group(answer), REPLY)


def unpacked(reply: bytes) -> list[bytes]:
    out, at = [], 0
    while at < len(reply):
        n = int.from_bytes(reply[at:at + 8], "little")
        out.append(reply[at + 8:at + 8 + n])
        at += 8 + n
    return out


def score_texts(documents: DataFrame, learn: Column, order: int = 2) -> DataFrame:
    """log10 probability of every text of ``documents`` (doc_id, text) under a model of those that ``learn`` picks.

    ``order`` is the longest run of words counted: 3 judges a word by the two before it.  Each step beyond pairs moves
    about as much data again as all steps before.  ``base_score`` is that of single words with one added to
    every count.  Words are separated by white space, A-Z count as a-z, and every text ends in an end mark, so a
    null or empty text is one token.  A very long text makes a batch of its own, which one task must hold.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    # Ids are only carried along; a null one travels as the smallest long.
    rows = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(-2**63)))
    batches = materialize(read_batches(rows))
    entries = batches.agg(F.sum(F.length("vocabulary") / 8)).first()[0] or 0
    words = materialize(count_words(batches, int(1 + entries // PART_ENTRIES)))
    total, distinct, *seen = totals(words)
    model = Model(Unigrams(total, distinct, seen))
    known = with_replies(batches.drop("seen"), words, "word_replies", BROADCAST_BYTES)
    tokens_read = batches.agg(F.sum(F.length("codes"))).first()[0] or 0
    for length in range(2, order + 1):
        model.parts[length] = int(1 + tokens_read // (4 * PART_ENTRIES))
        runs = materialize(count_runs(known, model, length))
        model.factors[length] = discounts(totals(runs)[2:])
        known = with_replies(known, runs, f"replies_{length}")
        if length < order:
            known = materialize(known)

    def score(arrow: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(arrow):
            batch = model.read(row)
            per_text = lambda values: np.add.reduceat(values, batch.begins)
            base = np.log10((batch.word_counts + 1) / (total + distinct + 1))
            yield pa.RecordBatch.from_pydict({
                "doc_id": unsqueeze(row["ids"]), "learn": batch.learn.astype(bool), "n_tokens": batch.lengths,
                "n_known": per_text((batch.word_counts > 0)[batch.codes].astype(np.int64)), "base_score": per_text(base[batch.codes]),
                "score": per_text(np.log10(batch.chance))})

    scored = known.mapInArrow(lean(score), "doc_id long, learn boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select(F.nullif("doc_id", F.lit(-2**63)).alias("doc_id"), (~F.col("learn")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
