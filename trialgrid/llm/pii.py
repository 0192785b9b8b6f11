"""Personal data in text: exact base patterns, and identifiers they miss, found by bootstrapping.

The base entities (e-mail addresses, IPv4 addresses, card and phone numbers) are the seeds.  The words
before a seed are a lexical pattern; patterns and the identifier-like strings they introduce form a
graph, which Spark scores in turns: a pattern is trusted as far as its instances are known, an instance as
far as its patterns are trusted.  Strings introduced by trusted patterns are reported with the kind of
the seeds that taught the pattern.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trialgrid.llm.arrays import lean
from trialgrid.operators.joins import join_summary, materialize

KINDS = ("email", "ip", "card", "phone")
# Each pattern can only begin where a match of the plain pattern can begin, so long runs of digits or
# letters are read once.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){12,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
# An identifier-like string, at least six long: groups of digits with spaces or brackets between them, or letters,
# digits and joiners with at least three digits or an underscore.
IDENTIFIER = re.compile(
    r"(?<![A-Za-z0-9])(?:\(?[0-9]{2,12}\)?(?:[ -]\(?[0-9]{2,12}\)?){1,8}"
    r"|(?=[A-Za-z.@-]{0,64}[0-9_])[A-Za-z0-9][A-Za-z0-9._@-]{5,127})(?![A-Za-z0-9])")
LEXEME = re.compile(r"\w+|[^\w\s]")
CONTEXT_CHARS = 48
# Texts whose findings a task holds at a time.
SLICE_ROWS = 500
MENTIONS = "array<struct<kind:int,start:int,end:int,instance:string,patterns:array<string>>>"


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of local part and domain, found from each @ outwards."""
    last = 0
    for m in DOMAIN.finditer(text):
        begin = m.start()
        while begin > last and (text[begin - 1].isascii() and text[begin - 1].isalnum() or text[begin - 1] in "._%+-"):
            begin -= 1
        if begin < m.start():
            last = m.end()
            yield begin, last


def base_entities(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by kind and start; kinds are positions in ``KINDS``."""
    found = [(0, *s) for s in emails(text)] if "@" in text else []
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            found.append((1, *m.span()))
    for m in CARD.finditer(text):
        digits = NOT_DIGIT.sub("", m[0])
        if len(digits) <= 19 and luhn(digits):
            found.append((2, *m.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def contexts(text: str, start: int) -> list[str]:
    """Lexical patterns of what stands before ``start``: its last two and last three words or signs."""
    seen = LEXEME.findall(text[max(0, start - CONTEXT_CHARS):start].lower())[-3:]
    return [" ".join(seen[-n:]) for n in (2, 3) if len(seen) >= n and not any(c.isdigit() for w in seen[-n:] for c in w)]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (batch.slice(at, SLICE_ROWS) for at in range(0, batch.num_rows, SLICE_ROWS))


def find_mentions(batches: Iterator[pa.RecordBatch], keep_text: bool) -> Iterator[pa.RecordBatch]:
    """Per text: base entities, and every pattern-and-instance pair with the instance's place."""
    mention = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()), ("instance", pa.string()), ("patterns", pa.list_(pa.string()))])
    for batch in slices(batches):
        out = []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = base_entities(text)
            rows = [dict(kind=k, start=s, end=e, instance=text[s:e].lower(), patterns=contexts(text, s)) for k, s, e in found]
            taken = sorted((s, e) for _, s, e in found)
            for m in IDENTIFIER.finditer(text):
                if len(m[0]) > 5 and ("_" in m[0] or sum(c.isdigit() for c in m[0]) >= 3) and not any(s < m.end() and m.start() < e for s, e in taken):
                    if ctx := contexts(text, m.start()):
                        rows.append(dict(kind=-1, start=m.start(), end=m.end(), instance=m[0].lower(), patterns=ctx))
            out.append(rows)
        rest = batch if keep_text else batch.drop_columns("text")
        yield rest.append_column("mentions", pa.array(out, pa.list_(mention)))


def trusted_patterns(mentions: DataFrame, turns: int = 3, min_seeds: int = 3, trust: float = 0.8) -> DataFrame:
    """Patterns worth believing: ``pattern``, ``kind`` that most of its instances have, ``score``.

    Edges are distinct (pattern, instance) pairs.  Base entities are believed from the start.  In each turn a
    pattern's score is the mean belief in its instances, counting one unknown instance more than it has, if it has
    ``min_seeds`` that are more likely right than not; and an unknown instance's belief is the chance that at least one
    of its patterns is right.  So what one turn discovers teaches patterns in the next.
    """
    edges = mentions.select(F.explode("patterns").alias("pattern"), "instance", "kind").groupBy("pattern", "instance").agg(F.max("kind").alias("kind"))
    edges = materialize(edges)
    # Patterns with fewer instances can never count.
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_seeds)
    graph = materialize(edges.join(sizes, "pattern"))
    known = graph.where("kind >= 0").withColumn("belief", F.lit(1.0))
    for turn in range(turns):
        by_kind = known.groupBy("pattern", "n", "kind").agg(F.sum("belief").alias("belief"), F.count_if(F.col("belief") > 0.5).alias("seeds"))
        scores = by_kind.groupBy("pattern", "n").agg(
            F.max_by("kind", F.struct("belief", -F.col("kind"))).alias("kind"), F.sum("belief").alias("belief"), F.sum("seeds").alias("seeds"))
        scores = materialize(scores.where(F.col("seeds") >= min_seeds).select("pattern", "kind", (F.col("belief") / (F.col("n") + 1)).alias("score")))
        if turn < turns - 1:
            found = graph.where("kind < 0").drop("kind").join(scores, "pattern").groupBy("instance").agg(
                (1 - F.product(1 - F.col("score"))).alias("belief"), F.max_by("kind", F.struct("score", -F.col("kind"))).alias("kind"))
            known = graph.where("kind >= 0").withColumn("belief", F.lit(1.0)).unionByName(
                graph.where("kind < 0").drop("kind").join(materialize(found), "instance"))
    return scores.where(F.col("score") >= trust)


def find_pii(documents: DataFrame, keep_text: bool = True, turns: int = 3, min_seeds: int = 3, trust: float = 0.8) -> DataFrame:
    """``documents`` with ``base`` and ``spans``: arrays of (kind, start, end) in code points.

    ``base`` holds the base entities by kind and start; ``spans`` adds what trusted patterns find outside
    them.  A null text has no spans.  Columns that already have these names are replaced; ``text`` is
    dropped unless ``keep_text``.
    """
    kept = [c for c in documents.columns if c not in ("base", "spans") and (keep_text or c != "text")]
    rest = F.struct(F.lit(0).alias("_"), *[c for c in kept if c != "text"])
    packed = documents.select("text", rest.alias("row"))
    sent = packed if keep_text else packed.drop("text")
    schema = T.StructType([*sent.schema.fields, T.StructField("mentions", T.DataType.fromDDL(MENTIONS))])
    read = packed.mapInArrow(lean(lambda batches: find_mentions(batches, keep_text)), schema)
    rows = materialize(read.withColumn("row_id", F.monotonically_increasing_id()))
    mentions = rows.select("row_id", F.explode("mentions").alias("m")).select("row_id", "m.*")
    trusted = trusted_patterns(mentions, turns, min_seeds, trust).withColumnRenamed("kind", "taught")
    unknown = mentions.where("kind < 0").withColumn("pattern", F.explode("patterns"))
    best = join_summary(unknown, trusted, ["pattern"]).groupBy("row_id", "start", "end").agg(
        F.max_by("taught", F.struct("score", -F.col("taught"))).alias("kind"))
    added = best.groupBy("row_id").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))
    base = F.transform(F.filter("mentions", lambda m: m["kind"] >= 0), lambda m: F.struct(m["kind"], m["start"], m["end"]))
    spans = F.array_sort(F.concat("base", F.coalesce("added", F.array().cast("array<struct<kind:int,start:int,end:int>>"))))
    out = join_summary(rows.withColumn("base", base), added, ["row_id"], "left").withColumn("spans", spans)
    return out.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in kept], "base", "spans")


def redact(documents: DataFrame) -> DataFrame:
    """``documents`` with every span of personal data replaced by its kind in brackets, as ``[EMAIL]``.

    Spans of different kinds that overlap are replaced together, under the kind of the first.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = []
            for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
                text, spans, out, at = text.as_py(), spans.as_py(), [], 0
                for s in sorted(spans, key=lambda s: (s["start"], -s["end"])):
                    if s["start"] >= at:
                        out += [text[at:s["start"]], f"[{KINDS[s['kind']].upper()}]"]
                    at = max(at, s["end"])
                texts.append("".join([*out, text[at:]]) if out else text)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], names=["row", "text"])

    rest = F.struct(F.lit(0).alias("_"), *[c for c in documents.columns if c != "text"])
    found = find_pii(documents.select("text", rest.alias("row"))).select("row", "text", "spans")
    # Only texts that change go to Python.
    changed = found.where(F.size("spans") > 0)
    done = changed.mapInArrow(lean(pieces), changed.drop("spans").schema)
    return found.where(F.size("spans") == 0).drop("spans").union(done).select(
        *[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in documents.columns])


def spans_text(spans) -> F.Column:
    """``kind:start:end`` of each span, comma-joined."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def number_of(kind: int) -> F.Column:
    """How many base entities are of a kind."""
    return F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")


def pii_digest(documents: DataFrame) -> DataFrame:
    """Per document: number of base entities of each kind, a digest of them, and all spans as text."""
    found = find_pii(documents.select("doc_id", "text"), keep_text=False)
    counts = [number_of(k).alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
