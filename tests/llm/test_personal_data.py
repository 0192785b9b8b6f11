"""Counts, digest and spans of personal data against plain patterns, on invented texts with several kinds."""

import hashlib
import random
import re

from trialgrid.llm import pii

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def is_card(match):
    digits = [int(c) for c in match if c.isdigit()][::-1]
    total = sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])
    return 13 <= len(digits) <= 19 and total % 10 == 0


def plain_spans(text):
    text = text or ""
    checks = [(EMAIL, lambda m: True), (IP, lambda m: all(int(p) <= 255 for p in m.split("."))), (CARD, is_card),
              (PHONE, lambda m: 9 <= sum(c.isdigit() for c in m) <= 15)]
    return [[m.span() for m in pattern.finditer(text) if right(m[0])] for pattern, right in checks]


def test_counts_and_digest_equal_plain_patterns(spark):
    rng = random.Random(6)
    # Made-up identifiers; none belongs to anyone.
    pieces = ["jo.doe@mail.example.com", "a@b.c", "x@y", "10.0.0.1", "300.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "5500000000000004",
              "+49 (30) 123456", "+1 2", "+123456789012345678", "word", "été", "😀", ",", "12", "id 77"]
    texts = [rng.choice([" ", "", "\n"]).join(rng.choices(pieces, k=rng.randint(0, 12))) for _ in range(400)] + [None, "", "7" * 4000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    got = {r.doc_id: r for r in pii.pii_digest(docs).collect()}
    for i, text in enumerate(texts):
        spans = plain_spans(text)
        assert [got[i].n_email, got[i].n_ip, got[i].n_card, got[i].n_phone] == [len(s) for s in spans], text
        written = [f"{kind}:{a}:{b}" for kind, some in zip(pii.KINDS, spans, strict=True) for a, b in some]
        assert got[i].base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(got[i].spans.split(","))


def test_redaction_keeps_other_columns_and_rows(spark):
    docs = spark.createDataFrame([(1, "mail a@b.example now", 5), (1, "mail a@b.example now", 5), (2, None, 6)], "doc_id long, text string, row int")
    docs = docs.withColumnRenamed("doc_id", "spans")
    assert sorted(map(tuple, pii.redact(docs).collect()), key=str) == [(1, "mail [EMAIL] now", 5)] * 2 + [(2, None, 6)]
