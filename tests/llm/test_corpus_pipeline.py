"""The last stage of the corpus pipeline on small invented documents."""

from collections import Counter

import corpus_pipeline


def test_sequences_hold_the_texts_they_were_packed_from(spark):
    # Made-up texts: repeated and missing ids, odd spaces, none, and exactly or more than the longest sequence.
    rows = [(1, "call <PHONE> now"), (1, "call"), (None, " a\n\nb  "), (None, None), (2, ""), (3, "w " * 4096), (4, " ".join(f"é{i}" for i in range(9000)))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole, pieces = Counter(), []
    for r in corpus_pipeline.pack_sequences(spark, docs, "").collect():
        assert r.used == sum(r.lengths) <= r.capacity
        for i, start, n, text in zip(r.doc_ids, r.starts, r.lengths, r.texts, strict=True):
            assert len(text.split()) in (n, n - 1)
            if i in (3, 4):
                pieces.append((i, start, text))
            else:
                whole[i, text] += 1
    assert whole == Counter((i, t or "") for i, t in rows[:5])
    assert ["".join(t for i, _, t in sorted(pieces) if i == k) for k in (3, 4)] == [rows[5][1], rows[6][1]]
