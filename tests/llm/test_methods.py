"""What the methods of the corpus operators add beyond their plainest use, on small invented inputs."""

import gzip

from pyspark.sql import functions as F

from trialgrid.llm import mixing, packing, pii, warc


def _record(kind, uri, payload, colon=": ", upper=False):
    headers = {"WARC-Type": kind, "WARC-Target-URI": uri, "WARC-Date": "2024-01-01T00:00:00Z", "Content-Length": str(len(payload))}
    lines = [f"{k.upper() if upper else k.lower()}{colon}{v}" for k, v in headers.items()]
    return "\r\n".join(["WARC/1.0", *lines]).encode() + b"\r\n\r\n" + payload + b"\r\n\r\n"


def test_archives_of_other_writers_are_read(spark, tmp_path):
    big = bytes(range(256)) * 40_000
    records = [_record("request", "u:1", b"ask"), _record("response", "u:2", big, ":"), _record("response", "u:3", b"", upper=True), _record("metadata", "u:4", b"m")]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    rows = warc.read_warc(spark, f"file://{tmp_path}", ["record_type", "target_uri", "payload"])
    want = [("metadata", "u:4", b"m"), ("request", "u:1", b"ask"), ("response", "u:2", big), ("response", "u:3", b"")]
    assert sorted((r.record_type, r.target_uri, bytes(r.payload)) for r in rows.collect()) == sorted(want * 2)
    assert rows.where("record_type = 'metadata'").count() == 2


def test_unwanted_payloads_are_not_read(tmp_path):
    path = tmp_path / "a.warc"
    path.write_bytes(_record("response", "u:1", b"x" * 1_000_000) + _record("metadata", "u:2", b"m"))
    places = []

    class Watched:
        def read_at(self, length, at):
            places.append((at, length))
            return path.read_bytes()[at:at + length]

    reader = warc.WarcReader(spark_schema("record_type string, payload binary"), {"path": str(tmp_path)})
    reader.wanted = {"record_type": {"metadata"}}
    assert [row["payload"] for row, _ in reader.records(Watched())] == [b"m"]
    assert sum(length for _, length in places) < 20_000


def spark_schema(text):
    from pyspark.sql.types import BinaryType, StringType, StructField, StructType
    kinds = {"string": StringType(), "binary": BinaryType()}
    return StructType([StructField(n, kinds[k]) for n, k in (c.split() for c in text.split(", "))])


def test_bins_are_as_long_as_the_waiting_pieces_need():
    sizes = (512, 1024, 2048, 4096)
    # Three pieces of 600 share 2,048 places better than each fills 1,024.
    bins, capacities = packing.best_fit([600] * 9, sizes)
    assert capacities == [2048] * 3 and sorted(bins) == [0, 0, 0, 1, 1, 1, 2, 2, 2]
    assert packing.best_fit([600, 400, 24], sizes) == ([0, 0, 0], [1024])
    assert packing.best_fit([4096, 1], sizes) == ([0, 1], [4096, 512]) and packing.best_fit([], sizes) == ([], [])


def test_shared_documents_fill_the_source_that_has_nothing_else(spark):
    rows = [(i, "w " * 10, ["a"] if i < 10 else ["b", "a", "b"]) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found_in array<string>")
    # Both sources are to give 100 words: a has 200, b only the 100 that it shares with a.
    got = mixing.mix_by_source(docs, (1, 1), 1.0, sources=F.col("found_in")).collect()
    assert [(r.size, r.taken, r.target) for r in got] == [(10, 10, 100.0)] * 20
    odd = spark.createDataFrame([(1, "a b", []), (1, "a b", None), (2, None, [None]), (3, "c", ["x"])], docs.schema)
    assert sorted((r.doc_id, r.size, r.source_size) for r in mixing.mix_by_source(odd, sources=F.col("found_in")).collect()) == [(1, 2, 4), (1, 2, 4), (2, 0, 4), (3, 1, 1)]


def test_discovered_identifiers_teach_new_patterns(spark):
    # Made-up people: addresses teach "reach me at", which introduces handles, which teach "my handle is".
    texts = [f"please reach me at user{i}@mail.example" for i in range(60)] + [f"please reach me at jo_{c}doe" for c in "abcdefgh"]
    texts += [f"well, my handle is jo_{c}doe" for c in "abcdefgh"] + ["well, my handle is sam_the_cat", "some other words precede sam_the_dog"]
    texts += ["please reach me at (030) 123 4567 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert got[76] == "well, my handle is [EMAIL]" and got[77] == texts[77] and got[78] == "please reach me at [EMAIL] today"
