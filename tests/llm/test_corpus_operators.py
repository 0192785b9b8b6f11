"""Corpus operators against direct computations on small invented rows, odd ones included."""

import base64
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from trialgrid.llm import (language_model, mixing, near_duplicates, packing, pii, repeated_passages, suffix_sort, top_search,
                           toxicity, vector_duplicates, warc)

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, near and exact copies, shared passages, empty, null and long ones."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    make = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    out = [make(rng.randint(1, 150)) for _ in range(25)]
    base, passage = make(120), make(110)
    for _ in range(8):
        words = base.split()
        words[rng.randrange(120)] = rng.choice(vocabulary)
        out.append(" ".join(words))
    out += [f"{make(20)} {passage} {make(20)}" for _ in range(4)] + [base, base, None, "", " \t\n", "a", "A B c", "x" * 1500, make(3000)]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, ["a", "b", None][i % 3], "clash") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, kept string")


@pytest.mark.parametrize("percent", [75, 50])
def test_near_duplicates_equal_all_pairs(documents, texts, percent):
    sets = {}
    for i, t in texts:
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(documents, percent / 100).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


@pytest.mark.parametrize("values", [2, 60])
def test_merged_lists_find_all_that_agree_often_enough(values):
    signs = np.random.default_rng(4).integers(0, values, (500, near_duplicates.COORDINATES), np.uint32)
    lists, later = near_duplicates.Postings(signs), np.arange(1, 500)
    for matches in (2, 4, 24):
        assert lists.partners(0, later, matches).tolist() == [b for b in later if (signs[0] == signs[b]).sum() >= matches]


def test_agreements_asked_follow_the_similarity():
    assert [near_duplicates.least_matches(s) for s in (1.0, 0.75)] == [48, 22]
    assert near_duplicates.least_matches(0.5) < 12
    with pytest.raises(ValueError, match="too low"):
        near_duplicates.least_matches(0.1)


@pytest.mark.parametrize("group_rows", [1, 20_000])
def test_repeated_passages_equal_a_scan_of_every_stretch(documents, texts, group_rows):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[k:k + 100] for b in data.values() for k in range(len(b) - 99))
    want = {}
    for i, b in data.items():
        gone = np.zeros(len(b), bool)
        for k in range(len(b) - 99):
            gone[k:k + 100] |= seen[b[k:k + 100]] > 1
        want[i] = bytes(np.frombuffer(b, np.uint8)[~gone])
    got = repeated_passages.remove_repeats(documents, length=100, group_rows=group_rows).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want


def test_deep_shallow_order_is_byte_order():
    rng = random.Random(2)
    strings = [b"same" + bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 30))) for _ in range(300)]
    assert [strings[i] for i in suffix_sort.deep_shallow_order(strings, 4)] == sorted(strings)


def test_language_model_sums_to_one_and_scores_every_text(documents, texts):
    rows = {r.doc_id: r for r in language_model.score_texts(documents, toxicity.remainder(7) != 2).collect()}
    assert rows.keys() == {i for i, _ in texts}
    for i, t in texts:
        assert rows[i].n_tokens == len(WORD.findall(t or "")) + 1
        assert rows[i].score < 0 and rows[i].n_known <= rows[i].n_tokens
    spectrum = [5, 3, 2, 1, 1, 1]
    counts = np.repeat(np.arange(1, 7), spectrum)
    model = language_model.Unigrams(int(counts.sum()), len(counts), spectrum)
    assert abs(model.probability(counts).sum() + model.unknown - 1) < 1e-12


def test_personal_data_matches_the_plain_patterns():
    # Made-up addresses and numbers.
    text = "x a.b@c.de, 1.2.3.4 300.1.1.1 card 4111 1111-1111 1111 or +49 (30) 1234567 @no.one 12345678901234567890123 é +1"
    found = [(pii.KINDS[k], text[s:e]) for k, s, e in pii.base_entities(text)]
    assert found == [("email", "a.b@c.de"), ("ip", "1.2.3.4"), ("card", "4111 1111-1111 1111"), ("phone", "+49 (30) 1234567")]


def test_bootstrapping_finds_what_base_patterns_miss(spark):
    # Made-up accounts: seeds after "reach me at" teach the pattern that introduces an unknown handle.
    rows = [(i, f"please reach me at user{i}@mail.example") for i in range(12)] + [(99, "please reach me at user4711_x now"), (100, None)]
    got = {r.doc_id: r for r in pii.pii_digest(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[99].n_email == 0 and got[99].spans == "email:19:29"
    assert got[100].spans == "" and got[0].spans.startswith("email:19:")
    clean = {r.doc_id: r.text for r in pii.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert clean[0] == "please reach me at [EMAIL]" and clean[99] == "please reach me at [EMAIL] now"


def test_mix_meets_targets_and_repeats(documents):
    rows = mixing.mix_by_source(documents).collect()
    assert len(rows) == documents.count() and all(0 <= r.taken <= 2 * r.size for r in rows)
    taken = Counter()
    for r in rows:
        taken[r.source_size, r.target] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert sorted(rows) == sorted(mixing.mix_by_source(documents).collect())


def test_flow_moves_shared_words_where_they_save_repetition():
    # Source 0 owns 10 words and shares 10 with source 1, which has nothing else.
    flow = mixing.min_cost_flow([10, 10], [[0], [0, 1]], {0: 10, 1: 10}, 2)
    assert flow[(0, 0)] == 10 and flow[(1, 1)] == 10


def test_packing_holds_every_piece_once(documents, texts):
    held = Counter()
    for r in packing.pack_documents(documents, (64, 256), share_rows=10).collect():
        assert r.used == sum(r.lengths) <= r.capacity and (r.capacity == 64 or r.used > 64)
        for i, start, n in zip(r.doc_ids, r.starts, r.lengths, strict=True):
            held.update((i, w) for w in range(start, start + n))
    assert held == Counter((i, w) for i, t in texts for w in range(len(WORD.findall(t or "")) + 1))


def test_vector_search_and_duplicates_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(300 + i, (np.array(rows[i % 5][1]) + 0.05 * rng.normal(size=8)).tolist()) for i in range(40)]
    odd = [(900, None), (901, [None] * 8), (902, [float("nan")] * 8), (903, [0.0] * 8), (904, rows[0][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    ids = np.array([i for i, _ in rows + odd[3:]])
    vectors = np.array([v for _, v in rows + odd[3:]])
    whole = np.floor(vectors * 1024).astype(int)
    want = []
    for q in np.flatnonzero(ids % 100 == 0):
        order = [j for j in np.lexsort((ids, -(whole @ whole[q]))) if j != q][:10]
        want += [(ids[q], n + 1, ids[j], whole[j] @ whole[q]) for n, j in enumerate(order)]
    assert sorted(tuple(r) for r in top_search.top_embeddings(table).collect()) == sorted(want)
    norms = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.maximum(norms, 1e-300)[:, None]
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(ids), dtype=bool)
    got = {r.vec_id: r for r in vector_duplicates.vector_duplicate_groups(table).collect()}
    assert {i: got[i].n_links for i in ids} == dict(zip(ids, links.sum(1), strict=True))
    assert all(got[ids[a]].component_id == got[ids[b]].component_id for a, b in zip(*np.nonzero(links), strict=True))
    assert len(got) == len(rows) + 5 and got[900].kept and got[901].n_links == 0


def test_vector_links_are_symmetric_and_few_are_missed(spark):
    # Made-up vectors in 32 dimensions: many groups around common centres, some with near copies.
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 32))
    base = centres[rng.integers(0, 40, 2000)] + 0.8 * rng.normal(size=(2000, 32))
    vectors = np.concatenate([base, base[:700] + 0.2 * rng.normal(size=(700, 32)), base[:100] + 0.25 * rng.normal(size=(100, 32))])
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95) & ~np.eye(len(unit), dtype=bool)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_duplicates.vector_duplicate_groups(table).collect()}
    found = np.array([got[i] for i in range(len(unit))])
    assert (found <= links.sum(1)).all() and found.sum() % 2 == 0
    assert found.sum() >= 0.95 * links.sum() > 0


@pytest.mark.parametrize("options", [{}, {"list_rows": 60}])
def test_no_link_is_lost_in_a_large_group_of_near_copies(spark, options):
    # Made-up vectors: a third of them around one direction, the others anywhere.
    rng = np.random.default_rng(4)
    middle = rng.normal(size=64)
    vectors = np.concatenate([rng.normal(size=(2000, 64)), middle + 0.2 * rng.normal(size=(1000, 64))])
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    links = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    table = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, copies long, vector array<double>")
    got = Counter()
    for r in vector_duplicates.linked_vectors(table, 0.95, **options).collect():
        got[r.vec_id] += r.links
    assert [got[i] for i in range(len(vectors))] == links.sum(1).tolist()


def test_rising_numbers_return_from_their_steps():
    rng = np.random.default_rng(4)
    for width in (4, 6):
        for n in (0, 1, 5000):
            values = np.concatenate([np.sort(rng.integers(0, 256 ** width, n // 2)), rng.integers(0, 256 ** width, n - n // 2)]).astype(np.uint64)
            assert (language_model.unsqueeze_rising(language_model.squeeze_rising(values, width), width) == values).all()


def test_pages_return_from_archives(spark):
    # Made-up pages; one imitates an archive record.
    html = {0: "<p>é</p>", 1: "x", 2: "x", 3: None, 4: "", 5: "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n", 6: "y" * 5000}
    pages = spark.createDataFrame([(i, f"http://site.example/{i}\n", h) for i, h in html.items()], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.archive_pages(spark, pages).collect()}
    for i, h in html.items():
        data = (h or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {2: 1, 4: 3}


def test_toxic_words_are_learnt_and_clean_texts_left_alone(spark):
    # "vilewort" and "meanwort" stand for abuse.
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(400):
        toxic = int(i % 5 == 0)
        rows.append((i, " ".join(rng.sample(words, 30) + ["vilewort", "meanwort"][:1 + i % 2] * toxic), toxic))
    table = spark.createDataFrame([*rows, (1000, None, 0)], "doc_id long, text string, toxic int")
    got = {r.doc_id: r for r in toxicity.toxicity_scores(table.drop("toxic"), table.select("doc_id", "toxic")).collect()}
    assert all(got[i].predicted == toxic for i, _, toxic in rows)
    assert got[1000].predicted == 0 and 0 <= got[1000].score <= 1


@pytest.mark.parametrize("every", [2, 4])
def test_toxic_words_are_learnt_from_few_examples(spark, every):
    # Made-up texts; "vilewort" stands for abuse.
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    rows = [(i, " ".join(rng.sample(words, 10) + ["vilewort"] * (i % every == 0)), int(i % every == 0)) for i in range(40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    index = toxicity.build_index(table.drop("toxic"), table.select("doc_id", "toxic"))
    (bad, _), (good, _) = index.score(["w1 vilewort w2", "w1 w2 w3"], [None, None])
    assert bad > 0.5 > good


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert near_duplicates.near_duplicate_groups(docs).count() == 0
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert language_model.score_texts(docs, toxicity.remainder(7) != 2).count() == 0
    assert packing.pack_documents(docs).count() == 0
    assert mixing.mix_by_source(docs).count() == 0
    assert pii.pii_digest(docs).count() == 0
    assert toxicity.toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert top_search.top_embeddings(vectors).count() == 0
    assert vector_duplicates.vector_duplicate_groups(vectors).count() == 0
    assert warc.archive_pages(spark, spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_compared_blocks_of_vectors_are_not_shuffled(spark):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(200, 8))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    table = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(rows)], "vec_id long, copies long, vector array<double>")
    plan = vector_duplicates.linked_vectors(table, 0.95, list_rows=20)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
