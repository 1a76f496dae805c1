"""Near copies of texts and vectors, repeated passages and top products against brute force."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlake.llm import inner_products, passages, simhash, vector_copies
from marketlake.llm.components import components
from marketlake.llm.inner_products import top_products


def groups(n, linked):
    """Smallest reachable position for each of n."""
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for a in range(n):
            for b in range(n):
                if linked(a, b) and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(200, 200), (None, 3), (301, 300), (300, 301)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "x long, y long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(50)}, 300: 300, 301: 300}
    assert components(spark.createDataFrame([], "x long, y long")).count() == 0


def words(text):
    return (text or "").encode().split()


def fingerprint(text, length=3):
    w = words((text or "").translate({i: i + 32 for i in range(65, 91)}))
    h = [xxh64_intdigest(b" ".join(w[i:i + length]), 42) for i in range(max(1, len(w) - length + 1))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def test_simhash_groups(spark, odd_docs):
    base = " ".join(f"word{i}" for i in range(400))
    near = [(100 + i, base.replace(f"word{i * 7}", "changed")) for i in range(12)]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(near, "doc_id long, text string"))
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    prints = [fingerprint(r.text) for r in rows]
    label = groups(len(rows), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_copies(docs).collect()}
    assert got == {r.doc_id: (prints[i], rows[label[i]].doc_id) for i, r in enumerate(rows)}
    kept = {r.doc_id for r in simhash.first_of_each(docs).collect()}
    assert kept == {r.doc_id for i, r in enumerate(rows) if label[i] == i}
    assert simhash.near_copies(docs.limit(0)).count() == 0


def test_fingerprint_pairs_are_not_broadcast(spark, capsys):
    """Small tables grow 20 times before they are joined, so the driver must not gather them."""
    prints = spark.createDataFrame([(0,), (7,), (1 << 40,), (255,)], "f long")
    pairs = simhash.close_pairs(prints)
    assert {tuple(r) for r in pairs.collect()} == {(0, 7), (0, 1 << 40)}
    pairs.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(60)) for x in "abc")
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (None, a), (None, "alone here"), (None, "alone here"), (8, " "), (9, None), (10, "")]
    kept = simhash.first_of_each(spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, _row string")).collect()
    assert {r._row for r in kept} == {"own"}  # a column of the same name as the operator's own stays
    assert Counter((r.doc_id, r.text) for r in kept) == Counter([(1, a), (3, b), (3, c), (None, "alone here"), (8, " ")])


def without_repeats(texts, length):
    lists = [words(t) for t in texts]
    seen = Counter(tuple(w[i:i + length]) for w in lists for i in range(len(w) - length + 1))
    out = []
    for w in lists:
        gone = [False] * len(w)
        for i in range(len(w) - length + 1):
            if seen[tuple(w[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        out.append((len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    return out


def test_repeated_passages(spark, odd_docs):
    random = np.random.default_rng(3)
    shared = [f"p{i}" for i in range(12)]
    made = [" ".join([*map(str, random.integers(0, 9, 30)), *shared[random.integers(0, 3):random.integers(8, 13)], *map(str, random.integers(0, 9, 20))]) for _ in range(60)]
    docs = odd_docs.select("doc_id", "text", "source").where("doc_id <> 7").union(spark.createDataFrame([(50 + i, t, "s") for i, t in enumerate(made)], "doc_id long, text string, source string"))
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    wanted = without_repeats([r.text for r in rows], 6)
    got = sorted(passages.without_repeats(docs, 6).collect(), key=lambda r: r.doc_id)
    assert [(r.n_words, r.n_removed, r.kept) for r in got] == wanted
    cleaned = {r.doc_id: r for r in passages.cleaned(docs, 6).collect()}
    for row, (_, removed, kept) in zip(rows, wanted):
        assert cleaned[row.doc_id].text == (kept if removed else row.text) and cleaned[row.doc_id].source == row.source
    assert passages.without_repeats(docs.limit(0), 6).count() == 0


def test_repeated_passages_in_every_slice(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 500)  # a share of documents takes many slices
    random = np.random.default_rng(5)
    texts = [" ".join([*map(str, random.integers(0, 99, 20)), *[f"p{i % 9}x{j}" for j in range(8)], *map(str, random.integers(0, 99, 10))]) for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = sorted(passages.without_repeats(docs, 6).collect(), key=lambda r: r.doc_id)
    assert [(r.n_words, r.n_removed, r.kept) for r in got] == without_repeats(texts, 6)


def test_repeated_passages_without_distinct_ids(spark):
    passage = " ".join(f"p{i}" for i in range(8))
    texts = [passage + " a b c", "x y " + passage, *[" ".join(f"t{i}w{j}" for j in range(12)) for i in range(6)]]
    for ids in ([None] * 8, [7] * 8):
        docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
        got = passages.without_repeats(docs, 6).collect()
        assert sorted((r.n_words, r.n_removed, r.kept) for r in got) == sorted(without_repeats(texts, 6))
        assert [r.doc_id for r in got] == ids


def test_automaton_statistics():
    machine = passages.Automaton([[1, 2, 3, 4], [2, 3, 5], [7]])
    assert machine.statistics([2, 3, 4, 5, 2, 3, 5, 7, 1, 2, 3, 5]).tolist() == [1, 2, 3, 1, 1, 2, 3, 1, 1, 2, 3, 3]


@pytest.fixture(scope="module")
def vector_rows(spark):
    random = np.random.default_rng(0)
    v = random.standard_normal((400, 8))
    v[50:120] = v[0] + 0.12 * random.standard_normal((70, 8))
    v[130:140] = v[3]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [1.0, None] + [0.0] * 6), (404, [float("inf")] * 8), (405, [])]
    return v, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_linked_vectors(vector_rows):
    v, rows = vector_rows
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    label = groups(len(v), lambda a, b: near[a, b])
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_copies.near_copies(rows, cosine=0.95).collect()}
    assert len(got) == rows.count() and all(got[i] == (0, i, True) for i in range(400, 406))
    found, wanted = sum(got[i][0] for i in range(400)), int(near.sum())
    assert wanted * 0.99 <= found <= wanted
    assert [got[i][1] for i in range(400)] == label
    empty = rows.limit(0)
    assert vector_copies.near_copies(empty).count() == 0


def test_vectors_of_every_size_and_length(spark):
    """Made-up vectors: tiny, huge, of a rarer length, and repeated rows."""
    v = np.random.default_rng(2).standard_normal((30, 6))
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    rows += [(100, (v[3] * 1e-200).tolist()), (101, (v[3] * 1e200).tolist()), (102, (v[3] * 5).tolist()), (103, (v[4] * 1e-310).tolist())]
    rows += [(110, [1.0, 2.0]), (111, [2.0, 4.0]), (112, [-1.0, 2.0]), (113, [1.0]), (5, rows[5][1]), (5, rows[5][1]), (None, rows[6][1]), (120, [5e-324] * 6), (121, [1.7e308] * 6)]
    got = Counter(map(tuple, vector_copies.near_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()))
    wanted = Counter({(i, 0, i, True): 1 for i in range(30) if i not in (3, 4, 5)})
    wanted += Counter([(3, 3, 3, True), *((i, 3, 3, False) for i in (100, 101, 102)), (4, 1, 4, True), (103, 1, 4, False), (110, 1, 110, True), (111, 1, 110, False),
                       (112, 0, 112, True), (113, 0, 113, True), (None, 0, None, True), (120, 1, 120, True), (121, 1, 120, False)])
    wanted += Counter({(5, 2, 5, True): 3})
    assert got == wanted


def test_codes_bound_the_error_of_a_cosine():
    v = vector_copies._unit(np.random.default_rng(3).standard_normal((200, 16)) ** 3)
    codes, scales = vector_copies.coded(v)
    back = codes * scales[:, :1]
    assert (np.abs(back @ back.T - v @ v.T) <= 1.001 * (scales[:, 1:] + scales[:, 1])).all() and scales[:, 1].max() < 1e-4


def test_top_products_with_ties(spark):
    v = np.random.default_rng(1).integers(-3, 4, (300, 6))
    rows = spark.createDataFrame([(i, x.astype(float).tolist()) for i, x in enumerate(v)], "id long, v array<double>")
    got = {}
    for r in top_products(rows.where("id % 20 = 0"), rows, k=7).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    for q in range(0, 300, 20):
        best = sorted((-int(v[q] @ v[i]), i) for i in range(300) if i != q)[:7]
        assert got[q] == [(k + 1, i, -s) for k, (s, i) in enumerate(best)]
    twice = rows.union(rows.where("id < 40"))
    assert {(r.query_id, r.rank): r.vec_id for r in top_products(twice.where("id % 20 = 0"), twice, k=7).collect()} == {
        (q, rank): i for q, best in got.items() for rank, i, _ in best}
    assert top_products(rows.limit(0), rows.limit(0)).count() == 0
    assert top_products(rows.where("id = 0"), rows.where("id < 3"), k=7).count() == 2


def test_packed_queries_are_not_broadcast(spark, capsys):
    """Queries are repeated for each group of vectors, so the driver must not gather them."""
    rows = spark.createDataFrame([(i, [float(i), 1.0], float(i)) for i in range(5)], "id long, v array<double>, length double")
    shared = spark.sparkContext.broadcast(np.eye(2))
    found = inner_products._searched(rows.select("id", "v", F.lit(float("-inf")).alias("floor")), rows, shared, k=2)
    assert {r.vec_id for r in found.where("query_id = 4").collect()} >= {2, 3}
    found.explain()
    assert "SortMergeJoin" in (plan := capsys.readouterr().out) and "Broadcast" not in plan


def test_top_products_of_long_and_short_vectors(spark):
    """Lengths far apart end queries early; products beyond 2**53 stay exact."""
    rng = np.random.default_rng(5)
    v = (rng.integers(-9, 10, (1500, 5)) * 10.0 ** rng.integers(0, 8, (1500, 1))).astype(np.int64)
    v[7] = 0
    rows = spark.createDataFrame([(i, x.astype(float).tolist()) for i, x in enumerate(v)], "id long, v array<double>")
    got = {}
    for r in top_products(rows.where("id % 50 = 7"), rows, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = v @ v.T
    for q in range(7, 1500, 50):
        assert got[q] == [(i, s) for s, i in sorted((-int(scores[q, i]), i) for i in range(1500) if i != q)[:10] for s in [-s]]
