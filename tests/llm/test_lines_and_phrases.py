"""Repeated lines, phrases and clusters against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from marketlake.llm import phrases as phrase_module
from marketlake.llm.centroids import clusters, whole_vectors
from marketlake.llm.lines import LAST, BloomFilter, without_repeated_lines
from marketlake.llm.phrases import filter_contents, permuted, phrases, quotient_filter

LOWER = str.maketrans({i: i + 32 for i in range(65, 91)})


def expected_lines(rows, least):
    """Sorted (doc_id, lines, dropped lines, kept text)."""
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    first = defaultdict(lambda: LAST)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first[key(line)], LAST if doc is None else doc)
    found = []
    for doc, text in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(key(x)) < least or first[key(x)] == (LAST if doc is None else doc)]
        found.append((doc, len(own), len(own) - len(kept), "\n".join(kept)))
    return sorted(found, key=repr)


def test_repeated_lines(spark, odd_docs):
    shared = ["A common line.", "  a COMMON line.\t", "short", "ÄÖÜ äöü ÄÖÜ", "äöü äöü äöü", "common\x1cline x", ""]
    random = np.random.default_rng(4)
    made = [(20 + i, "\n".join(shared[j] if j < 7 else f"line {i} {j}" for j in random.integers(0, 12, 9))) for i in range(40)]
    made += [(3, "A common line.\nA common line."), (None, "a common line.\nonly here, without id"), (None, "only here, without id"), (61, "\n"), (61, "\n")]
    docs = odd_docs.select("doc_id", "text", "lang").union(spark.createDataFrame([(*r, "en") for r in made], "doc_id long, text string, lang string"))
    got = sorted(map(tuple, without_repeated_lines(docs, 10).collect()), key=repr)
    assert got == expected_lines([(r.doc_id, r.text) for r in docs.collect()], 10)
    assert any(dropped for _, _, dropped, _ in got)
    assert without_repeated_lines(docs.limit(0), 10).count() == 0


def test_bloom_filter_never_misses():
    members, others = np.random.default_rng(0).integers(0, 2**63, (2, 20_000)).astype(np.uint64)
    own = BloomFilter(len(members))
    own.add(members)
    assert own.has(members).all() and own.has(others).mean() < 0.01
    assert not BloomFilter(0).has(others).any()


def expected_phrases(rows, least, most, within):
    counts, n = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in candidates.items():
            if any(100 * f >= within * a for q, f in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        found += [(lang, i + 1, p.decode(), -a, l, r, n[lang], -score) for i, (score, a, p, l, r) in enumerate(sorted(best)[:most])]
    return sorted(found)


@pytest.mark.parametrize("share_words", [2 << 20, 50])
def test_phrases(spark, odd_docs, monkeypatch, share_words):
    monkeypatch.setattr(phrase_module, "SHARE_WORDS", share_words)
    random = np.random.default_rng(2)
    names = np.array(["the", "of", "São", "paulo", "New", "york", "x.y", "a", "b", "é\x00"])
    made = [(" ".join(names[random.zipf(1.4, 60) % 10]), ["en", "pt", None][i % 3]) for i in range(60)]
    made += [("New York city; new\tyork  CITY\nnew york city", "en")] * 4
    docs = odd_docs.select("text", "lang", "score").union(spark.createDataFrame([(*r, 0.0) for r in made], "text string, lang string, score double"))
    got = sorted(map(tuple, phrases(docs, least=5, most=25, within=50).collect()))
    assert got == expected_phrases([(r.text, r.lang) for r in docs.collect()], 5, 25, 50)
    assert phrases(docs.limit(0)).count() == 0
    assert phrases(docs.where("text is null")).count() == 0


@pytest.mark.parametrize("bits", [1, 13, 21, 32])
def test_quotient_filters_lose_nothing(bits):
    random = np.random.default_rng(bits)
    runs = [random.integers(0, 2**bits, 5000).astype(np.uint64) for _ in range(3)]
    mixed = permuted(runs, bits)
    assert all(int(x.max()) < 2**bits for x in mixed)
    assert all((a == b).all() for a, b in zip(permuted(mixed, bits, back=True), runs))
    width = min(64, 3 * bits)
    keys, counts = np.unique(random.integers(0, 2**width - 1, 5000, dtype=np.uint64), return_counts=True)
    counts = counts * random.integers(1, 3, len(counts)) ** 9
    back = filter_contents(*quotient_filter(keys, counts, width), width)
    assert (back[0] == keys).all() and (back[1] == counts).all()


def expected_clusters(vectors, count, rounds, seed):
    ids, v = [i for i, _ in vectors], np.array([x for _, x in vectors], object)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest())
    centroids = v[order[:count]].copy()

    def assign():
        distance = ((v[:, None] - centroids) ** 2).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        own, _ = assign()
        for c in range(len(centroids)):
            if (own == c).any():
                centroids[c] = v[own == c].sum(axis=0) // int((own == c).sum())
    own, distance = assign()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, distance[own == c].sum(), distance.sum(), digests[c]) for i, c, d in zip(ids, own, distance))


def test_clusters(spark):
    random = np.random.default_rng(7)
    v = random.standard_normal((500, 6)) + 3 * random.integers(0, 3, (500, 1))
    v[100:160], v[200] = v[0], [1e300, -1e300, 1e5, 0, 0, 0]
    rows = [(i, x.tolist()) for i, x in enumerate(v)]
    left_out = [(900, None), (901, [0.0] * 5), (902, [float("nan")] * 6), (903, [1.0, None] + [0.0] * 4), (904, [float("-inf")] * 6), (None, [0.0] * 6), (905, [])]
    found = whole_vectors(spark.createDataFrame(rows + left_out, "vec_id long, embedding array<double>"), size=6, scale=256)
    whole = [(i, [int(np.floor(max(-2**26, min(2**26, 256 * x)))) for x in own]) for i, own in rows]
    assert sorted(map(tuple, found.collect())) == whole
    assert sorted(map(tuple, clusters(found, 12, 4, seed=2).collect())) == expected_clusters(whole, 12, 4, 2)
    assert sorted(map(tuple, clusters(found.where("id < 3"), 12, 4, seed=2).collect())) == expected_clusters(whole[:3], 12, 4, 2)
    assert clusters(found.limit(0), 12, 4, seed=2).count() == 0
