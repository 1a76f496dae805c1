"""The functions over a folder of tables, and the whole corpus pipeline, on small and on empty tables."""

import hashlib
import os
import re
import tempfile
import zlib

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from marketlake.llm import queries

WORDS = "river stone cloud paper window garden music winter silver bridge market letter forest candle engine harbor".split()
COLUMNS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(spark):
    """Made-up documents in two languages with copies, a shared passage, insults, an empty and a null text; labels; vectors."""
    rng = np.random.default_rng(4)
    passage = " ".join(f"shared{i}" for i in range(50))
    rows = []
    for i in range(240):
        words = [str(w) for w in rng.choice(WORDS, 60)]
        if i % 3 == 0:
            words = [w[::-1] + "ão" for w in words]
        if i % 8 == 5:
            words[20] = "blorgface"
        text = " ".join(words)
        rows.append([i, text + (" " + passage if i in (11, 22) else ""), "pt" if i % 3 == 0 else "en", ("a", "b", None)[i % 3 % 2 + (i > 200)]])
    rows[31][1:3], rows[41][1], rows[60][1] = rows[30][1:3], "", None
    path = tempfile.mkdtemp(prefix="corpus-")
    docs = spark.createDataFrame([tuple(r) for r in rows], COLUMNS)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i % 8 == 5 and bool(text))) for i, text, _, _ in rows]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    v = rng.standard_normal((205, 8))
    v[3] = v[2] * 2
    spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>").write.parquet(f"{path}/embeddings.parquet")
    return path, rows, v


def _by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def _part(doc_id, parts):
    return zlib.crc32(str(doc_id).encode()) % parts


def test_fingerprints_and_groups(spark, folder):
    path, rows, _ = folder
    got = _by_id(queries.near_copies_of_documents(spark, path))
    for i, text, _, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[j:j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[i].fingerprint == f"{bits:016x}"
    assert got[31].component_id == got[30].component_id == 30 and got[60].component_id == got[41].component_id == 41


def test_scores_learn_without_the_held_out_part(spark, folder):
    path, rows, _ = folder
    toxic, languages = _by_id(queries.toxicity_of_documents(spark, path)), _by_id(queries.languages_of_documents(spark, path))
    for i, text, lang, _ in rows:
        assert toxic[i].held_out == (_part(i, 3) == 1) and toxic[i].predicted == (toxic[i].score >= 0.7) and 0 <= toxic[i].score <= 1
        assert languages[i].held_out == (_part(i, 4) == 2) and 0 <= languages[i].score <= 1
        assert languages[i].lang_pred == (lang if text else "und")
    assert {i for i in toxic if toxic[i].predicted} == {i for i, text, _, _ in rows if text and "blorgface" in text}


def test_token_files_and_packing(spark, folder):
    path, rows, _ = folder
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4") for i, text, _, _ in rows}
    files, start = _by_id(queries.token_file_round_trip(spark, path)), 0
    for i in sorted(ids):
        assert tuple(files[i])[:4] == (i, start, len(ids[i]), zlib.crc32(ids[i].tobytes()))
        start += len(ids[i])
    taken = dict.fromkeys(ids, 0)
    for r in queries.packed_documents(spark, path).collect():
        assert r.ids_crc32 == zlib.crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes()) and r.doc_tokens == len(ids[r.doc_id])
        taken[r.doc_id] += r.length
    assert taken == {i: len(x) for i, x in ids.items()}


def test_mix_reaches_its_targets(spark, folder):
    path, rows, _ = folder
    got = _by_id(queries.mixed_sources(spark, path))
    sizes, taken = {}, {}
    for i, text, _, source in rows:
        assert got[i].size == len((text or "").split()) and 0 <= got[i].taken <= 2 * got[i].size
        sizes[source] = sizes.get(source, 0) + got[i].size
        taken[source] = taken.get(source, 0) + got[i].taken
    targets, open_ = {}, dict(zip(sorted(sizes, key=lambda s: (s is None, s)), (3, 1, 2)))
    while open_:
        rest = 1.5 * sum(sizes.values()) - sum(targets.values())
        share = {s: rest * w / sum(open_.values()) for s, w in open_.items()}
        full = [s for s in open_ if share[s] > 2 * sizes[s]]
        targets.update({s: 2.0 * sizes[s] for s in full} if full else share)
        open_ = {s: w for s, w in open_.items() if full and s not in full}
    for i, _, _, source in rows:
        assert got[i].source_size == sizes[source] and got[i].target == pytest.approx(targets[source])
    assert all(abs(taken[s] - targets[s]) <= 120 for s in sizes)


def test_vectors(spark, folder):
    path, _, v = folder
    whole = np.floor(1024 * v).astype(int)
    scores = whole @ whole.T
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in queries.top_inner_products(spark, path).collect()}
    assert got == {(q, k + 1): (i, -s) for q in (0, 100, 200) for k, (s, i) in enumerate(sorted((-int(scores[q, i]), i) for i in range(205) if i != q)[:10])}
    unit = v / np.linalg.norm(v, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert {r.vec_id: r.n_links for r in queries.near_copies_of_embeddings(spark, path).collect()} == dict(enumerate(links.tolist()))


def test_removed_passages(spark, folder):
    path, rows, _ = folder
    got = _by_id(queries.documents_without_repeats(spark, path))
    copies, shared = (30, 31), (11, 22)
    for i, text, _, _ in rows:
        words = (text or "").split()
        kept = [] if i in copies else [w for w in words if not (i in shared and w.startswith("shared"))]
        assert tuple(got[i])[:4] == (i, len(words), len(words) - len(kept), hashlib.sha256(" ".join(kept).encode()).hexdigest())


def test_pipeline(spark, folder):
    path, rows, _ = folder
    result = corpus_pipeline.run(spark, path)
    pieces = result.collect()
    kept = {r.doc_id for r in pieces}
    assert not kept & {i for i, text, _, _ in rows if text and "blorgface" in text} and 31 not in kept
    sequences = {}
    for r in pieces:
        assert len(r.ids) == 2 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist() and sum(n for _, n in places) <= 2048
    empty = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([], COLUMNS).write.parquet(f"{empty}/documents.parquet")
    spark.read.parquet(f"{path}/labels.parquet").write.parquet(f"{empty}/labels.parquet")
    nothing = corpus_pipeline.run(spark, empty)
    assert nothing.count() == 0 and nothing.columns == result.columns
