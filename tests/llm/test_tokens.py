"""Token counts, token files and packing against the tokenizers library itself."""

import os
import tempfile

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlake.llm import packing, storage, token_files
from marketlake.llm.token_counts import TokenCounter, count_tokens
from marketlake.llm.tokens import PieceTokens

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def expected(path, text):
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_equal_the_library(tokenizers, name):
    path = os.path.join(tokenizers, name)
    library, pieces, counter = Tokenizer.from_file(path), PieceTokens(path), TokenCounter(path)
    piece = st.sampled_from(["word", "Été", " ", "  ", "\n", "\t", ".", "'s", "don't", "12", "á", "\xa0", "İ", "—", "<|endoftext|>", "x.y", "日本", "\x1c", "!?"])

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.one_of(piece, st.text(max_size=4)), max_size=12).map("".join))
    def check(text):
        wanted = library.encode(text, add_special_tokens=False).ids
        ids, starts = pieces.ids(pa.array([None, text, ""], pa.string()))
        assert ids.tolist() == wanted and starts.tolist() == [0, 0, len(wanted), len(wanted)]
        assert counter.texts(pa.array([text], pa.string())).tolist() == [len(wanted)]

    check()


def test_counts_of_odd_documents(odd_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(odd_docs, path, 100).collect()}
    for row in odd_docs.collect():
        n = len(expected(path, row.text))
        assert got[row.doc_id] == (len((row.text or "").encode()), n, n > 100)
    assert count_tokens(odd_docs.limit(0), path).count() == 0


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_rank_code_round_trip(ranks):
    control, data = token_files.pack_ranks(np.array(ranks, np.uint32))
    assert token_files.unpack_ranks(control, data, len(ranks)).tolist() == ranks


def test_token_files_round_trip(spark, odd_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    for docs in (odd_docs, odd_docs.limit(0)):
        folder = tempfile.mkdtemp(prefix="tokens-") + "/out"
        token_files.write_token_files(docs, folder, path, end_id=1)
        start = 0
        rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.doc_id)
        assert len(rows) == docs.count()
        for row, doc in zip(rows, sorted(docs.collect(), key=lambda r: r.doc_id)):
            ids = np.frombuffer(row.ids, "<u4").tolist()
            assert ids == [*expected(path, doc.text), 1] and (row.start, row.n_tokens) == (start, len(ids))
            start += len(ids)


def test_packing_uses_every_piece_once(odd_docs, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    docs = odd_docs.union(odd_docs.where("doc_id = 9"))  # a repeated row
    rows = packing.pack(packing.token_pieces(docs, path, 64, 1), 64).collect()
    whole = {r.doc_id: [*expected(path, r.text), 1] for r in docs.collect()}
    assert sum(r.length for r in rows) == sum(len(whole[r.doc_id]) for r in docs.collect())
    sequences = {}
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == whole[r.doc_id][r.start:r.start + r.length]
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
        assert sum(n for _, n in places) <= 64
    assert packing.pack(packing.token_pieces(docs.limit(0), path, 64, 1), 64).count() == 0


def test_sequences_follow_the_order_of_the_files(spark, tokenizers):
    path, folder = os.path.join(tokenizers, "word_bpe_49k.json"), tempfile.mkdtemp(prefix="ordered-") + "/docs"
    docs = spark.range(0, 4000, 1, 3).selectExpr("id AS doc_id", "repeat('some words ', 1 + cast(id * 7919 % 31 AS int)) AS text", "'x' AS era")
    docs.write.parquet(folder)
    docs = spark.read.parquet(folder)
    pieces = packing.token_pieces(docs, path, 64, 1, id_bytes=2, era=packing.eras_of(docs, 8))
    rows = packing.pack(storage.stored(pieces), 64, era="era").orderBy("sequence_id", "offset").collect()
    assert {r.doc_id for r in rows} == set(range(4000))
    eras = [r.era for r in rows]
    assert eras == sorted(eras) and set(eras) == set(range(8))
    spans = [[r.doc_id for r in rows if r.era == e] for e in range(8)]
    assert all(max(a) < min(b) for a, b in zip(spans, spans[1:]))  # documents stand in order of doc_id
    assert all(450 < len(set(s)) < 550 for s in spans)
    used = {}
    for r in rows:
        assert r.offset == used.get(r.sequence_id, 0)
        used[r.sequence_id] = r.offset + r.length
    assert set(used) == set(range(len(used))) and max(used.values()) <= 64 and 64 * len(used) <= 1.05 * sum(used.values())


def test_plan_wastes_little():
    lengths = np.random.default_rng(0).lognormal(5, 1, 50_000).astype(int) % 2047 + 1
    plan = packing.packing_plan(np.bincount(lengths, minlength=2049), 2048)
    assert plan[:, 2].sum() == len(lengths)
    assert (plan[:, 3] + plan[:, 2]).max() <= 1.01 * lengths.sum() / 2048 + 1
