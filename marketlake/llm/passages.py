"""Removes passages that occur more than once in a collection of texts.

A suffix automaton of reference passages is a machine that reads a text word by
word and knows at every word how many of the last words occur in the references
in the same order: the matching statistics. Where that number reaches a
threshold, the words are removed.

The references are the passages of the collection that repeat. They are found by
counting fingerprints of all windows of the threshold's length. References can be
as large as the collection, so no machine reads them all: every slice of documents
gets the automaton of its own shard of references, those that occur in the slice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from xxhash import xxh64_intdigest

from marketlake.llm.token_files import pack_ranks, unpack_ranks
from marketlake.llm.words import split_words, text_slices

#: Text bytes per share of fingerprints, and per automaton.
SHARE_BYTES, SHARD_BYTES = 16 << 20, 512 << 10
FACTOR = 0x9E3779B97F4A7C15
PACKED = "share int, prints binary, several binary, control binary, data binary, docs binary, begins binary"


class Automaton:
    """Suffix automaton of several word sequences."""

    def __init__(self, references: Iterable[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        last = 0
        for i, reference in enumerate(references):
            for word in reference:
                last = self._extend(last, word)
            last = self._extend(last, -1 - i)  # a word that occurs nowhere else keeps references apart

    def _extend(self, last: int, word: int) -> int:
        nexts, link, length = self.next, self.link, self.length
        new = len(nexts)
        nexts.append({})
        length.append(length[last] + 1)
        link.append(0)
        state = last
        while state >= 0 and word not in nexts[state]:
            nexts[state][word] = new
            state = link[state]
        if state >= 0:
            target = nexts[state][word]
            if length[target] != length[state] + 1:
                copy = len(nexts)
                nexts.append(nexts[target].copy())
                length.append(length[state] + 1)
                link.append(link[target])
                while state >= 0 and nexts[state].get(word) == target:
                    nexts[state][word] = copy
                    state = link[state]
                link[target] = copy
                target = copy
            link[new] = target
        return new

    def statistics(self, words: list[int]) -> np.ndarray:
        """For each word, how many words up to it occur together in a reference."""
        nexts, link, length = self.next, self.link, self.length
        state = size = 0
        found = []
        for word in words:
            while state and word not in nexts[state]:
                state = link[state]
                size = length[state]
            if word in nexts[state]:
                state = nexts[state][word]
                size += 1
            found.append(size)
        return np.array(found, np.int64)


def covered(ends: np.ndarray, sizes: np.ndarray, n: int) -> np.ndarray:
    """Marks the words of all spans that end at `ends` (included) and hold `sizes` words."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, ends - sizes + 1, 1)
    np.add.at(change, ends + 1, -1)
    return np.cumsum(change)[:-1] > 0


def window_prints(prints: np.ndarray, length: int) -> np.ndarray:
    """A fingerprint of every `length` consecutive words, from fingerprints of the words; arithmetic is modulo 2**64."""
    n = len(prints)
    powers, inverse = np.full(n + 1, FACTOR, np.uint64), np.full(n + 1, pow(FACTOR, -1, 2**64), np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.cumprod(powers), np.cumprod(inverse)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(prints * inverse[:n])])
    found = (sums[length:] - sums[:-length]) * powers[:max(0, n - length + 1)]
    found ^= found >> np.uint64(29)
    return found * np.uint64(0xBF58476D1CE4E5B9)


def _home(doc_ids: np.ndarray, shares: int) -> np.ndarray:
    """The share to which a document belongs; _home_column says the same to Spark."""
    return (doc_ids ^ doc_ids >> 17) % shares


def _home_column(doc_id: Column, shares: int) -> Column:
    return F.pmod(doc_id.bitwiseXOR(F.shiftright(doc_id, 17)), F.lit(shares)).cast("int")


def _repeats(docs: DataFrame, length: int, shares: int) -> DataFrame:
    """Where windows begin that occur more than once: packed (document, start) pairs, by the share of the document."""

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = split_words(part["text"])
            if len(words.codes) < length:
                continue
            each = np.array([xxh64_intdigest(w) for w in words.vocabulary.to_pylist()], np.uint64)
            found = window_prints(each[words.codes], length)
            owner = np.repeat(np.arange(part.num_rows), np.diff(words.starts))
            position = np.flatnonzero(owner[:len(found)] == owner[length - 1:])
            found = found[position]
            # a print that the slice holds several times is sent once; its places are known to repeat already
            order = np.argsort(found, kind="stable")
            ordered = found[order]
            first = np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(ordered) else np.zeros(0, bool)
            times = np.diff(np.append(np.flatnonzero(first), len(order)))
            several = np.zeros(len(found), np.uint8)
            several[order[first]] = times > 1
            known = np.zeros(len(found), bool)
            known[order] = np.repeat(times > 1, times)
            sent = np.zeros(len(found), bool)
            sent[order[first]] = True
            doc_ids = np.asarray(part["doc_id"])
            # prints go to the share they belong to, known places to that of their document
            share = (found % np.uint64(shares)).astype(np.int64)
            home = _home(doc_ids, shares)[owner[position]]
            yield from _packed(share[sent], position[sent], found[sent], several[sent], owner, words.starts, doc_ids)
            yield from _packed(home[known], position[known], None, None, owner, words.starts, doc_ids)

    def repeated(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        parts = [np.frombuffer(r["prints"], "<u8") for r in rows]
        all_prints = np.concatenate(parts)
        order = np.argsort(all_prints, kind="stable")
        ordered = all_prints[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else np.zeros(0, np.int64)
        times = np.diff(np.append(first, len(order)))
        again = np.zeros(len(order), bool)
        again[order] = np.repeat(times > 1, times)
        doc_ids, starts, low = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        for row, own in zip(rows, parts):
            docs_here, begins = np.frombuffer(row["docs"], "<i8"), np.frombuffer(row["begins"], "<u4").astype(np.int64)
            count = len(own) or int(begins[-1])
            position = np.cumsum(unpack_ranks(row["control"], row["data"], count).astype(np.int64))
            begins = begins[:len(docs_here)]
            if len(own):
                # places of several occurrences in one slice are reported by the slice itself
                position = position[again[low:low + len(own)] & (np.frombuffer(row["several"], np.uint8) == 0)]
                low += len(own)
            owner = np.searchsorted(begins, position, side="right") - 1
            doc_ids.append(docs_here[owner])
            starts.append(position - begins[owner])
        doc_ids, starts = np.concatenate(doc_ids), np.concatenate(starts)
        home = _home(doc_ids, shares)
        order = np.lexsort((starts, doc_ids, home))
        groups = [g for g in np.split(order, np.flatnonzero(np.diff(home[order])) + 1) if len(g)]
        return pa.table([pa.array([int(home[g[0]]) for g in groups], pa.int32()), pa.array([doc_ids[g].astype("<i8").tobytes() for g in groups], pa.binary()),
                         pa.array([starts[g].astype("<u4").tobytes() for g in groups], pa.binary())], names=["home", "docs", "starts"])

    return docs.mapInArrow(prints, PACKED).groupBy("share").applyInArrow(repeated, "home int, docs binary, starts binary")


def _packed(share: np.ndarray, position: np.ndarray, prints: np.ndarray | None, several: np.ndarray | None,
            owner: np.ndarray, starts: np.ndarray, doc_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per share: prints with their positions in the slice, and the documents in which those lie."""
    order = np.argsort(share, kind="stable")
    cuts = np.flatnonzero(np.diff(share[order])) + 1
    rows = []
    for own in np.split(order, cuts) if len(order) else []:
        at = position[own]
        docs = np.unique(owner[at])
        begins = starts[docs]
        if prints is None:
            begins = np.append(begins, len(at))  # rows without prints give their number of positions last
        control, data = pack_ranks(np.diff(at, prepend=0))
        rows.append((int(share[own[0]]), b"" if prints is None else prints[own].tobytes(), b"" if several is None else several[own].tobytes(),
                     control, data, doc_ids[docs].astype("<i8").tobytes(), begins.astype("<u4").tobytes()))
    if rows:
        names = ["share", "prints", "several", "control", "data", "docs", "begins"]
        yield pa.record_batch([pa.array(c, pa.int32() if i == 0 else pa.binary()) for i, c in enumerate(zip(*rows))], names=names)


def _judged(docs: DataFrame, length: int, join_all: bool) -> DataFrame:
    """docs with its text cleaned, and n_words and n_removed of each row; all in a struct `doc` beside these two.

    A cleaned text is its remaining words joined by single spaces; join_all does the same to texts that lose none.
    """
    # null and shared doc_ids do not tell rows apart; rows that agree in doc_id and text have the same places
    row_id = F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = docs.select(row_id.alias("doc_id"), F.col("text").cast("string"))
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shares = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // SHARE_BYTES))
    places = _repeats(texts, length, shares)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), F.col("text").cast("string"),
                       row_id.alias("row_id"), _home_column(row_id, shares).alias("home"))

    def cleaned(table: pa.Table, places: pa.Table) -> pa.Table:
        doc_ids = np.frombuffer(b"".join(places["docs"].to_pylist()), "<i8")
        starts = np.frombuffer(b"".join(places["starts"].to_pylist()), "<u4").astype(np.int64)
        order = np.lexsort((starts, doc_ids))
        doc_ids, starts = doc_ids[order], starts[order]
        parts = []
        for part in text_slices(table.combine_chunks().to_batches(), limit=SHARD_BYTES):
            words = split_words(part["text"])
            own_ids = np.asarray(part["row_id"])
            begins = [starts[a:b] for a, b in zip(np.searchsorted(doc_ids, own_ids), np.searchsorted(doc_ids, own_ids, side="right"))]
            own = [words.of(i) for i in range(part.num_rows)]
            references = {}
            for text, own_starts in zip(own, begins):
                for run in np.split(own_starts, np.flatnonzero(np.diff(own_starts) > 1) + 1) if len(own_starts) else []:
                    reference = text[run[0]:run[-1] + length]
                    references[reference.tobytes()] = reference
            automaton = Automaton(r.tolist() for r in references.values())
            keep = np.ones(len(words.codes), bool)
            for i, own_starts in enumerate(begins):
                if len(own_starts):
                    sizes = automaton.statistics(own[i].tolist())
                    ends = np.flatnonzero(sizes >= length)
                    keep[words.starts[i]:words.starts[i + 1]] = ~covered(ends, sizes[ends], len(sizes))
            offsets = np.concatenate([[0], np.cumsum(keep)])[words.starts]
            kept = words.vocabulary.take(pa.array(words.codes[keep]))
            kept = pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), kept), pa.scalar(" ", pa.large_string())).cast(pa.string())
            n = np.diff(words.starts)
            removed = n - np.diff(offsets)
            text = kept if join_all else pc.if_else(pa.array(removed > 0), kept, part["text"])
            parts.append(pa.record_batch([part["doc"], text, pa.array(n), pa.array(removed)], names=["doc", "text", "n_words", "n_removed"]))
        return pa.Table.from_batches(parts, schema=None if parts else pa.schema([table.schema.field("doc"), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())]))

    return rows.groupBy("home").cogroup(places.groupBy("home")).applyInArrow(
        cleaned, StructType([rows.schema["doc"], StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]))


def without_repeats(docs: DataFrame, length: int = 35) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and kept (the words that stay, joined by single spaces).

    A word goes if any `length` consecutive words around it occur, as a sequence, at another place too: in another
    document or in the same one. All copies go. Windows are judged on the texts as given. Null texts have no words.
    Rows may share a doc_id or have none. Other columns are ignored.
    """
    return _judged(docs.select("doc_id", "text"), length, True).select(F.col("doc.doc_id").cast("long").alias("doc_id"), "n_words", "n_removed", F.col("text").alias("kept"))


def cleaned(docs: DataFrame, length: int = 35) -> DataFrame:
    """The documents, with their columns, without the words that without_repeats removes; texts that lose none stay as they are."""
    judged = _judged(docs, length, False)
    return judged.select(*[F.col("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns])
