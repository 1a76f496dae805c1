"""Languages of whole texts, as a mixture of known ones.

Every language has likelihoods of character triples within words. A text is a
mixture: each word comes from one language, and expectation-maximisation estimates
the proportions. Of the languages in order of proportion, as many are kept as pay
for themselves in likelihood (half the logarithm of the number of words for each
further one). The largest of the kept ones is the text's main language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.llm.words import CODES, Words, character_codes, split_words, text_slices

UNKNOWN = "und"
NO_LETTERS = r"[^\p{L}]+"
ROUNDS = 12
#: One word speaks against a language by this log-likelihood at most: names and typing errors occur in all.
LEAST = -12.0
#: Words times languages handled at once.
CELLS = 8 << 20


def letter_words(texts: pa.Array) -> tuple[Words, list[str]]:
    """The words with a letter, and the lower-case letters of each code."""
    words = split_words(texts)
    plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), NO_LETTERS, "").dictionary_encode()
    codes = np.asarray(plain.indices)[words.codes]
    letters = plain.dictionary.to_pylist()
    kept = np.fromiter(map(bool, letters), bool, len(letters))[codes]
    return Words(codes[kept], np.concatenate([[0], np.cumsum(kept)])[words.starts], plain.dictionary), letters


def _triples(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the character triples of all words, edges included, and each word's first. Those without a middle are 0."""
    codes, starts = character_codes(words, 2)
    codes = np.concatenate([[0], codes, [0]])
    return np.where(codes[1:-1] == 0, 0, (codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:]), starts


class Languages:
    """Log-likelihoods of triples in each language, from texts of known language."""

    def __init__(self, texts: dict[str, list[str]]):
        self.names = sorted(texts)
        table = np.zeros((CODES**3, len(self.names)))
        for i, name in enumerate(self.names):
            words, letters = letter_words(pa.array(texts[name], pa.string()))
            if letters:
                times = np.bincount(words.codes, minlength=len(letters))
                triples, starts = _triples(letters)
                table[:, i] = np.bincount(triples, np.repeat(times, np.diff([*starts, len(triples)])), minlength=len(table))
        table[0] = 0
        self.table = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table))).astype(np.float32)
        self.table[0] = 0

    def likelihoods(self, words: list[str]) -> np.ndarray:
        """Of each word in each language, relative to the language that suits it best."""
        triples, starts = _triples(words)
        logs = np.add.reduceat(self.table[triples], starts)
        return np.exp(np.maximum(logs - logs.max(axis=1, keepdims=True), LEAST))

    def mixtures(self, likelihood: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(proportions, kept) of texts with at least one word each; kept marks the languages that pay for themselves."""
        n = np.diff([*starts, len(likelihood)])
        parts = np.full((len(starts), len(self.names)), 1 / len(self.names))
        for _ in range(ROUNDS):
            share = likelihood * np.repeat(parts, n, axis=0)
            share /= share.sum(axis=1, keepdims=True)
            parts = np.add.reduceat(share, starts) / n[:, None]
        order = np.argsort(-parts, axis=1, kind="stable")
        best, count = np.full(len(starts), -np.inf), np.ones(len(starts), np.int64)
        sums, total = np.zeros(len(likelihood)), np.zeros(len(starts))
        for k in range(len(self.names)):
            column = order[:, k]
            weight = parts[np.arange(len(starts)), column]
            sums += likelihood[np.arange(len(likelihood)), np.repeat(column, n)] * np.repeat(weight, n)
            total += weight
            value = np.add.reduceat(np.log(np.maximum(sums, 1e-300)), starts) - n * np.log(total) - k * np.log(n + 1) / 2
            count = np.where(value > best, k + 1, count)
            best = np.maximum(best, value)
        rank = np.argsort(order, axis=1)
        return parts, rank < count[:, None]

    def texts(self, texts: pa.Array) -> tuple[list[str], np.ndarray, list[list[str]]]:
        """Main language, its proportion among the kept ones, and all kept languages of each text."""
        words, letters = letter_words(texts)
        names, scores, kept_names = [UNKNOWN] * len(texts), np.zeros(len(texts)), [[] for _ in range(len(texts))]
        filled = np.flatnonzero(np.diff(words.starts))
        if not self.names or not len(filled):
            return names, scores, kept_names
        # the empty word has no triple of its own; it never occurs in a text's codes
        each = self.likelihoods([w or "\1" for w in letters])
        part = (words.starts[filled] * len(self.names)) // CELLS
        for rows in np.split(filled, np.flatnonzero(np.diff(part)) + 1):
            low, high = words.starts[rows[0]], words.starts[rows[-1] + 1]
            parts, kept = self.mixtures(each[words.codes[low:high]], words.starts[rows] - low)
            parts = parts * kept / (parts * kept).sum(axis=1, keepdims=True)
            for row, share, best in zip(rows.tolist(), parts, parts.argmax(axis=1).tolist()):
                names[row], scores[row] = self.names[best], share[best]
                kept_names[row] = [self.names[i] for i in np.flatnonzero(share)]
        return names, scores, kept_names


def train(docs: DataFrame, most: int = 1000, most_bytes: int = 16 << 20) -> Languages:
    """Learns from at most `most` texts of each language (doc_id, text, lang), in an order given by hash.

    No further text is taken once a language has `most_bytes`. Null texts and languages are left out.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", F.octet_length("text").alias("size"), F.xxhash64("doc_id").alias("order"))
    # one language may hold most documents: only those whose hashes start low enough for the sample are ranked
    known = known.withColumn("start", F.shiftright("order", 52))
    before = F.sum("count").over(Window.partitionBy("lang").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    starts = known.groupBy("lang", "start").count().withColumn("before", F.coalesce(before, F.lit(0))).where(F.col("before") < most)
    low = known.join(F.broadcast(starts.groupBy("lang").agg(F.max("start").alias("last"))), "lang").where("start <= last")
    order = Window.partitionBy("lang").orderBy("order", "doc_id")
    chosen = low.withColumns({"rank": F.row_number().over(order), "bytes": F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")})
    chosen = chosen.where((F.col("rank") <= most) & (F.col("bytes") < most_bytes)).select("doc_id", "lang")
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("lang", "text").toPandas()
    return Languages({name: own["text"].tolist() for name, own in rows.groupby("lang")})


def main_languages(docs: DataFrame, model: Languages) -> DataFrame:
    """One row per document: doc_id, language, score (its proportion, 0 to 1) and languages (all that the text is made of).

    A text that is null or has no letter has language `und`, score 0 and no languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            names, scores, kept = shared.value.texts(part["text"])
            yield pa.record_batch([part["doc_id"], pa.array(names, pa.string()), pa.array(scores), pa.array(kept, pa.list_(pa.string()))], names=["doc_id", "language", "score", "languages"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, "doc_id long, language string, score double, languages array<string>")
