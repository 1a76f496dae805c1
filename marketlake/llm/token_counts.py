"""Token counts of whole texts, with a shortcut for words that are one token.

Many vocabulary strings, given to the tokenizer alone, come back as one token.
That is proved once per vocabulary. In the texts, pre-tokens among these strings
then count 1 without any work; only the others go through the merges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tokens import PLAIN, REMEMBERED, PieceTokens, piece_tokens, spaced_pieces
from marketlake.llm.words import split_words, text_slices


def whole_tokens(tokenizer: PieceTokens) -> list[str]:
    """The vocabulary's plain words that encode alone as exactly one token."""
    vocabulary = tokenizer.tokenizer.get_vocab_size()
    texts = [tokenizer.tokenizer.decode([i], skip_special_tokens=False) for i in range(vocabulary)]
    words = [t for t in texts if (m := PLAIN.fullmatch(t)) and not m[2]]
    encoded = tokenizer.tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return [w for w, e in zip(words, encoded) if len(e.ids) == 1]


class TokenCounter:
    """Counts by pre-token; what the shortcut does not cover is merged once and remembered."""

    def __init__(self, path: str):
        self.tokens = piece_tokens(path)
        self.whole = dict.fromkeys(whole_tokens(self.tokens), 1)
        self.merged: dict[str, int] = {}

    def pre_token(self, word: str, plain: bool) -> int:
        count = self.whole.get(word) or self.merged.get(word)
        if count is None:
            count = self.merged[word] = len(self.tokens.merge(word)) // self.tokens.type.itemsize if plain else len(self.tokens.encode(word))
        return count

    def piece(self, piece: str) -> int:
        match = PLAIN.fullmatch(piece)
        if match is None:
            return self.pre_token(piece, False) if piece else 0
        return self.pre_token(match[1], True) + (self.pre_token(match[2], False) if match[2] else 0)

    def texts(self, texts: pa.Array) -> np.ndarray:
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        if self.tokens.drops_space:
            words = split_words(texts)
            pieces = words.vocabulary.to_pylist()
        else:
            words, pieces = spaced_pieces(texts)
        each = np.fromiter(map(self.piece, pieces), np.int64, len(pieces))
        totals = np.concatenate([[0], np.cumsum(each[words.codes])])[words.starts]
        counts = np.diff(totals)
        for i in self.tokens.special_rows(texts):
            counts[i] = len(self.tokens.encode(texts[int(i)].as_py()))
        return counts


@cache
def token_counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (n_tokens > limit).

    The counts are those of the tokenizers file for the whole text without added
    special tokens. A null text counts as empty: 0 bytes, 0 tokens. Repeated rows
    are counted each; other columns are ignored.
    """

    def counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for part in text_slices(batches):
            n = counter.texts(part["text"])
            size = pc.fill_null(pc.binary_length(part["text"]), 0).cast(pa.int64())
            yield pa.record_batch([part["doc_id"], size, pa.array(n), pa.array(n > limit)],
                                  names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        counts, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
