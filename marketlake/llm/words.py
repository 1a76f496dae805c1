"""Words of Arrow text columns as integer codes, so that work is done once per distinct word.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once inside a task.
SLICE_BYTES = 8 << 20
#: Number of character codes: 0 for a gap, a to z, and 37 classes for all other characters.
CODES = 64


@dataclass
class Words:
    """codes[starts[i]:starts[i + 1]] are the words of text i, as positions in vocabulary."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def of(self, row: int) -> np.ndarray:
        return self.codes[self.starts[row]:self.starts[row + 1]]


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in slices of about `limit` bytes of text; a longer text is a slice of its own."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).astype(np.int64)
        part = np.cumsum(sizes) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            if high > low:
                yield batch.slice(low, high - low)


def split_words(texts: pa.Array) -> Words:
    """The words of each text; a null text has none."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    return _coded(lists)


def split_at_spaces(texts: pa.Array) -> Words:
    """What stands between single spaces, empty strings included."""
    return _coded(pc.split_pattern(pc.fill_null(texts, "").cast(pa.large_string()), " "), keep_empty=True)


def _coded(lists: pa.Array, keep_empty: bool = False) -> Words:
    starts = np.asarray(lists.offsets).astype(np.int64)
    starts = starts - starts[0]
    coded = lists.flatten().dictionary_encode()
    codes = np.asarray(coded.indices)
    empty = pc.index(coded.dictionary, pa.scalar("", coded.dictionary.type)).as_py()
    if empty >= 0 and not keep_empty:
        kept = codes != empty
        starts = np.concatenate([[0], np.cumsum(kept)])[starts]
        codes = codes[kept]
    return Words(codes, starts, coded.dictionary)


def gather(codes: np.ndarray, values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenates a run of values for each code: the result, and where each code's run starts in it.

    values holds the runs of codes 0, 1, ... one after another; lengths their sizes.
    """
    kind = np.int64 if len(codes) * int(lengths.max(initial=0)) >= 1 << 31 else np.int32
    lengths = lengths.astype(kind)
    taken = lengths[codes]
    starts = np.zeros(len(codes) + 1, kind)
    np.cumsum(taken, out=starts[1:])
    where = np.repeat((np.cumsum(lengths, dtype=kind) - lengths)[codes] - starts[:-1], taken)
    where += np.arange(len(where), dtype=kind)
    return values[where], starts


def character_codes(words: list[str], gap: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the characters of all words, `gap` zeros after each word, and where each word starts. Expects lower case."""
    chars = np.frombuffer(("\0" * gap).join([*words, ""]).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = np.where((chars >= 97) & (chars <= 122), chars - 96, 27 + chars % (CODES - 27))
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.where(chars == 0, 0, codes), np.cumsum(lengths + gap) - lengths - gap
