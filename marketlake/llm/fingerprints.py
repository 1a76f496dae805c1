"""SimHash fingerprints of whole texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlake.llm.words import text_slices

#: Shingle hashes whose bits are counted at once.
STEP = 1 << 16


def shingle_hashes(text: bytes, length: int, seed: int = 42) -> np.ndarray:
    """XXH64 of every run of `length` words, joined by one space; of all words, if there are fewer; none without words."""
    words = text.split()
    if not words:
        return np.zeros(0, "<u8")
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    runs = max(1, len(words) - length + 1)
    starts = [0, *(ends[:runs - 1] + 1).tolist()]
    return np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends[min(length, len(words)) - 1:].tolist())], "<u8")


def fingerprint(hashes: np.ndarray) -> int:
    """Bit i is 1 if it is set in over half the hashes."""
    counts = np.zeros(64, np.int64)
    for low in range(0, len(hashes), STEP):
        part = hashes[low:low + STEP]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, length: int = 3, row_id: str | None = None) -> DataFrame:
    """One row per document: doc_id and fingerprint (long, the 64 bits as a signed number).

    A-Z count as a-z. A text that is null or has no word has fingerprint 0. `row_id` names a column of longs to keep beside them.
    """
    ids = ["doc_id", *([row_id] if row_id else [])]

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = pc.fill_null(part["text"], "").cast(pa.large_string()).cast(pa.large_binary()).to_pylist()
            bits = np.array([fingerprint(shingle_hashes(t.lower(), length)) for t in texts], np.uint64)
            yield pa.record_batch([*[part[c] for c in ids], pa.array(bits.view(np.int64))], names=[*ids, "fingerprint"])

    columns = [F.col(c).cast("long").alias(c) for c in ids]
    return docs.select(*columns, F.col("text").cast("string")).mapInArrow(rows, ", ".join(f"{c} long" for c in [*ids, "fingerprint"]))
