"""Token ids of whole texts by a tokenizers file, each distinct word encoded once.

Texts are cut only where the tokenizer cuts them anyway: at white space for a
tokenizer that drops it, before the single space that starts a word for a
byte-level one, and between a word and the signs after it. A piece's ids do not
depend on its neighbours, so they are remembered. Texts that contain one of the
tokenizer's own special strings go through the library whole.
"""

from __future__ import annotations

import re
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from marketlake.llm.words import Words, gather, split_at_spaces, split_words

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word and the signs after it: the two pre-tokens of every tokenizer that separates letters from signs.
PLAIN = re.compile(f"( ?[{LETTERS}]+)([.,;:!?]*)")
#: A space before a character that is certainly visible.
WORD_SPACE = re.compile(" (?=[!-~¡-ɏ])")
#: Words remembered by one Python worker; all are forgotten when there are more.
REMEMBERED = 400_000


class PieceTokens:
    """Ids of text pieces, in the smallest unsigned type that holds the vocabulary."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.code = "H" if self.tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.type = np.dtype(self.code).newbyteorder("<")
        self.drops_space = self.encode("a b") == self.encode("a") + self.encode("b")
        self.known: dict[str, bytes] = {}
        signs = {s: self._pack(self.encode(s)) for s in ("", *".,;:!?")}
        self.signs = signs
        self.inner = {ord(c): self._inner(c) for c in map(chr, range(32, 256)) if PLAIN.fullmatch(f"{c}a")}

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _pack(self, ids: list[int]) -> bytes:
        return array(self.code, ids).tobytes()

    def _inner(self, char: str) -> str:
        """A character as the tokenizer's model sees it."""
        normalizer = self.tokenizer.normalizer
        return "".join(x for x, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(char) if normalizer else char))

    def merge(self, word: str) -> bytes:
        """Ids of one plain word, by the merges of the tokenizer's model."""
        return self._pack([t.id for t in self.tokenizer.model.tokenize(word.translate(self.inner))])

    def pieces(self, pieces: list[str]) -> list[bytes]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known, signs, plain, out = self.known, self.signs, PLAIN.fullmatch, []
        for piece in pieces:
            match = plain(piece)
            word, after = match.groups() if match else (piece, "")
            ids = known.get(word)
            if ids is None:
                ids = known[word] = self.merge(word) if match else self._pack(self.encode(word))
            if after:
                if after not in signs:
                    signs[after] = self._pack(self.encode(after))
                ids += signs[after]
            out.append(ids)
        return out

    def special_rows(self, texts: pa.Array) -> np.ndarray:
        """Rows whose text contains one of the tokenizer's special strings."""
        rows = np.zeros(len(texts), bool)
        for special in self.specials:
            rows |= np.asarray(pc.fill_null(pc.match_substring(texts, special), False))
        return np.flatnonzero(rows)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, one text after another, and where each text starts, with the end last."""
        if self.drops_space:
            words = split_words(texts)
            parts = self.pieces(words.vocabulary.to_pylist())
        else:
            words, pieces = spaced_pieces(texts)
            parts = self.pieces(pieces)
        lengths = np.fromiter(map(len, parts), np.int64, len(parts)) // self.type.itemsize
        ids, starts = gather(words.codes, np.frombuffer(b"".join(parts), self.type), lengths)
        starts = starts[words.starts]
        special = self.special_rows(texts)
        if len(special):
            rows = np.split(ids, starts[1:-1])
            for i in special:
                rows[i] = np.array(self.encode(texts[int(i)].as_py()), self.type)
            ids, starts = np.concatenate(rows), np.concatenate([[0], np.cumsum([len(r) for r in rows])])
        return ids, starts


def spaced_pieces(texts: pa.Array) -> tuple[Words, list[str]]:
    """Pieces that begin with their space, and the text of each code.

    Texts with runs of white space are cut at clear word starts only.
    """
    words = split_at_spaces(texts)
    pieces = [f" {x}" for x in words.vocabulary.to_pylist()]
    doubtful = np.fromiter((WORD_SPACE.match(x) is None for x in pieces), bool, len(pieces))[words.codes]
    doubtful[words.starts[:-1]] = False
    odd = set((np.searchsorted(words.starts, np.flatnonzero(doubtful), side="right") - 1).tolist())
    position = {x: i for i, x in enumerate(pieces)}

    def code(piece: str) -> int:
        found = position.setdefault(piece, len(pieces))
        if found == len(pieces):
            pieces.append(piece)
        return found

    rows = np.split(words.codes.copy(), words.starts[1:-1])
    for i, row in enumerate(rows):
        if i in odd:
            text = texts[i].as_py()
            cuts = [0, *(m.start() for m in WORD_SPACE.finditer(text)), len(text)]
            rows[i] = np.array([code(text[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a], row.dtype)
        else:
            row[0] = code(pieces[row[0]][1:])
    starts = np.concatenate([[0], np.cumsum([len(r) for r in rows])])
    return Words(np.concatenate(rows), starts, words.vocabulary), pieces


@cache
def piece_tokens(path: str) -> PieceTokens:
    """One encoder per Python worker and file; what it remembers serves all later tasks."""
    return PieceTokens(path)
