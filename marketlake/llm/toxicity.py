"""Toxicity of whole texts by a support vector machine with a subsequence string kernel.

The kernel compares words by the character triples they share, in order but not
necessarily side by side: each gap makes a triple count less. An insult with
inserted or changed characters so stays close to the plain one. The machine works
on Nystroem features, the kernel against a few hundred landmark words. Because the
kernel is a sum over triples, the trained machine folds into one table of weights
per triple, and scoring a word is a sum of table entries.

A sentence is as toxic as its worst word, and a text as its worst sentence, so a
text is judged by its worst word. Labels mark whole texts: training alternates
between choosing that word in every labelled text and fitting the machine on what
was chosen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tokens import REMEMBERED
from marketlake.llm.words import CODES, character_codes, split_words, text_slices

SIGNS = r"[^\p{L}\p{N}]+"
#: The widest span of a triple, and the factor for each character in between.
SPAN, FADE = 8, 0.7
#: Landmark words of each kind, and rounds of choosing and fitting.
LANDMARKS, ROUNDS = 200, 2
PAIRS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
#: Kernel norm of a word by its length, up to which longer ones are extrapolated linearly.
NORMS = np.sqrt([max(1e-9, sum(max(0, n - b) * FADE ** (2 * (b - 2)) for _, b in PAIRS)) for n in range(4096)])


def _triples(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(positions, triple numbers, weight) for every pair of distances."""
    last = len(codes) - SPAN
    for a, b in PAIRS:
        x, y, z = codes[:last], codes[a:last + a], codes[b:last + b]
        at = np.flatnonzero((x > 0) & (y > 0) & (z > 0))
        yield at, (x[at] * CODES + y[at]) * CODES + z[at], FADE ** (b - 2)


def _norms(words: list[str]) -> np.ndarray:
    return NORMS[np.minimum(np.fromiter(map(len, words), np.int64, len(words)), len(NORMS) - 1)]


def word_scores(words: list[str], table: np.ndarray, bias: float) -> np.ndarray:
    """The machine's output for each word."""
    if not words:
        return np.zeros(0)
    codes, starts = character_codes(words, SPAN)
    total = np.zeros(len(codes))
    for at, triple, weight in _triples(codes):
        total[at] += weight * table[triple]
    return np.add.reduceat(total, starts) / _norms(words) + bias


class Landmarks:
    """Nystroem features: the kernel against landmark words, made orthonormal."""

    def __init__(self, words: list[str]):
        codes, starts = character_codes(words, SPAN)
        found = [(np.searchsorted(starts, at, side="right") - 1, triple, np.full(len(at), weight)) for at, triple, weight in _triples(codes)]
        word, triple, weight = (np.concatenate(x) for x in zip(*found))
        self.triples, column = np.unique(triple, return_inverse=True)
        profile = np.zeros((len(words), len(self.triples)))
        np.add.at(profile, (word, column), weight)
        profile /= _norms(words)[:, None]
        values, vectors = np.linalg.eigh(profile @ profile.T)
        kept = values > 1e-6 * values[-1]
        self.basis = (vectors[:, kept] / np.sqrt(values[kept])).T @ profile
        self.column = np.full(CODES**3, -1)
        self.column[self.triples] = np.arange(len(self.triples))

    def features(self, words: list[str]) -> np.ndarray:
        rows, sums = np.ascontiguousarray(self.basis.T), np.zeros((len(words), len(self.basis)))
        for low in range(0, len(words), 128):
            codes, starts = character_codes(words[low:low + 128], SPAN)
            at, column, weight = (np.concatenate(x) for x in zip(*[(at, self.column[t], np.full(len(at), w)) for at, t, w in _triples(codes)]))
            order = np.flatnonzero(column >= 0)
            order = order[np.argsort(at[order], kind="stable")]
            if len(order):
                word = np.searchsorted(starts, at[order], side="right") - 1
                first = np.flatnonzero(np.diff(word, prepend=-1))
                sums[low + word[first]] = np.add.reduceat(rows[column[order]] * weight[order, None], first)
        return sums / _norms(words)[:, None]

    def table(self, weights: np.ndarray) -> np.ndarray:
        table = np.zeros(CODES**3)
        table[self.triples] = weights @ self.basis
        return table


def fit_machine(x: np.ndarray, y: np.ndarray, importance: np.ndarray, penalty: float = 1e-4, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the squared hinge loss, by accelerated gradient steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    importance = importance / importance.sum()
    step = 1 / (2 * np.linalg.eigvalsh((x * importance[:, None]).T @ x)[-1] + penalty)
    w = ahead = np.zeros(x.shape[1])
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + step * (2 * (importance * slack * y) @ x - penalty * ahead)
        w, ahead = new, new + k / (k + 3) * (new - w)
    return w[:-1], float(w[-1])


def fit_probability(margin: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """(slope, shift) of the logistic curve from margins to labels; smoothed labels keep it finite for separable ones."""
    ones, zeros = toxic.sum(), (~toxic).sum()
    wanted = np.where(toxic, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    importance = np.where(toxic, 0.5 / max(1, ones), 0.5 / max(1, zeros))
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        curve = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        w = w + np.clip(np.linalg.solve(curve, (importance * (wanted - p)) @ x - 1e-6 * w), -2, 2)
    return float(w[0]), float(w[1])


def _words(text: str) -> list[str]:
    return [w for w in ("".join(filter(str.isalnum, x)) for x in text.lower().split()) if w]


class Toxicity:
    """The trained scorer."""

    def __init__(self, texts: list[str], toxic: np.ndarray):
        shared: dict[str, str] = {}  # one string object per distinct word
        texts = [{shared.setdefault(w, w) for w in _words(t)} for t in texts]
        bad, good = Counter(), Counter()
        for words, label in zip(texts, toxic):
            (bad if label else good).update(words)
        share = lambda w: np.log((bad[w] + 0.3) / (toxic.sum() + 0.6)) - np.log((good[w] + 0.3) / ((~toxic).sum() + 0.6))
        suspects = sorted((w for w in bad if len(w) > 3), key=lambda w: (-bad[w] * max(0.0, share(w)), w))[:LANDMARKS]
        common = [w for w, _ in sorted(good.items(), key=lambda x: (-x[1], x[0]))]
        rare = sorted((w for w in good if len(w) > 3), key=lambda w: hash_order(w))
        self.table, self.bias, self.slope, self.shift = np.zeros(CODES**3), 0.0, 0.0, 0.0
        if not suspects or not common:
            return  # only one label was seen: everything scores 0.5
        landmarks = Landmarks(list(dict.fromkeys(suspects + common[:LANDMARKS] + rare[:LANDMARKS])))
        clean = dict.fromkeys(common[:3000] + rare[:6000])
        score = {w: share(w) for w in bad}
        for _ in range(ROUNDS):
            chosen = Counter(max(own, key=lambda w: (score[w], bad[w], w)) for own, label in zip(texts, toxic) if label and own)
            worst = [w for w in chosen if good[w] <= bad[w]]
            words = worst + list(clean)
            importance = np.ones(len(words))
            importance[:len(worst)] = [min(5, chosen[w]) for w in worst]
            importance[:len(worst)] *= len(clean) / 2 / max(1, importance[:len(worst)].sum())
            weights, self.bias = fit_machine(landmarks.features(words), np.where(np.arange(len(words)) < len(worst), 1.0, -1.0), importance)
            self.table = landmarks.table(weights)
            every = list(set(bad) | set(good))
            score = dict(zip(every, np.concatenate([word_scores(every[i:i + 50000], self.table, self.bias) for i in range(0, len(every), 50000)]).tolist()))
            clean |= dict.fromkeys(max(own, key=lambda w: (score[w], w)) for own, label in zip(texts, toxic) if not label and own)
            clean = {w: None for w in clean if good[w] >= bad[w]}
        margins = np.array([max((score[w] for w in own), default=self.bias) for own in texts])
        self.slope, self.shift = fit_probability(margins, toxic)
        self.table = self.table.astype(np.float32)

    def texts(self, texts: pa.Array, known: dict[str, float]) -> np.ndarray:
        """Scores from 0 to 1. known remembers words between calls."""
        words = split_words(texts)
        plain = pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), SIGNS, "").to_pylist()
        spelled, owner = self._spelled_out(words, plain)
        if len(known) > REMEMBERED:
            known.clear()
        new = [w for w in dict.fromkeys(plain + spelled) if w not in known]
        for low in range(0, len(new), 50000):
            known.update(zip(new[low:low + 50000], word_scores(new[low:low + 50000], self.table, self.bias).tolist()))
        margins = np.full(len(texts), self.bias)
        each = np.fromiter((known[w] if w else -np.inf for w in plain), float, len(plain))[words.codes]
        filled = np.flatnonzero(np.diff(words.starts))
        if len(filled):
            margins[filled] = np.maximum(self.bias, np.maximum.reduceat(each, words.starts[filled]))
        np.maximum.at(margins, owner, [known[w] for w in spelled])
        return 1 / (1 + np.exp(-np.clip(self.slope * margins + self.shift, -500, 500)))

    @staticmethod
    def _spelled_out(words, plain: list[str]) -> tuple[list[str], np.ndarray]:
        """Words written letter by letter with spaces: runs of four or more single characters, and their texts."""
        single = np.fromiter((len(w) == 1 for w in plain), bool, len(plain))[words.codes]
        owner = np.repeat(np.arange(len(words.starts) - 1), np.diff(words.starts))
        cuts = np.flatnonzero(np.diff(single) | (np.diff(owner) > 0)) + 1
        runs = [(a, b) for a, b in zip([0, *cuts], [*cuts, len(single)]) if b - a >= 4 and single[a]]
        return ["".join(plain[c] for c in words.codes[a:b]) for a, b in runs], np.array([owner[a] for a, _ in runs], np.int64)


def hash_order(word: str) -> int:
    """A fixed order that looks random."""
    return int.from_bytes(word.encode("utf-8", "surrogatepass")[:12][::-1], "little") * 0x9E3779B97F4A7C15 % 2**64


def train(docs: DataFrame, labels: DataFrame, most: int = 2000) -> Toxicity:
    """Fits on at most `most` texts of each label (doc_id, toxic), chosen by hash. Null texts and labels are left out."""
    chosen = [labels.where(F.col("toxic") == label).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)]
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("doc_id", "text", "toxic").toPandas()
    rows = rows.sort_values(["doc_id", "toxic", "text"])
    return Toxicity(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def score_texts(docs: DataFrame, scorer: Toxicity) -> DataFrame:
    """One row per document: doc_id and score, higher for likelier toxic. A null or empty text scores like a harmless word."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def scores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for part in text_slices(batches):
            yield pa.record_batch([part["doc_id"], pa.array(shared.value.texts(part["text"], known))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scores, "doc_id long, score double")


def without_toxic(docs: DataFrame, scorer: Toxicity, least: float = 0.7) -> DataFrame:
    """The documents that score below `least`, with their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for part in text_slices(batches):
            yield part.filter(pa.array(shared.value.texts(part["text"], known) < least))

    return docs.mapInArrow(clean, docs.schema)
