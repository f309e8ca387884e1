"""Language of each word in mixed text by a linear-chain conditional random field.

A word is scored for each language by its character pairs and triples, its
first and last three letters and the lexicons it stands in; learned
transitions say how rarely neighbours differ. Forward-backward gives every
word's probabilities, whose mean over a text is the verdict on the document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from mailsift.llm.common import bound_arrow_batches, with_fields
from mailsift.llm.folds import held_out, training_sample

#: Rows of the table of feature weights.
SLOTS = 2**17

#: A lexicon has the words that make up at least this share of a language's text, so 20,000 at most.
LEXICON_SHARE = 5e-5

#: Characters scored at once.
CHUNK = 500_000

#: Words per piece of a text in forward-backward.
PIECE = 64


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@dataclass
class Words:
    """The words (runs of letters) of some texts: code points with a zero between words, and where each word is."""

    codes: np.ndarray
    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray

    @staticmethod
    def of(texts: list[str]) -> Words:
        joined = "\n".join(texts).lower() if len(texts) > 1 else texts[0].lower()
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "uint32")
        # Lower-casing may lengthen a text, so the lengths are taken after it.
        ends = np.cumsum([len(t.lower()) + 1 for t in texts])
        letters = np.where(_is_letter()[codes], codes, np.uint32(0))
        keep = letters > 0
        keep[1:] |= letters[:-1] > 0
        place = np.flatnonzero(keep)
        codes = np.concatenate([[0, 0], letters[keep], [0, 0]]).astype("uint32")
        word = codes > 0
        first = np.flatnonzero(word[1:] & ~word[:-1]) + 1
        last = np.flatnonzero(word[:-1] & ~word[1:])
        return Words(codes, first, last, np.searchsorted(ends, place[first - 2], side="right"))

    def pick(self, at: np.ndarray) -> Words:
        """Only the words at these places."""
        size = self.last[at] - self.first[at] + 2  # with the zero that follows
        first = np.cumsum(size) - size
        codes = self.codes[np.arange(size.sum()) + np.repeat(self.first[at] - first, size)]
        return Words(np.concatenate([[0, 0], codes, [0]]).astype("uint32"), first + 2, first + size, self.doc[at])

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Slots of each letter's pair and triple, and of each word's affixes (two a word)."""
        c = self.codes.astype("uint64")
        mix = lambda kind, *parts: (sum((p * np.uint64(k) for p, k in zip(parts, (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))), np.uint64(kind * 0x27D4EB2F165667C5 % 2**64)) >> np.uint64(47)).astype("int64")
        at = np.flatnonzero(c)
        f, e = self.first, self.last
        inner = lambda places, start, end: np.where((places >= start) & (places <= end), c[places], np.uint64(0))
        affixes = np.concatenate([mix(3, c[f], inner(f + 1, f, e), inner(f + 2, f, e)), mix(4, c[e], inner(e - 1, f, e), inner(e - 2, f, e))])
        return mix(1, c[at], c[at + 1]), mix(2, c[at - 1], c[at], c[at + 1]), affixes

    def keys(self) -> np.ndarray:
        """A 64-bit hash of each word, from its letters and their places."""
        at = np.flatnonzero(self.codes)
        word = np.repeat(np.arange(len(self.first)), self.last - self.first + 1)
        place = (at - self.first[word]).astype("uint64")
        mixed = (self.codes[at].astype("uint64") + (place << np.uint64(21)) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return np.add.reduceat(mixed ^ (mixed >> np.uint64(32)), self.first - self.first[0] - np.arange(len(self.first)))


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray  # slot x label
    lexicon: np.ndarray  # sorted word hashes
    known: np.ndarray  # word x label: in that label's lexicon
    lexicon_weights: np.ndarray  # label x label
    transitions: np.ndarray  # label x label

    def membership(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.lexicon):
            return np.zeros((len(keys), len(self.labels)), "float32")
        at = np.minimum(np.searchsorted(self.lexicon, keys), len(self.lexicon) - 1)
        return self.known[at] * (self.lexicon[at] == keys)[:, None]

    def scores(self, words: Words) -> np.ndarray:
        """Log potentials of each word for each label; equal words are scored once."""
        _, at, back = np.unique(words.keys(), return_index=True, return_inverse=True)
        return self._scores(words.pick(at))[back]

    def _scores(self, words: Words) -> np.ndarray:
        pairs, triples, affixes = words.features()
        letters = self.weights[pairs] + self.weights[triples]
        n = len(words.first)
        out = np.add.reduceat(letters, words.first - words.first[0] - np.arange(n), axis=0)
        return out + self.weights[affixes[:n]] + self.weights[affixes[n:]] + self.membership(words.keys()) @ self.lexicon_weights


def _scaled(x: np.ndarray) -> np.ndarray:
    return x / x.sum(axis=-1, keepdims=True)


def marginals(scores: np.ndarray, transitions: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Forward-backward: each word's label probabilities given its whole text.

    Texts are cut into pieces that advance side by side. The product of a
    piece's potentials carries the state across it, so the result is exact.
    """
    k = scores.shape[1]
    emit = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -30.0)).astype("float64")
    move = np.exp(transitions - transitions.max())
    start = np.flatnonzero(np.diff(doc, prepend=-1))
    length = np.diff(start, append=len(doc))
    pieces = -(-length // PIECE)
    base = np.cumsum(pieces) - pieces
    within = np.arange(len(doc)) - np.repeat(start, length)
    piece, step = np.repeat(base, length) + within // PIECE, within % PIECE
    grid = np.ones((pieces.sum(), PIECE, k))
    real = np.zeros((pieces.sum(), PIECE), bool)
    grid[piece, step], real[piece, step] = emit, True

    carry = np.broadcast_to(np.eye(k), (len(grid), k, k)).copy()
    for t in range(PIECE):
        new = (carry @ move) * grid[:, t, None, :]
        carry = np.where(real[:, t, None, None], new / new.sum(axis=(1, 2), keepdims=True), carry)
    into, out_of = np.full((len(grid), k), 1 / k), np.full((len(grid), k), 1 / k)
    for t in range(1, pieces.max()):
        at = base[pieces > t] + t
        into[at] = _scaled(np.einsum("pi,pij->pj", into[at - 1], carry[at - 1]))
    for t in range(2, pieces.max() + 1):
        at = (base + pieces - t)[pieces >= t]
        out_of[at] = _scaled(np.einsum("pij,pj->pi", carry[at + 1], out_of[at + 1]))

    ahead, state = np.empty_like(grid), into
    for t in range(PIECE):
        state = np.where(real[:, t, None], _scaled((state @ move) * grid[:, t]), state)
        ahead[:, t] = state
    state = out_of
    for t in range(PIECE - 1, -1, -1):
        ahead[:, t] *= state
        state = np.where(real[:, t, None], _scaled((state * grid[:, t]) @ move.T), state)
    return _scaled(ahead[piece, step])


def _fit(texts: list[str], labels: list[str], lexicon: dict[str, set[str]], steps: int = 40) -> Model:
    """Maximise the likelihood of word labels in sequences that switch between languages.

    The sequences are runs of words from documents of known language, put
    together in random order as code-switched text has them.
    """
    names = sorted(set(labels))
    k = len(names)
    words = Words.of(texts)
    gold = np.array([names.index(x) for x in labels])[words.doc]
    entries = sorted(lexicon)
    listed = [Words.of([w]).keys()[0] for w in entries]
    order = np.argsort(np.array(listed, "uint64"))
    known = np.array([[n in lexicon[w] for n in names] for w in entries], "float32").reshape(-1, k)
    model = Model(names, np.zeros((SLOTS, k), "float32"), np.array(listed, "uint64")[order], known[order], np.zeros((k, k)), np.zeros((k, k)))

    dice = np.random.default_rng(11)
    runs = np.cumsum(dice.random(len(gold)) < 1 / 25)  # of 25 words on average
    shuffled = np.argsort(dice.permutation(runs[-1] + 1)[runs], kind="stable")
    sequence = np.arange(len(gold)) // (2 * PIECE)
    pairs, triples, affixes = words.features()
    letter_word = np.repeat(np.arange(len(gold)), words.last - words.first + 1)
    slots = np.concatenate([pairs, triples, affixes])
    owner = np.concatenate([letter_word, letter_word, np.arange(len(gold)), np.arange(len(gold))])
    member = model.membership(words.keys())
    truth = np.eye(k)[gold]
    same = sequence[1:] == sequence[:-1]
    moved = truth[shuffled][:-1][same].T @ truth[shuffled][1:][same]
    squares = [np.full(x.shape, 1e-3) for x in (model.weights, model.lexicon_weights, model.transitions)]
    n = len(gold)
    for _ in range(steps):
        chance = np.empty((n, k))
        score = model.scores(words)[shuffled]
        chance[shuffled] = marginals(score, model.transitions, sequence)
        miss = truth - chance
        by_slot = np.stack([np.bincount(slots, miss[owner, j], SLOTS) for j in range(k)], axis=1)
        # Expected moves, with neighbours' probabilities taken as joint under the current transitions.
        p = chance[shuffled]
        joint = p[:-1][same][:, :, None] * np.exp(model.transitions) * p[1:][same][:, None, :]
        expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        steps_by = (by_slot / n - 1e-7 * model.weights, member.T @ miss / n, (moved - expected) / n)
        for value, square, slope in zip((model.weights, model.lexicon_weights, model.transitions), squares, steps_by):
            square += (slope * 100) ** 2
            value += (0.3 * slope * 100 / np.sqrt(square)).astype(value.dtype)
    return model


def learn(docs: DataFrame, each: int = 150, longest: int = 50_000) -> Model | None:
    """A model of the languages that ``lang`` names, from documents that aren't held out.

    Lexicons are counted over all of them; weights and transitions are fitted
    on about ``each`` documents of every language, of which long ones give a
    stretch of ``longest`` characters from anywhere. None without any label.
    """
    labelled = docs.where(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = labelled.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word <> ''").groupBy("lang", "word").count()
    totals = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.sum(F.size(F.split("text", " ")))).collect()}
    least = F.element_at(F.create_map(*(F.lit(x) for lang, n in totals.items() for x in (lang, n * LEXICON_SHARE))), F.col("lang")) if totals else F.lit(0)
    lexicon: dict[str, set[str]] = {}
    for lang, word, _ in counts.where((F.col("count") >= least) & (F.col("count") > 2)).collect():
        if word.lower().isalpha():
            lexicon.setdefault(word, set()).add(lang)
    spare = F.greatest(F.length("text") - longest, F.lit(0))
    stretch = F.substring("text", (F.pmod(F.xxhash64("doc_id", F.lit("stretch")), spare + 1) + 1).cast("int"), F.lit(longest))
    rows = [r for r in training_sample(labelled, "lang", each).select(stretch, "lang").collect() if any(map(str.isalpha, r[0]))]
    return _fit([r[0] for r in rows], [r[1] for r in rows], lexicon) if rows else None


def _parts(text: str) -> Iterator[str]:
    """A text in parts of at most ``CHUNK`` characters, cut at spaces where there are any."""
    at = 0
    while len(text) - at > CHUNK:
        end = text.rfind(" ", at, at + CHUNK) + 1 or at + CHUNK
        yield text[at:end]
        at = end
    yield text[at:]


def predict(docs: DataFrame, model: Model | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the mean probability of that language over the words.

    A text that is null or has no letter gets ``und`` and 0; so does every
    text without a model. Very long texts are labelled whole, in parts of half
    a million characters that don't see each other's words. Columns of these
    two names are replaced, all others stay.
    """
    bound_arrow_batches(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = held.value
        for texts in batches:
            best, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            if model is not None and len(texts):
                total, n = _summed(texts.tolist(), model)
                said = n > 0
                mean = total[said] / n[said, None]
                best[said] = np.array(model.labels, object)[mean.argmax(axis=1)]
                score[said] = np.minimum(mean.max(axis=1), 1.0)
            yield pd.DataFrame({"lang_pred": best, "score": score})

    return with_fields(docs, judge("text"), ["lang_pred", "score"])


def _summed(texts: list[str | None], model: Model) -> tuple[np.ndarray, np.ndarray]:
    """The sum of the words' probabilities, and the number of words, of each text."""
    parts = [(i, part) for i, text in enumerate(texts) for part in _parts(text or "")]
    owner = np.array([i for i, _ in parts])
    total, n = np.zeros((len(texts), len(model.labels))), np.zeros(len(texts), "int64")
    ends = np.cumsum([len(part) for _, part in parts])
    cuts = [0, *(np.flatnonzero(np.diff(ends // CHUNK)) + 1), len(parts)]
    for a, b in zip(cuts, cuts[1:]):
        words = Words.of([part for _, part in parts[a:b]])
        if len(words.first):
            chance = marginals(model.scores(words), model.transitions, words.doc)
            first = np.flatnonzero(np.diff(words.doc, prepend=-1))
            at = owner[a + words.doc[first]]
            np.add.at(total, at, np.add.reduceat(chance, first, axis=0))
            np.add.at(n, at, np.diff(first, append=len(chance)))
    return total, n
