"""Toxicity of texts whose insults may be disguised.

Disguised words ("1d10t", "m.o.r.o.n", "s c u m", "cloooown") are restored as
a noisy channel: each character opens the letters it may stand for, which
makes a lattice, and Viterbi decoding picks the path that a character model of
the whole corpus finds likeliest. The restored text is then scored by the
words that labelled documents show to be toxic.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from mailsift.llm.common import bound_arrow_batches, saved
from mailsift.llm.folds import held_out, training_sample

#: Letters that a character may stand for, besides itself.
DISGUISES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou"}

#: Log probability of a disguise, of a dropped separator, of a letter that was repeated, and of a word's end within spaced letters.
DISGUISED, DROPPED, REPEATED, SPLIT = -0.7, -0.3, -0.5, -1.0

ALPHABET = " abcdefghijklmnopqrstuvwxyz"
ORDER = 4

#: A run of at least three letters, as words are read from plain text.
PLAIN = re.compile(r"[a-z]{3,}")

#: Letters set apart by spaces.
SPACED = re.compile(r"\s((?:[a-z0-9@$!|+(*] ){2,}[a-z0-9@$!|+(*])(?!\S)")

#: Letters set apart by dots or the like, or else a run of letters and what may stand for them.
RUN = re.compile(r"(?<![a-z0-9])[a-z0-9@$!](?:[.\-_*/][a-z0-9@$!]){2,}(?![a-z0-9])|[a-z0-9@$!|+(*]+")

#: Single letters with one space, dot or the like between them.
APART = re.compile(r".(?:[ .\-_*/].){2,}")

#: What makes a run suspect: a letter next to a digit or sign, a letter three times in a row, or letters set apart.
SUSPECT = re.compile(r"([a-z])(?:\1\1|[0-9@$!|+(]|\*+[a-z])|[0-9@$!|+(][a-z]|[.\-_*/][a-z0-9@$!][.\-_*/]")

#: A word with a letter twice in a row.
DOUBLED = re.compile(r"\b[a-z]*?([a-z])\1[a-z]*")

#: Signs that may stand for letters or just stand beside a word.
SIGNS = "@$!|+(*"

#: Accents and other marks that follow their letter in decomposed text, and characters of no width.
MARKS = re.compile("[\u00ad\u200b-\u200f\u2060\ufeff\u0300-\u036f\u1ab0-\u1aff\u1dc0-\u1dff\u20d0-\u20ff\ufe20-\ufe2f]+")

#: Stands for the rest of a character's run: one more letter or none.
ECHO = "="


def plain(text: str | None) -> str:
    """Lower case without accents."""
    text = (text or "").lower()
    return text if text.isascii() else MARKS.sub("", unicodedata.normalize("NFD", text))


class CharacterModel:
    """Probability of a letter after the three before it, backing off to shorter contexts."""

    def __init__(self, counts: dict[int, int]) -> None:
        size = len(ALPHABET)
        grams = np.zeros(size**ORDER)
        grams[list(counts)] = list(counts.values())
        grams = grams.reshape((size,) * ORDER)
        chance = np.full(size, 1 / size)
        for n in range(1, ORDER + 1):  # longer contexts count as much as they have been seen
            seen = grams.sum(axis=tuple(range(ORDER - n)))
            chance = (seen + 5 * chance) / (seen.sum(axis=-1, keepdims=True) + 5)
        self.log = np.log(chance).astype("float32")

    @staticmethod
    def codes(texts: list[str]) -> np.ndarray:
        """Codes of the character sequences of some texts in plain letters."""
        raw = np.frombuffer("   ".join(texts).encode("ascii", "replace"), "uint8").astype("int64") - 96
        raw = np.where((raw > 0) & (raw <= 26), raw, 0)
        out = np.zeros(max(0, len(raw) - ORDER + 1), "int64")
        for j in range(ORDER):
            out = out * len(ALPHABET) + raw[j : len(raw) - ORDER + 1 + j]
        return out


def restore(stretch: str, model: CharacterModel) -> str:
    """The likeliest plain words behind a disguised stretch."""
    spaced = APART.fullmatch(stretch) is not None
    chars = re.sub(r"(.)\1+", r"\1" + ECHO, stretch[::2] if spaced else stretch)
    return _decode(chars, model, spaced)


def _decode(chars: str, model: CharacterModel, spaced: bool) -> str:
    # A state is the last three letters; it keeps its best score and the path that led there: its end, linked to the path before.
    states: dict[tuple[int, int, int], tuple[float, tuple | None]] = {(0, 0, 0): (0.0, None)}
    log = model.log
    for i, char in enumerate(chars):
        echo = char == ECHO and i > 0
        char = chars[i - 1] if echo else char
        letters = [(c, DISGUISED) for c in DISGUISES.get(char, "")] + ([(char, 0.0)] if "a" <= char <= "z" else [])
        follow: dict[tuple[int, int, int], tuple[float, tuple | None]] = {}

        def reach(state: tuple[int, int, int], score: float, path: tuple | None) -> None:
            if state not in follow or follow[state][0] < score:
                follow[state] = (score, path)

        for (a, b, c), (score, path) in states.items():
            if not letters:
                reach((a, b, c), score + DROPPED, path)
            if echo:
                reach((a, b, c), score + REPEATED, path)
            for letter, cost in letters:
                x = ord(letter) - 96
                reach((b, c, x), score + cost + float(log[a, b, c, x]), (path, letter))
                if spaced and c:
                    reach((c, 0, x), score + cost + SPLIT + float(log[a, b, c, 0] + log[b, c, 0, x]), (path, f" {letter}"))
        states = follow
    path, text = max(states.items(), key=lambda s: s[1][0] + float(log[(*s[0], 0)]))[1][1], []
    while path is not None:
        path, end = path
        text.append(end)
    return "".join(reversed(text))


def with_stems(words: set[str], heads: set[str] | None = None) -> set[str]:
    """Words, and the beginnings that at least two of them share, marked by a star.

    Insults inflect and compound; their stem shows where the single forms are
    too rare. Given ``heads``, only stems that begin with one of these four
    letters are looked for.
    """
    inflected = words if heads is None else [w for w in words if w[:4] in heads]
    stems = Counter(w[:n] for w in inflected for n in range(4, min(8, len(w))))
    return words | {f"{stem}*" for stem, n in stems.items() if n > 1}


def suspects(text: str) -> set[str]:
    """The written words of a plain text that may be disguised."""
    spaced = text
    for gap in "\t\n\v\f\r":
        spaced = spaced.replace(gap, " ")
    found, end = set(), 0
    for hit in SUSPECT.finditer(text):
        if hit.start() >= end:
            start, end = spaced.rfind(" ", end, hit.start()) + 1 or end, spaced.find(" ", hit.end())
            end = len(text) if end < 0 else end
            found.add(text[start:end])
    return found


class Reader(dict):
    """Reads the plain words and stems of texts, disguised ones restored.

    Given the ``weighted`` words and stems, it looks for no other stems and
    leaves out words of plain letters that can't be one of them, whichever of
    their repeated letters are dropped.

    Works as a mapping from a disguised word to what it says, and remembers
    those of up to ``LONGEST`` characters.
    """

    KEEP, LONGEST = 200_000, 100

    def __init__(self, model: CharacterModel, weighted: Iterable[str] | None = None) -> None:
        super().__init__()
        self.model = model
        self.heads = None if weighted is None else {w[:4] for w in weighted if w[-1] == "*"}
        self.cores = None if weighted is None else {self._core(w) for w in weighted}

    @staticmethod
    def _core(word: str) -> str:
        """The first two letters of a word without repetition."""
        return re.sub(r"(.)\1+", r"\1", word)[:2]

    def __missing__(self, written: str) -> list[str]:
        if self.cores is not None and written.isascii() and written.isalpha() and self._core(written) not in self.cores:
            runs = set()
        else:
            runs = {form for run in RUN.findall(written) for form in (run, run.lstrip(SIGNS), run.rstrip(SIGNS), run.strip(SIGNS))}
        found = [w for run in sorted(runs) if SUSPECT.search(run) or DOUBLED.search(run) for w in restore(run, self.model).split()]
        if len(written) <= self.LONGEST:
            if len(self) >= self.KEEP:
                self.clear()
            self[written] = found
        return found

    def words(self, text: str | None) -> set[str]:
        text = plain(text)
        found = set(PLAIN.findall(text))
        for written in suspects(text).union(m.group() for m in DOUBLED.finditer(" ".join(found))):
            found.update(self[written])
        for stretch in set(SPACED.findall(f" {text}")):
            found.update(restore(stretch, self.model).split())
        return with_stems(found, self.heads)


def character_model(docs: DataFrame) -> CharacterModel:
    """Count the letter sequences of all texts; as many counts come back as there are sequences of four."""
    bound_arrow_batches(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(ALPHABET) ** ORDER, "int64")
        for batch in batches:
            for low in range(0, len(batch), 100):
                total += np.bincount(CharacterModel.codes([plain(t) for t in batch["text"][low : low + 100]]), minlength=len(total))
        held = np.flatnonzero(total)
        yield pd.DataFrame({"code": held, "n": total[held]})

    rows = docs.select("text").mapInPandas(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    return CharacterModel(dict(zip(rows["code"], rows["n"])))


@dataclass
class Scorer:
    weights: dict[str, float]
    bias: float

    def score(self, words: set[str]) -> float:
        return 1 / (1 + math.exp(-min(30.0, max(-30.0, self.bias + sum(self.weights[w] for w in sorted(self.weights.keys() & words))))))


def learn(docs: DataFrame, labels: DataFrame, model: CharacterModel, each: int = 10_000, evidence: float = 20.0) -> Scorer:
    """Weights of the words that mark toxic documents, from labelled rows that aren't held out.

    ``labels`` has doc_id and toxic (0 or 1). About ``each`` documents of
    either label are used at most. A word counts if its log-likelihood ratio
    for the label is ``evidence`` or more; logistic regression weighs all of
    those.
    """
    labels = labels.where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample = saved(training_sample(labels, "toxic", each))
    read = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<string>")
    def words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = Reader(read.value)
        for texts in batches:
            yield pd.Series([sorted(reader.words(t)) for t in texts])

    rows = saved(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("toxic", words("text").alias("words")))  # 2 * each ids
    total = Counter({r[0]: r[1] for r in rows.groupBy("toxic").count().collect()})
    bad, good = total[1], total[0]
    if not bad or not good:
        return Scorer({}, 5.0 if bad else -5.0)
    counts = rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen * (bad + good) / ((F.col("bad") + F.col("good")) * of))).otherwise(0.0)
    proof = 2 * (part(F.col("bad"), bad) + part(F.col("good"), good))
    strong = counts.withColumn("proof", proof).where((F.col("bad") * good > F.col("good") * bad) & (F.col("proof") >= evidence))
    chosen = sorted(r[0] for r in strong.select("word").collect())
    if not chosen:
        return Scorer({}, math.log(bad / good))
    place = docs.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(chosen)})

    @F.pandas_udf("array<int>")
    def places(texts: pd.Series) -> pd.Series:
        return texts.map(lambda said: sorted(place.value[w] for w in said if w in place.value))

    hits = rows.groupBy("toxic", places("words").alias("said")).count().toPandas()  # 2 * each rows at most
    weights, bias = _regression(hits["said"].tolist(), hits["toxic"].to_numpy("float64"), hits["count"].to_numpy("float64"), len(chosen))
    return Scorer(dict(zip(chosen, weights.tolist())), bias)


def _regression(said: list[np.ndarray], y: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a ridge logistic regression on sets of words, given by their places.

    Newton's method, each step solved by conjugate gradients: memory grows with
    the words said, not with the square of the vocabulary.
    """
    row = np.repeat(np.arange(len(said)), [len(s) + 1 for s in said])
    col = np.concatenate([np.append(s, size) for s in said]).astype("int64")  # the last place is the bias
    ahead = lambda v: np.bincount(row, v[col], len(said))
    back = lambda u: np.bincount(col, u[row], size + 1)
    weights, ridge = np.zeros(size + 1), np.append(np.full(size, 0.1), 1e-6)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(ahead(weights), -30, 30)))
        curve = n * p * (1 - p)
        scale = back(curve) + ridge
        rest = back(n * (y - p)) - ridge * weights
        goal = 1e-10 * np.linalg.norm(rest)
        step, way, near = np.zeros(size + 1), rest / scale, rest @ (rest / scale)
        for _ in range(500):
            if np.linalg.norm(rest) <= goal:
                break
            bent = back(curve * ahead(way)) + ridge * way
            pace = near / (way @ bent)
            step, rest = step + pace * way, rest - pace * bent
            before, near = near, rest @ (rest / scale)
            way = rest / scale + near / before * way
        weights += step
        if np.abs(step).max() < 1e-9:
            break
    return weights[:-1], float(weights[-1])


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, text and ``score`` (0 to 1) of every document; a text without words has the score of its lack of evidence."""
    model = character_model(docs)
    held = docs.sparkSession.sparkContext.broadcast((model, learn(docs, labels, model)))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, scorer = held.value
        reader = Reader(model, scorer.weights)
        for texts in batches:
            yield pd.Series([scorer.score(reader.words(t)) for t in texts], dtype="float64")

    return docs.select("doc_id", "text", score("text").alias("score"))
