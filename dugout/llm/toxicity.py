"""Toxicity scores that see through disguised spelling.

Readers of ``1d10t``, ``i d i o t`` or ``idiooot`` see the word that the writer meant. This module treats such spellings as
the output of a noisy channel: each sign stands for some letters, a separator may stand for nothing, and a long repetition
for one or two letters. The likeliest original under a character language model of the whole corpus is found with the
Viterbi algorithm. A logistic regression over the words of the restored text then gives the score.

A word can also be cut in two (``stup id``) or hide among others (``theidiotsaid``) without any odd sign. So every text is searched,
without its separators, for the words that tell toxic texts apart. Where one shows up inside or across written words, the language
model decides whether it is meant.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.kept import forget, kept
from dugout.llm.training import SparseRows, descend, labelled_sample, sigmoid
from dugout.sources.sinks import cut_lineage

#: Signs used in place of letters, with the letters each may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou", "€": "e",
}
#: Costs of the channel: a lookalike, and a repetition shortened.
LOOKALIKE_COST, SHORTEN_COST = -0.5, -0.1
#: The cost of a gap that is not written, and what a telling word gains as a reading of signs that would spell it.
SPLIT_COST, TELLING_GAIN = -3.0, 1.5

LETTERS = "abcdefghijklmnopqrstuvwxyz"
#: The model's alphabet: a gap between words, 26 letters, and one class for every other letter.
SIGNS = 28
GAP, OTHER = 0, 27

#: Short pieces with any separators between them, as in ``i d i o t``, ``id-iot`` or ``(i  d.io t)``.
_PIECE = r"(?:[^\W_]|[@$!|+€]){1,3}+(?![^\W_])"
SPACED = re.compile(rf"(?<![^\W_])(?<![@$!|+€]){_PIECE}(?:[\s.\-_*]++{_PIECE})+")
#: What short pieces have that are no plain words in a row: a lookalike, or two single signs next to each other.
ODD_PIECES = re.compile(r"[0-9@$!|+*€]|(?<![^\W_])[^\W_][\s.\-_*]++[^\W_](?![^\W_])")
#: What a disguise has: a lookalike, a letter repeated three times, or a separator between letters.
DISGUISE = re.compile(r"[0-9@$!|+*€]|([a-z])\1\1|[^\W_][\s.\-_]++[^\W_]")
LATIN = re.compile("[a-z]")
#: What is written for one sign of the original, or for none: separators in a row, or a repetition.
WRITTEN = re.compile(r"([\s.\-_*]+)|(.)\2*", re.S)
SEPARATORS = b" \t\n\r\x0b\x0c.-_*"
#: Words of this length are rare and always decoded. Shorter ones are when they look disguised, or when a telling word runs through them.
LONG_WORD = 24
#: How many signs of the words around a telling word are compared.
CONTEXT = 40
#: Signs that look alike, each folded into the first of its group, to search texts for words in any spelling.
ALIKE = ["il1!|", "o0", "z2", "e3", "a4@", "s5$", "t7+", "b8", "g69"]
FOLD = bytes.maketrans("".join(g[1:] for g in ALIKE).encode(), "".join(g[0] * (len(g) - 1) for g in ALIKE).encode())
EDGES = ".,;:?\"'()[]{}<>#%&~-_=/\\“”‘’«»"


def _sign_table() -> np.ndarray:
    table = np.array([OTHER if chr(c).isalpha() else GAP for c in range(0x3000)], np.int32)
    for number, letter in enumerate(LETTERS, 1):
        table[ord(letter)] = table[ord(letter.upper())] = number
    return table


def count_signs(texts: Iterable[str]) -> np.ndarray:
    """How often each sequence of three signs occurs in the texts."""
    table, counts = _sign_table(), np.zeros(SIGNS**3, np.int64)
    for text in texts:
        signs = table[np.minimum(np.frombuffer((" " + text + " ").encode("utf-32-le", "replace"), "<u4"), 0x2FFF)]
        counts += np.bincount((signs[:-2] * SIGNS + signs[1:-1]) * SIGNS + signs[2:], minlength=SIGNS**3)
    return counts


def character_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log probabilities of a sign after the two before it, from all texts of the corpus.

    Each task counts its own texts. Their counts are summed by sequence, so the result has 28³ numbers at any scale.
    """

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        total = np.zeros(SIGNS**3, np.int64)
        for frame in frames:
            total += count_signs(frame["text"])
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"sequence": seen, "n": total[seen]})

    texts = documents.select(F.col(text).cast("string").alias("text")).where("text is not null")
    rows = texts.mapInPandas(count, "sequence long, n long").groupBy("sequence").agg(F.sum("n").alias("n")).collect()
    counts = np.full(SIGNS**3, 0.1)
    for row in rows:
        counts[row["sequence"]] += row["n"]
    counts = counts.reshape(SIGNS, SIGNS, SIGNS)
    return np.log(counts / counts.sum(axis=2, keepdims=True))


class Restorer:
    """Restores disguised words, remembering those it has seen. ``telling`` words are looked for inside and across words."""

    def __init__(self, model: np.ndarray, telling: Iterable[str] = (), known_words: int = 200_000):
        self.model, self.limit, self.known, self.options = model.reshape(-1, SIGNS).tolist(), known_words, {}, {}
        self.numbers = {letter: n for n, letter in enumerate(LETTERS, 1)} | {" ": GAP}
        self.telling = {}
        for word in telling:
            signs = [re.escape(next((g for g in ALIKE if c in g), c)) for c in word]
            spelled = r"[\s.\-_*]*+".join(f"[{s}]" for s in signs)
            self.telling[word] = word.encode().translate(FOLD), re.compile(spelled)

    def _options(self, written: str) -> list[tuple[str, list[int], float]]:
        """What a sign, a repetition or separators may stand for: the letters, their numbers and the cost."""
        sign, times = written[0], len(written)
        if WRITTEN.match(written)[1]:
            found = [("", 0.0), (" ", 0.0)]
            if "*" in written:
                found += [(x, LOOKALIKE_COST) for x in LOOKALIKES["*"]]
        elif sign in LOOKALIKES:
            found = [(x * n, LOOKALIKE_COST * n) for x in LOOKALIKES[sign] for n in sorted({1, min(times, 2)})]
        else:
            found = [(sign, 0.0), (sign * 2, SHORTEN_COST)] if times > 2 else [(written, 0.0)]
        return [(x, [self.numbers.get(c, OTHER if c.isalpha() else GAP) for c in x], cost) for x, cost in found]

    def decode(self, word: str) -> str:
        """The likeliest original of a written form (Viterbi over the last two letters), in time linear in its length.

        Any two letters may have a gap between them in the original, and any separator may stand for none.
        """
        model = self.model
        paths: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for written in [*(m[0] for m in WRITTEN.finditer(word)), " end"]:
            options = self.options.get(written)
            if options is None:
                options = [(" ", [GAP], 0.0)]
                if written != " end":
                    options = self._options(written)
                    options = options + [(x + " ", [*n, GAP], cost + SPLIT_COST) for x, n, cost in options if x.strip()]
                if len(self.options) < self.limit:
                    self.options[written] = options
            reached: dict[int, tuple[float, tuple | None]] = {}
            for start, (total, text) in paths.items():
                for letters, numbers, cost in options:
                    state, score = start, total + cost
                    for number in numbers:
                        score += model[state][number]
                        state = state % SIGNS * SIGNS + number
                    if state not in reached or score > reached[state][0]:
                        reached[state] = (score, (text, letters))
            paths = reached
        parts, path = [], max(paths.values(), key=lambda p: p[0])[1]
        while path:
            path, letters = path
            parts.append(letters)
        return "".join(reversed(parts)).strip()

    def _word(self, word: str) -> tuple[str, ...]:
        core = word.strip(EDGES)
        plain = core.strip("!$*|+")
        if not LATIN.search(core) or not (len(core) >= LONG_WORD or DISGUISE.search(core)):
            return (plain,)
        if core[-1] == "!" or core[-1] in "*|+$" and core[-2:-1] == core[-1]:
            core = core.rstrip("!*|+$")
        return tuple(self.decode(core).split()) if len(core) >= LONG_WORD or DISGUISE.search(core) else (core,)

    def likelihood(self, text: str) -> float:
        """The log probability of a text between two gaps under the language model."""
        state = total = 0
        for letter in [*" ".join(text.split()), " "]:
            number = self.numbers.get(letter, OTHER if letter.isalpha() else GAP)
            total += self.model[state][number]
            state = state % SIGNS * SIGNS + number
        return total

    def hidden(self, text: str) -> set[str]:
        """Telling words that run through written words without being one of them, where the language model agrees.

        The model compares the written words with a reading in which the telling word stands alone.
        """
        folded, found = text.encode("utf-8", "replace").translate(FOLD, SEPARATORS), set()
        for word, (letters, spelled) in self.telling.items():
            for m in spelled.finditer(text) if letters in folded else ():
                start, end = m.span()
                before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
                before, after = before[re.search(r"\S*$", before).start() :], re.match(r"\S*", after)[0]
                alone = not (before + after).strip(EDGES) and m[0] == word
                if not alone and self.likelihood(f"{before} {word} {after}") + TELLING_GAIN >= self.likelihood(before + m[0] + after):
                    found.add(word)
        return found

    def words(self, text: str) -> set[str]:
        """The different words of the restored text, in lower case and without punctuation at their ends."""
        text = text.lower()
        if len(self.known) > self.limit:
            self.known.clear()
        found: set[str] = set()
        written = set(text.split())
        # Where telling words are known, they are found across plain short words without decoding those.
        written.update(" ".join(m[0].split()) for m in SPACED.finditer(text) if not self.telling or ODD_PIECES.search(m[0]))
        for word in written.difference(self.known):
            self.known[word] = self._word(word)
        for word in written:
            found.update(self.known[word])
        found |= self.hidden(text)
        found.discard("")
        return found


def word_features(word: str) -> list[str]:
    """The whole word, marked by its end, and its first three to seven letters, so that endings do not hide a stem."""
    return [f"{word}$", *(word[:n] for n in range(3, min(7, len(word)) + 1))]


@dataclass(eq=False)
class ToxicityModel:
    """A fitted scorer: the language model, and the weights of the features that tell toxic texts apart."""

    characters: np.ndarray
    weights: dict[str, float] = field(default_factory=dict)
    bias: float = 0.0
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def telling_words(self, least_weight: float = 0.2, least_letters: int = 4) -> list[str]:
        """Whole words that speak for a toxic text."""
        found = [feature[:-1] for feature, weight in self.weights.items() if feature[-1] == "$" and weight >= least_weight]
        return sorted(w for w in found if len(w) >= least_letters and w.isascii() and w.isalpha())


def score_texts(model: ToxicityModel, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    restorer, known = kept(("toxicity", model.name), lambda: (Restorer(model.characters, model.telling_words()), {}))
    for texts in batches:
        scores = []
        for text in texts:
            hits: set[str] = set()
            for word in restorer.words(text or ""):
                features = known.get(word)
                if features is None:
                    if len(known) > restorer.limit:
                        known.clear()
                    features = known[word] = tuple(f for f in word_features(word) if f in model.weights)
                hits.update(features)
            scores.append(model.bias + sum(model.weights[f] for f in sorted(hits)))
        yield pd.Series(sigmoid(np.array(scores, float)))


def fit(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    per_class: int = 4000,
    min_texts: int = 4,
    doc_id: str = "doc_id",
    text: str = "text",
) -> ToxicityModel:
    """Learn a model: characters from all texts, word weights from at most about ``per_class`` labelled texts per class.

    A feature is used when at least ``min_texts`` sampled texts have it and its share differs between the classes by more
    than chance allows. Labels other than 0 and 1, and rows of the held-out fold, are ignored. Without examples of both
    classes every text gets the share of toxic ones, or 0 when there are no labels at all.
    """
    characters = character_model(documents, text)

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget()
        restorer = Restorer(characters)
        for frame in frames:
            found = [sorted({f for w in restorer.words(t) for f in word_features(w)}) for t in frame["text"]]
            yield pd.DataFrame({"features": found, "label": frame["label"], "weight": frame["weight"]})

    asked = F.when(F.col(label).isin(0, 1), F.col(label).cast("int"))
    sample = labelled_sample(documents, labels, asked, per_class, doc_id, text)
    sample = cut_lineage(sample.mapInPandas(features, "features array<string>, label int, weight double"), "toxicity-sample")
    share = sample.agg(F.avg("label")).first()[0]
    if share in (None, 0.0, 1.0):
        return ToxicityModel(characters, {}, 20.0 if share else -20.0)
    counts = sample.select("label", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.count("*").alias("texts"), F.sum("label").alias("toxic")
    )
    surprise = F.abs(F.col("toxic") - share * F.col("texts")) / F.sqrt(share * (1 - share) * F.col("texts"))
    useful = counts.where(F.col("texts") >= min_texts).withColumn("surprise", surprise).where("surprise > 4")
    chosen = sorted(r[0] for r in useful.select("feature").collect())  # no more than the bounded sample has
    numbers = {feature: n for n, feature in enumerate(chosen)}

    def places(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [np.array(sorted(numbers[x] for x in f if x in numbers), np.int64).tobytes() for f in frame["features"]]
            yield pd.DataFrame({"places": found, "label": frame["label"], "weight": frame["weight"]})

    rows = sample.mapInPandas(places, "places binary, label int, weight double").toPandas()
    toxic, weight = rows["label"].to_numpy(float), rows["weight"].to_numpy(float)
    matrix = SparseRows([np.frombuffer(p, np.int64) for p in rows["places"]])
    weight = weight / weight.sum()

    def gradient(x: np.ndarray) -> np.ndarray:
        error = weight * (sigmoid(matrix.dot(x[:-1]) + x[-1]) - toxic)
        return np.append(matrix.back(error, len(chosen)) + 1e-4 * x[:-1], error.sum())

    x = descend(gradient, np.zeros(len(chosen) + 1), steps=400, rate=0.05)
    return ToxicityModel(characters, dict(zip(chosen, x[:-1].tolist())), float(x[-1]))


def with_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """Add each text's score from 0 to 1. NULL and empty texts get the score of a text without any telling word.

    Rows and other columns stay as they are; a column named as ``into`` is replaced.
    """
    score = F.pandas_udf(_scorer(model), "double")
    return documents.withColumn(into, score(F.col(text).cast("string")))


def _scorer(model: ToxicityModel):
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from score_texts(model, batches)

    return score
