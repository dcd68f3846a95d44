"""Toxicity of texts written to evade filters: a noisy-channel decoder before a word model.

Writers hide words by swapping letters for look-alike signs (``1d10t``), by spacing letters out
(``i d i o t``) or by repeating them (``idiooot``). Such a string is a lattice of possible letters;
the path that a character trigram model of the corpus finds most likely is the restored word. A
logistic model over words and word beginnings then scores the restored text.

The character model counts every document. The word model learns from a bounded sample of labelled
documents, chosen by a hash of their ids.
"""

from __future__ import annotations

import dataclasses
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.store import id_and_text, stored, text_slices

# Letters that each sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
SIGNS = re.escape("".join(LOOKALIKES))
LETTER = r"[^\W\d_]"
ANY = rf"(?:{LETTER}|[{SIGNS}])"
# Four or more single letters or signs set apart by one sign or space; a word that mixes letters and look-alike
# signs; or a word with a letter three times in a row. Only matches that hold a letter are restored.
SPACED = rf"(?:{ANY}[ .*_-]){{3,}}{ANY}"
DISGUISED = re.compile(
    rf"(?<![\w{SIGNS}]){SPACED}(?![\w{SIGNS}])"
    rf"|(?<![\w{SIGNS}])(?=[{SIGNS}]*{LETTER})(?={LETTER}*[{SIGNS}]){ANY}+(?!\w)"
    rf"|(?<!\w){LETTER}*({LETTER})\1\1{LETTER}*(?!\w)"
)
SPACED = re.compile(SPACED)
WORD = re.compile(LETTER + "+")
HAS_LETTER = re.compile(LETTER)
CLASSES = 32  # boundary, a to z, and five classes of other letters


def _class_of(letter: str) -> int:
    if "a" <= letter <= "z":
        return ord(letter) - 96
    return 27 + ord(letter) % 5 if letter.isalpha() else 0


LOW_CLASSES = np.array([_class_of(chr(c).lower()[0]) for c in range(0x3000)], np.int64)


def _trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES**3, np.int64)
    for batch in batches:
        for texts in text_slices(x.as_py() for x in batch.column("text")):
            codes = np.frombuffer(f"  {'  '.join(texts)} ".encode("utf-32-le"), np.uint32)
            kinds = np.where(codes < len(LOW_CLASSES), LOW_CLASSES[np.minimum(codes, len(LOW_CLASSES) - 1)], 27)
            counts += np.bincount((kinds[:-2] * CLASSES + kinds[1:-1]) * CLASSES + kinds[2:], minlength=len(counts))
    some = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["trigram", "n"])


def character_model(documents: DataFrame) -> np.ndarray:
    """Log probability of each character class after two others, from all documents.

    At most 32 768 counts reach the driver, however large the table is.
    """
    counts = np.full(CLASSES**3, 0.1)
    totals = documents.select("text").mapInArrow(_trigrams, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n"))
    for trigram, n in totals.collect():
        counts[trigram] += n
    table = counts.reshape(CLASSES, CLASSES, CLASSES)
    return np.log(table / table.sum(axis=2, keepdims=True))


def restore(disguised: str, model: list) -> str:
    """The most likely reading of a disguised word: a Viterbi search over its lattice.

    Each run of one character may be read as one or two letters, and a look-alike sign as itself, which
    ends a word. Between spaced letters single signs are no letters, and a new word may begin at each.
    The state is the pair of the last two letters' classes.
    """
    string = disguised.lower()
    spaced = SPACED.fullmatch(string) is not None
    runs = [(sign, 1) for sign in string[::2]] if spaced else [(sign, len(list(run))) for sign, run in itertools.groupby(string)]
    paths = {(0, 0): (0.0, None)}  # the second value links a path's last reading to those before
    for number, (sign, length) in enumerate(runs):
        letters = LOOKALIKES.get(sign, sign)
        readings = [(x * n, 0.0 if n == length else -1.0) for x in letters for n in range(1, min(length, 2) + 1)]
        if sign in LOOKALIKES:
            readings.append((sign * length, 0.0))
        if spaced and number:
            readings += [(" " + reading, cost) for reading, cost in readings]
        following: dict = {}
        for (a, b), (score, path) in paths.items():
            for reading, cost in readings:
                p, q, total = a, b, score + cost
                for letter in reading:
                    c = _class_of(letter)
                    total += model[p][q][c]
                    p, q = q, c
                if (p, q) not in following or following[p, q][0] < total:
                    following[p, q] = (total, (path, reading))
        paths = following
    path = max(((score + model[a][b][0], path) for (a, b), (score, path) in paths.items()), key=lambda end: end[0])[1]
    read = []
    while path:
        path, reading = path
        read.append(reading)
    return "".join(reversed(read))


class Restorer:
    """Restores whole texts, and remembers up to ``keep`` disguised words."""

    def __init__(self, model: np.ndarray, keep: int = 100_000):
        self.model, self.keep, self.known = model.tolist(), keep, {}

    def _word(self, match: re.Match) -> str:
        word = match.group()
        if not HAS_LETTER.search(word):
            return word
        if word not in self.known:
            if len(self.known) >= self.keep:
                self.known.clear()
            self.known[word] = restore(word, self.model)
        return self.known[word]

    def __call__(self, text: str) -> str:
        return DISGUISED.sub(self._word, text)


def features_of(word: str) -> list[str]:
    """A word and its beginnings of three to six letters, marked with a hyphen."""
    return [word, *(word[:n] + "-" for n in range(3, min(6, len(word)) + 1))]


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs: the character model, a weight per feature, and the bias."""

    characters: np.ndarray
    weights: dict[str, float]
    bias: float


class Scorer:
    """Scores restored texts; remembers which features each word has."""

    def __init__(self, model: ToxicityModel, keep: int = 300_000):
        self.model, self.keep, self.restored = model, keep, Restorer(model.characters)
        self.known: dict[str, tuple[str, ...]] = {}

    def __call__(self, text: str) -> float:
        found: set[str] = set()
        if len(self.known) > self.keep:
            self.known.clear()
        for word in set(WORD.findall(self.restored(text).lower())):
            have = self.known.get(word)
            if have is None:
                have = self.known[word] = tuple(f for f in features_of(word) if f in self.model.weights)
            if have:
                found.update(have)
        logit = self.model.bias + sum(self.model.weights[f] for f in sorted(found))
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def _sample_features(characters):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        restored = Restorer(characters.value)
        for batch in batches:
            found = [
                sorted({f for w in set(WORD.findall(restored(t.as_py()).lower())) for f in features_of(w)})
                for t in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("label"), pa.array(found, pa.list_(pa.string()))],
                names=["doc_id", "label", "features"],
            )

    return emit


def train(
    documents: DataFrame, labels: DataFrame, max_documents: int = 6000, max_features: int = 4000, steps: int = 200
) -> ToxicityModel:
    """Fit the model on ``labels`` (doc_id, label 0 or 1).

    The character model counts all documents. The word model sees at most ``max_documents`` labelled
    documents and keeps the ``max_features`` features that tell the labels apart best. Repeated labels
    of one document count once, as 1 if any is 1. Without any labels every text scores one half.
    """
    characters = character_model(documents)
    shared = documents.sparkSession.sparkContext.broadcast(characters)
    once = labels.where(F.col("label").isNotNull()).groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    chosen = stored(once.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents), "toxicity-sample")
    sample = stored(
        documents.select("doc_id", "text").join(chosen, "doc_id").mapInArrow(_sample_features(shared), "doc_id long, label int, features array<string>"),
        "toxicity-features",
    )
    totals = {label: n for label, n in sample.groupBy("label").count().collect()}
    ones, zeros = totals.get(1, 0), totals.get(0, 0)
    if not ones + zeros:
        return ToxicityModel(characters, {}, 0.0)
    share = (F.col("ones") + F.col("zeros")) / F.lit(ones + zeros)
    apart = F.abs(F.col("ones") / F.lit(max(ones, 1)) - F.col("zeros") / F.lit(max(zeros, 1))) / F.sqrt(share * (1 - share) + 1e-6)
    best = stored(
        sample.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("label").alias("ones"), F.sum(1 - F.col("label")).alias("zeros"))
        .orderBy(F.desc(apart), "feature")
        .limit(max_features)
        .select("feature", F.col("feature").alias("chosen")),
        "toxicity-words",
    )
    rows = (
        sample.select("doc_id", "label", F.explode_outer("features").alias("feature"))
        .join(best, "feature", "left")
        .groupBy("doc_id", "label")
        .agg(F.sort_array(F.collect_set("chosen")).alias("features"))
        .orderBy("doc_id")
        .collect()
    )
    names = sorted({f for r in rows for f in r["features"]})
    number = {f: i for i, f in enumerate(names)}
    truth = np.array([r["label"] for r in rows])
    weights, bias = _logistic([[number[f] for f in r["features"]] for r in rows], truth, len(names), steps)
    return ToxicityModel(characters, {f: float(w) for f, w in zip(names, weights) if w}, bias)


def _logistic(rows: list[list[int]], truth: np.ndarray, width: int, steps: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression on rows of present features, by adaptive gradient steps."""
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    column = np.fromiter(itertools.chain.from_iterable(rows), np.int64, len(row))
    weights, bias, seen, seen_bias = np.zeros(width), 0.0, np.full(width, 1e-8), 1e-8
    for _ in range(steps):
        logit = np.bincount(row, weights[column], minlength=len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - truth) / len(rows)
        slope = np.bincount(column, error[row], minlength=width) + 1e-5 * weights
        seen, seen_bias = seen + slope**2, seen_bias + error.sum() ** 2
        weights = weights - 0.3 * slope / np.sqrt(seen)
        bias -= 0.3 * float(error.sum()) / seen_bias**0.5
    return weights, bias


def toxicity(text: Column, spark: SparkSession, model: ToxicityModel) -> Column:
    """The score of each text, 0 to 1; a null text scores as an empty one."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score = Scorer(shared.value)
        for texts in batches:
            yield pa.array([score(t.as_py() or "") for t in texts], pa.float64())

    return of(text)


def score_documents(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, score, predicted (1 from a score of one half).

    Null and empty texts have no words and score by the bias alone. Repeated rows score alike.
    """
    plain = id_and_text(documents, id_col, text_col)
    scored = plain.select("doc_id", toxicity(F.col("text"), documents.sparkSession, model).alias("score"))
    return scored.select("doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
