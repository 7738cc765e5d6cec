"""Toxicity classifier with counterfactual regularisation.

A logistic regression over words and word beginnings (so inflected forms of an
insult count alike). Labelled texts that name a group are copied with the group's
name swapped for a comparable one; all others are given a name first. Training
penalises every change that a swap makes to the score: neutral mentions of a group
then don't count as toxic merely because the group is often insulted in the
training texts, or because its name begins like an insult.

The model is fitted on a bounded sample of labelled documents; scoring reads
every whole text.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.llm.text import among, per_text, plain_words, word_hashes

SAMPLE_ROWS = 8_000
FEATURES = 1_000
THRESHOLD = 0.3
PREFIXES = (4, 5, 6)

# Names of groups that may stand in for each other in a sentence.
GROUPS = (
    ("women", "men"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "locals"),
    ("frauen", "männer"),
    ("femmes", "hommes"),
    ("mujeres", "hombres"),
)


def swaps(groups: tuple[tuple[str, ...], ...] = GROUPS) -> dict[bytes, bytes]:
    """Each name with the next one of its group."""
    return {a.encode(): b.encode() for g in groups for a, b in zip(g, g[1:] + g[:1])}


def features_of(word: bytes) -> list[bytes]:
    """The word itself, and its beginnings marked with a star."""
    return [word, *(word[:n] + b"*" for n in PREFIXES if len(word) >= n)]


def features(words: set[bytes]) -> tuple[list[bytes], np.ndarray]:
    """All features of some words, and their hashes."""
    names = [f for w in words for f in features_of(w)]
    return names, word_hashes(names)


def presence(words: set[bytes], chosen: np.ndarray) -> np.ndarray:
    """Which of the chosen features (ascending hashes) some words have, as 0 or 1."""
    return among(chosen, np.sort(features(words)[1])).astype(np.float32)


class Model(NamedTuple):
    intercept: float
    weights: dict[bytes, float]

    def score(self, text: bytes | None) -> tuple[float]:
        """Probability that a text is toxic; a text without words gets the intercept's."""
        present = {f for w in set(plain_words(text)) for f in features_of(w) if f in self.weights}
        return (float(1 / (1 + np.exp(-self.intercept - sum(self.weights[f] for f in sorted(present))))),)


def choose_features(found: list[np.ndarray], labels: np.ndarray, always: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the features whose presence differs most between the classes, in standard errors, and ``always``."""
    keys, total = np.unique(np.concatenate(found), return_counts=True)
    toxic_keys, counts = np.unique(np.concatenate([f for f, label in zip(found, labels) if label]), return_counts=True)
    toxic = np.zeros(len(keys))
    toxic[np.searchsorted(keys, toxic_keys)] = counts
    n1, n0 = labels.sum(), (1 - labels).sum()
    pooled = (total + 1) / (n1 + n0 + 2)
    strength = np.abs(toxic / n1 - (total - toxic) / n0) / np.sqrt(pooled * np.maximum(1 - pooled, 1e-9) * (1 / n1 + 1 / n0))
    strength[total < 3] = 0
    best = np.argsort(-strength, kind="stable")[:size]
    return np.union1d(keys[best[strength[best] > 0]], np.intersect1d(keys, always))


def largest_square(x: np.ndarray, rounds: int = 30) -> float:
    """Largest squared singular value by power iteration, with a margin for what it still lacks."""
    v = np.ones(x.shape[1], np.float32)
    for _ in range(rounds):
        v = x.T @ (x @ (v / (np.linalg.norm(v) + 1e-12)))
    return 1.1 * float(np.linalg.norm(v))


def fit(texts: list[bytes | None], labels: list[int], groups=GROUPS, penalty: float = 10.0, ridge: float = 1e-4, size: int = FEATURES, steps: int = 300) -> Model:
    """Fit the classifier by accelerated gradient descent.

    The loss is the mean log loss, plus ``ridge`` times the squared weights,
    plus ``penalty`` times the mean squared change of the score (before the
    logistic function) when group names are swapped. A text without any takes one
    of them in turn, as if it were added to the text. Besides the names' own, the
    model uses the ``size`` features that tell the classes apart best. Texts of one
    class only give a constant score; no texts at all give 0.5.
    """
    y = np.array(labels, dtype=np.float32)
    rate = (y.sum() + 0.5) / (len(y) + 1)
    model = Model(float(np.log(rate / (1 - rate))), {})
    if not 0 < y.sum() < len(y):
        return model
    other = swaps(groups)
    # One text's words are held at a time, and hashes take a tenth of the memory that names would.
    chosen = choose_features([np.unique(features(set(plain_words(t)))[1]) for t in texts], y, features(set(other))[1], size)
    names = [b""] * len(chosen)

    def matrix(rows: list[int], swapped: bool = False) -> np.ndarray:
        x = np.zeros((len(rows), len(chosen)), np.float32)
        for i, row in enumerate(rows):
            found = plain_words(texts[row])
            present, hashes = features({other.get(w, w) for w in found} if swapped else set(found))
            for k in np.flatnonzero(among(hashes, chosen)).tolist():
                column = int(np.searchsorted(chosen, hashes[k]))
                x[i, column] = 1
                names[column] = present[k]
        return x

    x = matrix(list(range(len(texts))))
    named = [i for i, t in enumerate(texts) if not other.keys().isdisjoint(plain_words(t))]
    # Of two names added to the same text, only the features that the text lacks make a difference.
    differ = np.array([presence({a}, chosen) - presence({b}, chosen) for a, b in other.items()] or np.zeros((1, len(chosen)), np.float32))
    change = differ[np.arange(len(x)) % len(differ)] * (1 - x)
    change[named] = matrix(named, swapped=True) - x[named]
    together = change.T @ change / len(x)
    w, b = np.zeros(len(names), np.float32), model.intercept
    ahead, ahead_b = w, b
    # Steps as long as the curvature of the loss allows.
    curve = 0.25 * (largest_square(x) + len(x)) / len(x) + ridge + penalty * largest_square(change) / len(x)
    for k in range(steps):
        miss = 1 / (1 + np.exp(-(x @ ahead + ahead_b))) - y
        slope = x.T @ miss / len(x) + ridge * ahead + penalty * (together @ ahead)
        new, new_b = ahead - slope / curve, ahead_b - miss.mean() / curve
        ahead, ahead_b = new + k / (k + 3) * (new - w), new_b + k / (k + 3) * (new_b - b)
        w, b = new, new_b
    return Model(float(b), {f: float(v) for f, v in zip(names, w) if v})


def train(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Labels that are null or belong to no document are passed over.
    """
    sample = labels.filter("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    # At most sample_rows pairs of numbers, so they can go to every task.
    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(sample), "doc_id")
    texts, marks = [], []
    for row in rows.toLocalIterator():
        texts.append(row.text and bytes(row.text))
        marks.append(int(row.toxic == 1))
    return fit(texts, marks)


def score_toxicity(documents: DataFrame, model: Model, keep: list[str], text: str = "text") -> DataFrame:
    """The model's score of every whole text, in the columns of ``per_text``.

    Null and empty texts get the score of a text without known words. Repeated
    rows are scored one by one.
    """
    return per_text(documents, keep, lambda: model.score, "score double", text)


def fold(column: str, folds: int):
    """Remainder of the id's CRC-32, which splits documents independently of their content."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: whether it was held out of training, its score and the prediction."""
    model = train(documents, labels.filter(fold("doc_id", 4) != 2))
    return score_toxicity(documents, model, ["doc_id"]).select(
        "row.doc_id",
        (fold("row.doc_id", 4) == 2).alias("held_out"),
        "result.score",
        (F.col("result.score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier doesn't call toxic, with all their columns."""
    scored = score_toxicity(documents, train(documents, labels), documents.columns)
    return scored.filter(F.col("result.score") < THRESHOLD).select("row.*")
