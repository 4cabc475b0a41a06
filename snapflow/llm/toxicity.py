"""Toxicity scoring by weak supervision.

Many voters judge a text: one for each stem (word beginning) that labelled
toxic documents use far more often, one for each fixed lexicon of insults,
and one for each pattern of address.  A generative model with two classes
estimates, from the votes alone, how often each voter fires in each class and
how voters move together, and gives every sampled document a probability.  A
linear classifier on the signals behind the votes is trained on those
probabilities and scores the whole corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import sample_per_class
from .tables import held_out, read_table

SAMPLE_PER_LABEL = 3000
STEMS = 400
STEM_CHARS = (4, 5, 6, 7)
STRONG_VOTE = 4.0

# Words that insult a person, by kind.
LEXICONS = {
    "stupidity": ("idiot", "idiots", "moron", "morons", "stupid", "dumb", "imbecile", "cretin", "fool", "clown"),
    "worth": ("trash", "worthless", "pathetic", "loser", "losers", "useless", "garbage", "failure"),
    "disgust": ("scum", "disgusting", "filth", "filthy", "vermin", "vile", "repulsive", "subhuman"),
}
# Ways in which an insult is aimed at somebody.
PATTERNS = {
    "address": r"\byou(?:'re| are)? (?:an? |such an? |all )?(?:\w+ )?(?:idiot|moron|loser|clown|trash|scum|pathetic|stupid)",
    "threat": r"\b(?:shut up|go away and die|kill yourself|i will (?:hurt|kill) you|drop dead)\b",
}
WORD = re.compile(r"[^\W\d_]+")


def text_signals(text: str, known: frozenset | None = None) -> list[str]:
    """Signals that a text gives: ``stem`` for a word that starts so, ``stem+`` for two or more such words.

    Only signals in ``known`` are returned if it is given.  Lexicons and
    patterns give signals of their own.
    """
    lowered = text.lower()
    words = set(WORD.findall(lowered))
    heads = None if known is None else {k[:STEM_CHARS[0]] for k in known}
    stems = Counter(w[:n] for w in words if heads is None or w[:STEM_CHARS[0]] in heads
                    for n in STEM_CHARS if len(w) >= n)
    found = [*stems, *(f"{stem}+" for stem, n in stems.items() if n > 1)]
    if known is not None:
        found = [x for x in found if x in known]
    found += [f"lexicon {name}" for name, listed in LEXICONS.items() if not words.isdisjoint(listed)]
    return found + [f"pattern {name}" for name, shape in PATTERNS.items() if re.search(shape, lowered)]


def label_probabilities(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """Probability of class 1 for each row of 0/1 ``votes``, without any labels.

    Expectation maximisation of two classes whose voters fire at their own
    rates and share one covariance, so voters that repeat each other are not
    counted twice.  ``prior`` is the share of class 1 to start from; the class
    whose voters fire more is class 1.
    """
    fired = votes.mean(1)
    belief = (fired > np.quantile(fired, 1 - prior)).astype(float)
    if belief.sum() in (0, len(belief)):
        return np.full(len(votes), prior)
    for _ in range(rounds):
        share = np.clip(belief.mean(), 1e-3, 1 - 1e-3)
        rate_1 = belief @ votes / max(belief.sum(), 1e-9)
        rate_0 = (1 - belief) @ votes / max((1 - belief).sum(), 1e-9)
        away = votes - np.outer(belief, rate_1) - np.outer(1 - belief, rate_0)
        together = away.T @ away / len(votes) + 0.01 * np.eye(votes.shape[1])
        weight = np.linalg.solve(together, rate_1 - rate_0)
        odds = (votes - (rate_1 + rate_0) / 2) @ weight + np.log(share / (1 - share))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - belief).max() < 1e-4:
            break
        belief = new
    return new


def fit_linear(inputs: np.ndarray, targets: np.ndarray, ridge: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights of a logistic regression on soft targets by Newton steps; the last one is the constant."""
    inputs = np.column_stack([inputs, np.ones(len(inputs))])
    weights, penalty = np.zeros(inputs.shape[1]), ridge * np.eye(inputs.shape[1])
    penalty[-1, -1] = 1e-6
    for _ in range(steps):
        guess = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (guess - targets) + penalty @ weights
        curve = (inputs * (guess * (1 - guess) + 1e-6)[:, None]).T @ inputs + penalty
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    """Weight of each signal, and the constant."""

    weights: dict[str, float]
    constant: float

    def score(self, text: str | None) -> float:
        """Probability that the text is toxic."""
        odds = self.constant + sum(self.weights.get(x, 0.0) for x in text_signals(text or "", self.known))
        return float(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    def __post_init__(self):
        self.known = frozenset(k for k in self.weights if " " not in k)


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL,
                 stems: int = STEMS) -> ToxicityModel:
    """Model from at most ``per_label`` labelled documents of each class.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  The labels serve to find stems and the share of toxic text;
    the classifier learns from the voters' probabilities.
    """
    chosen = sample_per_class(labels.select("doc_id", F.col("toxic").alias("label")), per_label)
    # At most a few thousand ids; the texts that bear them count once each, so repeated ids don't multiply.
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id").distinct()
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = max(sizes.get(1, 0), 1), max(sizes.get(0, 0), 1)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                seen[label].update(x for x in text_signals(text) if " " not in x)
        rows = [(x, label, n) for label, found in seen.items() for x, n in found.items()]
        yield pd.DataFrame(rows, columns=["signal", "label", "n"])

    totals = (sample.where("label IN (0, 1)").mapInPandas(counted, "signal string, label int, n bigint")
              .groupBy("signal").agg(F.sum(F.expr("n * label")).alias("toxic"), F.sum(F.expr("n * (1 - label)")).alias("clean")))
    rate_1, rate_0 = F.col("toxic") / toxic, F.col("clean") / clean
    # How surely the two rates differ, in standard errors.
    surely = (rate_1 - rate_0) / F.sqrt(rate_1 / toxic + rate_0 / clean + 1 / (toxic * toxic))
    best = [r["signal"] for r in totals.where((rate_1 > 3 * rate_0) & (surely > STRONG_VOTE))
            .orderBy(surely.desc(), "signal").limit(stems).select("signal").collect()]
    names = best + [f"lexicon {x}" for x in LEXICONS] + [f"pattern {x}" for x in PATTERNS]
    place, known = {name: i for i, name in enumerate(names)}, frozenset(best)

    @F.pandas_udf("array<int>")
    def fired(texts: pd.Series) -> pd.Series:
        return pd.Series([[place[x] for x in text_signals(t, known)] for t in texts])

    rows = sample.select(fired("text").alias("at")).collect()
    votes = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        votes[i, row["at"]] = 1
    if not len(rows):
        return ToxicityModel({f"lexicon {x}": 3.0 for x in LEXICONS}, -2.0)
    weights = fit_linear(votes, label_probabilities(votes, toxic / (toxic + clean)))
    return ToxicityModel(dict(zip(names, weights[:-1].tolist())), float(weights[-1]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) of each whole text.

    Null counts as empty.  Columns of these names are replaced.
    """

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("score", "predicted")]
    return docs.select(*kept, scored(F.col(f"`{text}`")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return score_toxicity(docs, fit_toxicity(docs, labels)).drop("text")
