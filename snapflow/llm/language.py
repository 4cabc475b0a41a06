"""Language identification with a blended-spectrum string kernel.

The kernel of two texts is the cosine of their sets of character n-grams of
one to three letters, hashed into a fixed number of places.  A bounded sample
of labelled documents is compared with some of its own rows, the landmarks
(the Nystroem method), and one ridge regression per language is fitted on
those kernel values.  Scoring is one matrix product of a batch of texts with
the landmarks and a second one with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .sampling import sample_per_class
from .tables import held_out, read_table

PLACES = 4096
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 128
RIDGE = 1e-3
BATCH = 256
CHARS_AT_ONCE = 1 << 20
UNKNOWN = "und"
# How far from a mere guess to certainty a score must lie.  With four languages a guess scores 0.25; held-out texts of
# some forty letters scored 0.4 or more, texts in other languages 0.35 at most.
MIN_CERTAINTY = 0.15
MIN_LETTERS = 40

# Odd multipliers that mix up to three neighbouring characters.
MIX = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


def present_ngrams(text: str) -> np.ndarray:
    """Which of the ``PLACES`` hashed n-grams of one to three characters the text has."""
    present = np.zeros(PLACES, dtype=bool)
    for start in range(0, len(text), CHARS_AT_ONCE):
        part = text[start:start + CHARS_AT_ONCE + 2].lower()
        chars = np.frombuffer(part.encode("utf-32-le", "replace"), dtype=np.uint32)
        code = np.zeros(len(chars), dtype=np.uint32)
        for n in range(min(3, len(chars))):
            code = (code[:len(chars) - n] + chars[n:]) * MIX[n]
            present[code >> np.uint32(20)] = True
    return present


def _kernel(texts: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    shared = texts.astype(np.float32) @ landmarks.T.astype(np.float32)
    sizes = np.sqrt(np.outer(texts.sum(1), landmarks.sum(1)))
    return shared / np.maximum(sizes, 1)


@dataclass
class LanguageModel:
    """Landmark n-grams and the regression weights of each language."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Regression value of each text (row) for each language, about 1 for its own and -1 for others."""
        ngrams = np.stack([present_ngrams(t) for t in texts])
        kernel = _kernel(ngrams, self.landmarks)
        return np.column_stack([kernel, np.ones(len(texts))]) @ self.weights


def fit_languages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang",
                  per_language: int = SAMPLE_PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Model from at most ``per_language`` labelled documents of each language; None without any.

    Only the n-gram sets of the sample, half a kilobyte each, reach the driver.
    """
    usable = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{lang}`").alias("label"),
                         F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    chosen = sample_per_class(usable, per_language)
    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(present_ngrams(t)).tobytes() for t in texts])

    rows = chosen.select("label", "doc_id", packed("text").alias("ngrams")).orderBy(F.xxhash64("doc_id"), "doc_id", "ngrams").collect()
    if not rows:
        return None
    languages = sorted({r["label"] for r in rows})
    ngrams = np.unpackbits(np.stack([np.frombuffer(r["ngrams"], np.uint8) for r in rows]), axis=1).astype(bool)
    labels = np.array([r["label"] for r in rows])
    # Landmarks take turns over the languages.
    turn = np.concatenate([np.arange((labels == name).sum()) for name in languages])
    by_language = np.concatenate([np.flatnonzero(labels == name) for name in languages])
    marks = ngrams[by_language[np.argsort(turn, kind="stable")][:max(landmarks, len(languages))]]
    inputs = np.column_stack([_kernel(ngrams, marks), np.ones(len(rows))]).astype(np.float64)
    targets = np.where(labels[:, None] == np.array(languages), 1.0, -1.0)
    # The penalty is the norm that the kernel gives to a function of the landmarks.
    penalty = np.zeros((len(marks) + 1,) * 2)
    penalty[:-1, :-1] = _kernel(marks, marks)
    penalty += 1e-6 * np.eye(len(penalty))
    weights = np.linalg.solve(inputs.T @ inputs + RIDGE * len(rows) * penalty, inputs.T @ targets)
    return LanguageModel(languages, marks, weights.astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) of each whole text.

    A null text or one without a letter is ``und`` with score 0, as is every
    text without a model.  Columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, score double")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = np.full(len(batch), UNKNOWN, dtype=object)
            best = np.zeros(len(batch))
            readable = [i for i, t in enumerate(batch) if model and t and any(map(str.isalpha, t))]
            for start in range(0, len(readable), BATCH):
                at = readable[start:start + BATCH]
                values = model.scores([batch.iloc[i] for i in at])
                names[at] = np.array(model.languages, dtype=object)[values.argmax(1)]
                best[at] = np.clip((values.max(1) + 1) / 2, 0, 1)
            yield pd.DataFrame({"lang_pred": names, "score": best})

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*kept, judged(F.col(f"`{text}`")).alias("__judged")).select(*kept, "__judged.*")


def keep_identified(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents whose language is none of those that the labels name.

    Rejected are null texts, those without a letter, and texts of ``MIN_LETTERS``
    letters or more whose score is close to a guess (``MIN_CERTAINTY``); shorter
    ones say too little to be judged, and one language alone rejects no text.
    A missing ``lang`` is filled in; other columns stay, whatever their names.
    Without labels there is no model; then only null texts and those without a
    letter are dropped.
    """
    model = fit_languages(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    own = {c: f"__own_{c}" for c in ("lang_pred", "score")}
    judged = identify(docs.withColumnsRenamed(own), model)
    short = F.length(F.regexp_replace(F.substring("text", 1, 50 * MIN_LETTERS), r"\P{L}", "")) < MIN_LETTERS
    guess = 1 / len(model.languages)
    least = guess + MIN_CERTAINTY * (1 - guess) if guess < 1 else 0.0
    known = (F.col("lang_pred") != UNKNOWN) & ((F.col("score") >= least) | short)
    return judged.where(known).select(*[
        F.coalesce("lang", "lang_pred").alias(c) if c == "lang" else F.col(f"`{own.get(c, c)}`").alias(c) for c in docs.columns])


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learnt from four fifths of its labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model).drop("text")
