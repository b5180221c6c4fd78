"""Quality classifier: a linear hinge-loss model over n-gram indicators scaled by how much more
often a gram occurs in one class than in the other (Wang & Manning, "Baselines and Bigrams").

Every text becomes the set of its words and of its byte pairs, hashed into a fixed number of buckets,
and of the grams "a word and the same word again", told apart only by their share of all words. An indicator is
scaled by its class log-count ratio, the row is brought to unit length, and dual coordinate
descent (Hsieh et al., 2008) fits the separating weights. A logistic curve fitted on rows kept out
of that fit turns margins into scores between 0 and 1, the chance of class 1 among all labelled
documents. Only the bounded training sample is on the driver; scoring runs over whole texts in
Arrow batches.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.labelled import labelled_sample, positive_share
from clicktrail.llm.ngrams import byte_grams
from clicktrail.llm.word_repeats import word_hashes
from clicktrail.sources.tables import read_table

GRAM_BYTES = 2
BUCKET_BITS, WORD_BITS = 16, 18
#: A text with at least so many repeats of the word before, per word, has the indicator of that place.
#: Shares, not counts: ordinary prose repeats words too, and the longer it is, the more.
REPEATS = (0.02, 0.05, 0.1, 0.3)
#: Words added to a text's own for that share, so that a chance repeat or two can't mark a short text.
PADDING = 50
WORDS = (1 << BUCKET_BITS) + len(REPEATS)
SIZE = WORDS + (1 << WORD_BITS)
#: Squared length of the neutral part of every row, so that few grams can't decide a short text.
NEUTRAL = 20.0


def _indicators(text: str | None) -> np.ndarray:
    """Places of the indicators that a text has: byte pairs, repeats, and words with A-Z lower-cased."""
    seen = np.zeros(SIZE, dtype=bool)
    seen[byte_grams(text, GRAM_BYTES, BUCKET_BITS)] = True
    words = (text or "").split()
    repeats = sum(map(operator.eq, words, words[1:]))
    seen[1 << BUCKET_BITS:WORDS] = [repeats >= least * (len(words) + PADDING) for least in REPEATS]
    hashes = word_hashes((text or "").encode("utf-8", "replace").lower())
    seen[WORDS + (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)] = True
    return np.flatnonzero(seen)


def log_count_ratios(rows: list[np.ndarray], y: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per indicator, the log of its share among positive rows' over that among negative ones."""
    counts = np.full((2, SIZE), smoothing)
    for row, positive in zip(rows, y > 0):
        counts[int(positive), row] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, size: int,
              cost: np.ndarray, passes: int = 20, seed: int = 0) -> np.ndarray:
    """Weights minimising ``|w|^2 / 2 + sum(cost * hinge)`` by dual coordinate descent.

    Each row has one dual variable between 0 and its cost; a step solves for it exactly while the
    others stay, and keeps ``w`` equal to the sum of the rows weighted by their variables.
    """
    rng = np.random.default_rng(seed)
    w, alpha = np.zeros(size), np.zeros(len(rows))
    square = np.array([v @ v for v in values])
    for _ in range(passes):
        moved = 0.0
        for i in rng.permutation(len(rows)):
            if square[i] == 0:
                continue
            slope = y[i] * (w[rows[i]] @ values[i]) - 1
            new = min(max(alpha[i] - slope / square[i], 0.0), cost[i])
            if new != alpha[i]:
                w[rows[i]] += (new - alpha[i]) * y[i] * values[i]
                moved = max(moved, abs(new - alpha[i]))
                alpha[i] = new
        if moved < 1e-4:
            break
    return w


def fit_logistic(margin: np.ndarray, positive: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to class 1 (Platt, 1999), both classes
    counting alike and targets kept off 0 and 1 so that separable rows give a finite slope."""
    n1, n0 = max(positive.sum(), 1), max((~positive).sum(), 1)
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    weight = np.where(positive, 0.5 / n1, 0.5 / n0)
    x = np.column_stack([margin, np.ones(len(margin))])
    beta = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -35, 35)))
        gradient = x.T @ (weight * (p - target)) + 1e-6 * beta
        curvature = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        beta -= step / max(1.0, np.abs(step).max())
    return float(beta[0]), float(beta[1])


def _length(ratios: np.ndarray) -> float:
    return float(np.sqrt(np.square(ratios).sum() + NEUTRAL))


@dataclass
class QualityModel:
    """Per indicator, ratio times hinge weight and the ratio itself; and the logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    slope: float
    offset: float

    def margin(self, grams: np.ndarray) -> float:
        return float(self.weights[grams].sum() / _length(self.ratios[grams]))

    def score(self, text: str | None) -> float:
        z = self.slope * self.margin(_indicators(text)) + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -35, 35))))


def train_quality(sample: pd.DataFrame, share: float = 0.5, cost: float = 3.0) -> QualityModel:
    """Fit on ``(text, label)`` rows; ``share`` is the part of class 1 among all labelled
    documents, which the sample needn't keep. Without rows of both classes every text scores 0.5."""
    rows = [_indicators(t) for t in sample["text"]]
    positive = sample["label"].to_numpy(dtype=int) == 1
    if positive.all() or not positive.any():
        return QualityModel(np.zeros(SIZE), np.zeros(SIZE), 0.0, 0.0)
    y = np.where(positive, 1.0, -1.0)
    held = np.arange(len(rows)) % 5 == 4
    if len(set(y[held])) < 2 or len(set(y[~held])) < 2:
        held = np.zeros(len(rows), dtype=bool)
    fit = np.flatnonzero(~held)
    ratios = log_count_ratios([rows[i] for i in fit], y[fit]).astype(np.float32)

    balance = np.where(y > 0, 0.5 / positive.mean(), 0.5 / (1 - positive.mean()))
    w = fit_hinge([rows[i] for i in fit], [ratios[rows[i]] / _length(ratios[rows[i]]) for i in fit],
                  y[fit], SIZE, cost * balance[fit])
    model = QualityModel((w * ratios).astype(np.float32), ratios, 1.0, 0.0)
    judged = np.flatnonzero(held) if held.any() else fit
    margins = np.array([model.margin(rows[i]) for i in judged])
    model.slope, offset = fit_logistic(margins, positive[judged])
    model.offset = offset + float(np.log(share / (1 - share)))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: better text), replacing a column of that name.

    Null and empty texts, and texts shorter than a gram, get the score of a text without evidence.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn("score", score("text"))


def quality_scores(spark: SparkSession, tables_dir: str, per_class: int = 1500,
                   threshold: float = 0.7) -> DataFrame:
    """Quality of every document: ``(doc_id, held_out, score, predicted)``.

    A quarter of the documents, chosen by a checksum of their id, is held out: their labels are
    never learnt from, so accuracy can be measured on them.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = train_quality(labelled_sample(docs, labels, "quality", per_class),
                          positive_share(labels, "quality"))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
