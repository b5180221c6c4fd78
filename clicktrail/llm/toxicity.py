"""Toxicity classifier: subword-bag embeddings averaged into a linear softmax.

A text is the bag of the character n-grams of its words (Joulin et al., "Bag of Tricks for
Efficient Text Classification"). Each gram has a vector; the vectors are averaged and a linear
softmax reads the average. Gram vectors and softmax are trained together, so a word never seen in
training (a misspelling, an inflected form) is judged by the grams it shares with known ones.
After training, a gram's vector matters only through the softmax, so each gram is stored as one
number and scoring a text is one table lookup per gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.labelled import labelled_sample
from clicktrail.llm.ngrams import subword_grams
from clicktrail.sources.tables import read_table

GRAM_BYTES = (4, 5, 6)
BUCKET_BITS = 18
#: Neutral grams added to every bag, so that a handful of grams can't decide a very short text.
NEUTRAL = 200


@dataclass
class ToxicityModel:
    """Log-odds of class 1 that each gram bucket adds, and those of an empty text."""

    weights: np.ndarray
    offset: float

    def score(self, text: str | None) -> float:
        grams = subword_grams(text, GRAM_BYTES, BUCKET_BITS)
        z = self.weights[grams].sum(dtype=float) / (len(grams) + NEUTRAL) + self.offset
        return float(1 / (1 + np.exp(-np.clip(z, -35, 35))))


def train_toxicity(sample: pd.DataFrame, dim: int = 8, passes: int = 4, rate: float = 0.2,
                   seed: int = 0) -> ToxicityModel:
    """Fit gram vectors and softmax on ``(text, label)`` rows by stochastic gradient steps whose
    size adapts to each gram. Without rows of both classes every text scores 0.5."""
    if sample["label"].nunique() < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), 0.0)
    bags = []
    for text in sample["text"]:
        grams, n = np.unique(subword_grams(text, GRAM_BYTES, BUCKET_BITS), return_counts=True)
        bags.append((grams, (n / (n.sum() + NEUTRAL)).astype(np.float32)))
    labels = sample["label"].to_numpy(dtype=int)
    rng = np.random.default_rng(seed)
    vectors = (rng.random((1 << BUCKET_BITS, dim), dtype=np.float32) - 0.5) / dim
    softmax, offset = np.zeros((dim, 2), dtype=np.float32), np.zeros(2, dtype=np.float32)
    vector_sum = np.full(1 << BUCKET_BITS, 1e-8, dtype=np.float32)
    softmax_sum = np.full((dim, 2), 1e-8, dtype=np.float32)
    for _ in range(passes):
        for i in rng.permutation(len(bags)):
            grams, share = bags[i]
            average = share @ vectors[grams]
            z = average @ softmax + offset
            error = np.exp(z - z.max())
            error /= error.sum()
            error[labels[i]] -= 1
            back = softmax @ error
            vector_sum[grams] += np.square(share) * np.mean(np.square(back))
            vectors[grams] -= (rate * share / np.sqrt(vector_sum[grams]))[:, None] * back
            outer = np.outer(average, error)
            softmax_sum += np.square(outer)
            softmax -= rate / 5 * outer / np.sqrt(softmax_sum)
            offset -= rate / 4 * error
    return ToxicityModel(vectors @ (softmax[:, 1] - softmax[:, 0]), float(offset[1] - offset[0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier toxic), replacing a column of that name.

    Null and empty texts get the score of a text without evidence.
    """

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn("score", score("text"))


def toxicity_scores(spark: SparkSession, tables_dir: str, per_class: int = 1500,
                    threshold: float = 0.5) -> DataFrame:
    """Toxicity of every document: ``(doc_id, held_out, score, predicted)``.

    A fifth of the documents, chosen by a checksum of their id, is held out: their labels are
    never learnt from, so accuracy can be measured on them.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    model = train_toxicity(labelled_sample(docs, labels, "toxic", per_class))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
