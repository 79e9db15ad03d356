"""Quality classification with a factorisation machine.

A text is a sparse vector: hashed words, binned statistics of its structure and
any binned metadata columns. Its score adds to the linear weights every pairwise
interaction, through low-rank factors, in time linear in the vector's entries:
the sum over pairs is half the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from piezoflow.llm.language import id_remainder
from piezoflow.llm.words import word_hashes
from piezoflow.llm.workers import ship_package

WORD_BUCKETS = 8192
BINS = 12
RANK = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>{}[]=_~^\\"))
UPPER = np.isin(np.arange(256), range(65, 91))
DIGIT = np.isin(np.arange(256), range(48, 58))
STRUCTURE = ["log_words", "word_length", "symbols", "upper", "digits", "distinct_words", "adjacent_repeats",
             "repeated_lines"]


def structure(text: bytes, words: np.ndarray, distinct: int) -> list[float]:
    """Statistics named in STRUCTURE, each scaled to run from 0 to about 1."""
    raw = np.frombuffer(text, np.uint8)
    n, size = max(1, len(words)), max(1, len(raw))
    lines = [line for line in text.split(b"\n") if line.strip()]
    return [np.log2(n) / 16, size / n / 24, 4 * SYMBOLS[raw].sum() / size, 2 * UPPER[raw].sum() / size,
            4 * DIGIT[raw].sum() / size, distinct / n, 4 * np.count_nonzero(words[1:] == words[:-1]) / n,
            1 - len(set(lines)) / max(1, len(lines))]


def features(text: bytes | None, metadata: tuple = ()) -> tuple[np.ndarray, np.ndarray]:
    """Positions and values of a text's non-zero features."""
    text = text or b""
    words = word_hashes(text)
    distinct, counts = np.unique(words, return_counts=True)
    values = np.log1p(counts).astype(np.float32)
    values /= max(float(np.linalg.norm(values)), 1e-9)
    numbers = np.nan_to_num(np.array([*structure(text, words, len(distinct)), *metadata], float))
    bins = np.minimum(np.sqrt(np.clip(numbers, 0, 1)) * BINS, BINS - 1).astype(np.int64)
    binned = WORD_BUCKETS + BINS * np.arange(len(bins)) + bins
    return (np.concatenate([(distinct % np.uint64(WORD_BUCKETS)).astype(np.int64), binned]),
            np.concatenate([values, np.full(len(binned), 0.5, np.float32)]))


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margin(self, at: np.ndarray, x: np.ndarray) -> tuple[float, np.ndarray]:
        """Log-odds of one vector, and the factor sums that its gradient needs."""
        scaled = self.factors[at] * x[:, None]
        sums = scaled.sum(0)
        return float(self.bias + self.weights[at] @ x + 0.5 * (sums @ sums - (scaled * scaled).sum())), sums


def fit(vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int], n_metadata: int = 0,
        epochs: int = 4, rate: float = 0.1, decay: float = 1e-5) -> FactorisationMachine:
    """Minimise logistic loss with per-coordinate adaptive steps."""
    size = WORD_BUCKETS + BINS * (len(STRUCTURE) + n_metadata)
    rng = np.random.default_rng(11)
    share = (sum(labels) + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(size, np.float32),
                                 rng.normal(0, 0.02, (size, RANK)).astype(np.float32))
    seen_w, seen_v = np.full(size, 1e-3, np.float32), np.full((size, RANK), 1e-3, np.float32)
    for _ in range(epochs):
        for i in rng.permutation(len(vectors)):
            at, x = vectors[i]
            margin, sums = model.margin(at, x)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[i]
            own = model.factors[at]
            grad_w = error * x + decay * model.weights[at]
            grad_v = error * x[:, None] * (sums - own * x[:, None]) + decay * own
            seen_w[at] += grad_w ** 2
            seen_v[at] += grad_v ** 2
            model.weights[at] -= rate * grad_w / np.sqrt(seen_w[at])
            model.factors[at] -= rate * grad_v / np.sqrt(seen_v[at])
            model.bias -= 0.01 * error
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, metadata: tuple[str, ...] = (),
                  max_rows: int = 6000) -> FactorisationMachine:
    """Learn from a sample of at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). ``metadata`` names numeric
    columns of ``docs``, scaled to run from 0 to 1. Null labels teach nothing;
    without labels every text scores one half.
    """
    known = labels.select("doc_id", F.col("quality").alias("label")).where(F.col("label").isin(0, 1))
    rate = min(1.0, max_rows / max(1, known.count()))
    drawn = known.where(F.xxhash64("doc_id").bitwiseAND((1 << 30) - 1) < rate * (1 << 30)).limit(max_rows)

    @F.pandas_udf("at array<long>, x array<float>")
    def vectors(texts: pd.Series, numbers: pd.DataFrame) -> pd.DataFrame:
        rows = [features(text, tuple(own[1:])) for text, own in zip(texts, numbers.itertuples(index=False))]
        return pd.DataFrame(rows, columns=["at", "x"])

    numbers = F.struct(F.lit(0.0).alias("none"), *[F.col(c).cast("double") for c in metadata])
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text"), numbers.alias("numbers"))
            .join(F.broadcast(drawn), "doc_id")  # at most max_rows short rows
            .select("doc_id", "label", vectors("text", "numbers").alias("v")).limit(2 * max_rows).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["v"]["at"]))  # refits see the same order
    return fit([(np.array(r["v"]["at"]), np.array(r["v"]["x"], np.float32)) for r in rows],
               [r["label"] for r in rows], len(metadata))


def quality_of(text: Column, model: FactorisationMachine, metadata: tuple[str, ...] = ()) -> Column:
    """Probability from 0 to 1 that a whole text is of good quality.

    Null and empty texts are scored by their structure alone; null metadata is 0.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series, numbers: pd.DataFrame) -> pd.Series:
        margins = [model.margin(*features(own, tuple(row[1:])))[0]
                   for own, row in zip(texts, numbers.itertuples(index=False))]
        return pd.Series(1 / (1 + np.exp(-np.clip(np.array(margins, float), -30, 30))))

    return score(text.cast("binary"), F.struct(F.lit(0.0).alias("none"), *[F.col(c).cast("double") for c in metadata]))


# From this probability on a document counts as good: a wrongly dropped good
# document costs more than a kept bad one.
GOOD_FROM = 0.3


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labels."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.coalesce(id_remainder(5) == 0, F.lit(False))
    model = learn_quality(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= GOOD_FROM, 1).otherwise(0)))
