"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 bits. One linear classifier per bit,
over hashed byte trigrams, predicts that bit for a text. The language whose
codeword loses least, each bit weighted by how reliable its classifier is, wins;
if the runner-up loses hardly more, the text is flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from piezoflow.llm.words import LOWER
from piezoflow.llm.workers import ship_package

UNDETERMINED = "und"
FEATURES = 4096
SCORED_AT_ONCE = 256  # texts whose features are in memory together
RIDGE = 0.01
# Two languages this close in loss are not told apart.
AMBIGUOUS_LEAD = 0.02
SHARPNESS = 6.0  # turns differences in loss into a score between 0 and 1


def trigram_features(texts) -> np.ndarray:
    """One unit-length row of hashed byte-trigram counts per text."""
    rows = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(rows, texts):
        raw = np.frombuffer(b" " + (text or b"").translate(LOWER) + b" ", np.uint8).astype(np.uint32)
        if len(raw) > 2:
            grams = ((raw[:-2] << np.uint32(16)) | (raw[1:-1] << np.uint32(8)) | raw[2:]) * np.uint32(2654435761)
            row += np.sqrt(np.bincount(grams >> np.uint32(20), minlength=FEATURES))
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def codewords(n: int) -> np.ndarray:
    """A codeword per language: every split of up to 5 languages, else the
    random code, out of 200, whose closest two codewords are furthest apart."""
    if n <= 5:
        splits = range(1, max(2, 1 << (n - 1)))
        return np.array([[1 if split >> i & 1 else -1 for split in splits] for i in range(n)])
    rng, best, furthest = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], size=(n, int(np.ceil(10 * np.log2(n)))))
        agree = code @ code.T - 10 * code.shape[1] * np.eye(n)
        distance = code.shape[1] - agree.max()
        if distance > furthest and (np.abs(code.sum(0)) < n).all():
            best, furthest = code, distance
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def decode(self, texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per text: the nearest language's position, its score and its lead."""
        margins = trigram_features(texts) @ self.weights
        losses = np.stack([np.maximum(0, 1 - margins * word) @ self.reliability for word in self.code], axis=1)
        odds = np.exp(-SHARPNESS * (losses - losses.min(1, keepdims=True)))
        ranked = np.sort(losses, axis=1)
        lead = ranked[:, 1] - ranked[:, 0] if losses.shape[1] > 1 else np.full(len(losses), 2.0)
        return losses.argmin(1), 1 / odds.sum(1), lead


def fit(x: np.ndarray, languages: list[str]) -> LanguageModel:
    """Fit the bit classifiers to rows of features; every fourth only measures reliability."""
    known = sorted(set(languages))
    code = codewords(len(known))
    y = code[[known.index(lang) for lang in languages]].astype(np.float32)
    held = np.arange(len(x)) % 4 == 3
    a, b = x[~held], y[~held]
    weights = a.T @ np.linalg.solve(a @ a.T + RIDGE * np.eye(len(a), dtype=np.float32), b)
    right = ((x[held] @ weights > 0) == (y[held] > 0)).mean(0) if held.any() else np.ones(code.shape[1])
    reliability = np.maximum(right - 0.5, 0.01)
    return LanguageModel(known, code, weights, reliability / reliability.sum())


def learn_languages(labelled: DataFrame, max_rows: int = 1600) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of a sample of at most ``max_rows`` rows.

    Every language gets an equal share. Rows without a language or a text teach
    nothing; without any labelled row the model knows no language. The driver gets
    the sample's features, which have one size whatever the length of the texts.
    """
    @F.pandas_udf("binary")
    def packed_features(texts: pd.Series) -> pd.Series:
        return pd.Series([trigram_features([text]).tobytes() for text in texts], dtype=object)

    rows = (labelled.select("lang", F.col("text").cast("binary").alias("text"),
                            (F.xxhash64("text", "doc_id").bitwiseAND((1 << 30) - 1) / float(1 << 30)).alias("u"))
            .where(F.col("lang").isNotNull() & (F.octet_length("text") > 0)))
    # Copies of a row are drawn together or not at all, so the rate depends on the distinct ones.
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.approx_count_distinct("u").alias("n")).collect()}
    if not counts:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((FEATURES, 1)), np.ones(1))
    share = max(1, max_rows // len(counts))
    rate = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, 1.2 * share / n)])
    drawn = (rows.where(F.col("u") < F.greatest(rate[F.col("lang")], F.lit(0.0)))
             .select("lang", "u", packed_features("text").alias("x")).limit(2 * max_rows).collect())
    sample = pd.DataFrame([tuple(r) for r in drawn], columns=["lang", "u", "x"]).sort_values(["u", "lang"])
    sample = sample.groupby("lang").head(share)
    return fit(np.stack([np.frombuffer(x, np.float32) for x in sample["x"]]), list(sample["lang"]))


def language_of(text: Column, model: LanguageModel) -> Column:
    """``lang``, ``score`` from 0 to 1 and ``lead`` over the runner-up of a text.

    A null text, one without a letter, and any text if no language was learned
    have the language ``und`` with score and lead 0.
    """
    @F.pandas_udf("lang string, score double, lead double")
    def decode(texts: pd.Series) -> pd.DataFrame:
        parts = [model.decode(texts.iloc[i:i + SCORED_AT_ONCE]) for i in range(0, len(texts), SCORED_AT_ONCE)]
        best, score, lead = (np.concatenate(x) for x in zip(*parts))
        return pd.DataFrame({"lang": np.array(model.languages, object)[best], "score": score, "lead": lead})

    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(0.0).alias("lead"))
    if not model.languages:
        return nothing
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), decode(text.cast("binary"))).otherwise(nothing)


def has_language(text: Column, model: LanguageModel) -> Column:
    """Whether a text has a language: a letter at least, and one of the model's if it knows any."""
    return language_of(text, model)["lang"] != UNDETERMINED if model.languages else F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def id_remainder(divisor: int) -> Column:
    """A stable fold of a document: the CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out."""
    ship_package(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(id_remainder(3) == 1, F.lit(False))
    found = language_of(F.col("text"), learn_languages(docs.where(~held_out)))
    return (docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    (F.col("found.lead") < AMBIGUOUS_LEAD).alias("ambiguous")))
