"""Quality rules recorded as a ledger of failure bits.

Every rule is evaluated once per document; the ledger keeps its measurements and
one bit per failed rule. Policies are versioned sets of rules, so applying,
comparing or ablating them reads only the ledger, never the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
RUN = 5  # words in a window that counts as repeated

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]

# A rule's position is its bit: add new rules at the end, never reorder.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 10,
    "repeated_words": lambda: 100 * F.col("n_repeat_words") > 20 * F.col("n_words"),
    "many_symbols": lambda: 100 * F.col("n_symbols") > 20 * F.col("n_words"),
    "repeated_lines": lambda: 100 * F.col("n_dup_lines") > 50 * F.col("n_lines"),
    "capitals": lambda: 100 * F.col("n_capitals") > 50 * F.col("word_chars"),
    "word_length": lambda: (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words")),
}

BASE_RULES = ("few_words", "repeated_words")
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": BASE_RULES,
    "v2": (*BASE_RULES, "many_symbols", "repeated_lines", "capitals", "word_length"),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def count_of(text: Column, characters: str) -> Column:
    return (F.char_length(text) - F.char_length(F.translate(text, characters, ""))).cast("long")


def repeated_positions(windows: Column) -> Column:
    """Ascending positions of the windows that occur more than once."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twins = let(ordered, lambda s: F.transform(s, lambda x, i: F.when(
        (x["h"] == F.get(s, i - 1)["h"]) | (x["h"] == F.get(s, i + 1)["h"]), x["i"])))
    return F.sort_array(F.array_compact(twins))


def repeated_words(words: Column) -> Column:
    """Words in runs of five that occur twice or more, the first included."""
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - RUN + 1), lambda i: F.xxhash64(F.slice(words, i, RUN)))
    covered = lambda positions: let(positions, lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.least(F.lit(RUN), F.coalesce(F.get(p, i + 1) - x, F.lit(RUN)))),
        F.lit(0), lambda total, n: total + n))
    found = let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(repeated_positions(w)))
                .otherwise(0))
    return F.when(F.size(words) > RUN, found).otherwise(0).cast("long")


def split_words(text: Column) -> Column:
    """The words of a text: runs of characters other than ASCII blanks."""
    return F.array_remove(F.split(F.translate(text, BLANKS, " " * len(BLANKS)), " "), "")


def measurements(text: Column) -> Column:
    """A struct of the MEASURES of a whole text; a null text measures 0."""
    text = F.coalesce(text, F.lit(""))
    words = split_words(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    of_words = let(words, lambda w: F.struct(F.size(w).cast("long").alias("n"), repeated_words(w).alias("repeated")))
    of_lines = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n"),
                                             (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated")))
    return let(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda m: F.struct(
        m["words"]["n"].alias("n_words"), (F.char_length(text) - count_of(text, BLANKS)).cast("long").alias("word_chars"),
        count_of(text, SYMBOLS).alias("n_symbols"), m["lines"]["repeated"].alias("n_dup_lines"),
        m["words"]["repeated"].alias("n_repeat_words"), m["lines"]["n"].alias("n_lines"),
        count_of(text, CAPITALS).alias("n_capitals")))


def mask_of(rules) -> int:
    return sum(1 << list(RULES).index(rule) for rule in rules)


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements and ``failures``, one bit per failed rule.

    Reads ``doc_id`` and ``text`` only. Null and empty texts have no words and so
    fail ``few_words``; repeated rows have one entry each; an empty table has none.
    """
    measured = docs.select("doc_id", measurements(F.col("text")).alias("m")).select("doc_id", "m.*")
    bits = [F.when(failed(), F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger entry fails no rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask_of(POLICIES[policy])).cast("long")) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those it alone rejects."""
    mask = mask_of(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("failed")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask_of([r])).cast("long").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    return (patterns.select("failed", "count", rules).groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_failed_alone")))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failed rules and verdict under the newest policy."""
    ledger = rule_ledger(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return ledger.select("doc_id", *MEASURES, "failures", (~passes("v1")).alias("base_failed"), passes("v2").alias("kept"))
