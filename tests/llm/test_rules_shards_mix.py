import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from piezoflow.llm import mixing, rules, sharding

from .helpers import ODD, documents


def measured(text: str | None) -> tuple:
    """The first measures of the ledger, counted one by one."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_ledger_equals_plain_counting(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choices(["a", "b", " ", "\n", "é", "#", "a b c d e ", "\t"], k=rng.randint(0, 60))) for _ in range(150)]
    docs = documents(spark, ODD + [(100 + i, text, None) for i, text in enumerate(texts)])
    want = sorted((i, *measured(text)) for i, text, _ in ODD + [(100 + i, text, None) for i, text in enumerate(texts)])
    ledger = rules.rule_ledger(docs)
    assert sorted(tuple(r) for r in ledger.select("doc_id", *rules.MEASURES[:5]).collect()) == want


def test_policies_and_ablation_read_the_ledger(spark):
    ledger = spark.createDataFrame([(1, 0), (2, 1), (3, 1), (4, 3), (5, 4)], "doc_id long, failures long")
    assert {r[0] for r in ledger.where(rules.passes("v1")).select("doc_id").collect()} == {1, 5}
    assert {r[0] for r in ledger.where(rules.passes("v2")).select("doc_id").collect()} == {1}
    found = {r["rule"]: (r["n_failed"], r["n_failed_alone"]) for r in rules.ablation(ledger, "v1").collect()}
    assert found == {"few_words": (3, 2), "repeated_words": (1, 0)}


def test_shards_stay_within_the_limit(spark):
    rng = random.Random(5)
    rows = [(i, "x" * rng.choice([1, 10, 300]), None) for i in range(400)]
    rows += [(7, "y" * 50, None)] * 200 + [(1000, "z" * 5000, None), (1001, None, None)]  # a hot key, a large text, no text
    found = sharding.assign_shards(documents(spark, rows), limit=2000).toPandas()
    assert sorted(found["doc_id"]) == sorted(i for i, _, _ in rows)
    by_shard = found.groupby("shard").agg(n=("bytes", "size"), total=("bytes", "sum"), said=("shard_bytes", "max"))
    assert (by_shard["total"] == by_shard["said"]).all()
    assert ((by_shard["total"] <= 2000) | (by_shard["n"] == 1)).all()
    names = sorted(by_shard.index)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    one = sharding.assign_shards(documents(spark, rows[:5]), limit=10**6).select("shard", "depth").distinct().collect()
    assert [tuple(r) for r in one] == [("", 0)]
    assert sharding.assign_shards(documents(spark, []), limit=10).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randint(1, 200), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)]
    mixed = mixing.mix_copies(documents(spark, rows)).toPandas()
    assert sorted(mixed["doc_id"]) == list(range(900))
    source = dict((i, s) for i, _, s in rows)
    mixed["source"] = mixed["doc_id"].map(lambda i: source[i] or "none")
    sums = mixed.groupby("source").agg(size=("size", "sum"), target=("target", "max"), taken=("taken", "sum"))
    assert abs(sums["target"].sum() - sums["size"].sum()) < 1e-6
    assert (sums["target"] <= 3 * sums["size"] + 1e-6).all()
    assert (abs(sums["taken"] - sums["target"]) <= 0.02 * sums["target"]).all()
    assert mixed["copies"].between(0, 3).all()
    again = mixing.mix_copies(documents(spark, rows).repartition(5)).toPandas()
    assert dict(zip(mixed["doc_id"], mixed["copies"])) == dict(zip(again["doc_id"], again["copies"]))


def test_prior_rates_are_tilted_until_the_target_is_met(spark):
    sizes = spark.createDataFrame([("a", 1.0, 100), ("a", 4.0, 100)], "source string, prior double, size long")
    targets = spark.createDataFrame([("a", 200, 350.0)], "source string, source_size long, target double")
    tilt = mixing.balance(sizes, targets).first()["tilt"]
    rates = [min(3.0, prior * 2.718281828459045 ** tilt) for prior in (1.0, 4.0)]
    assert abs(100 * sum(rates) - 350) < 1e-3


def test_mix_of_odd_rows(spark):
    assert mixing.mix_copies(documents(spark, ODD)).count() == len(ODD)
    assert mixing.mix_copies(documents(spark, [])).count() == 0


def test_mix_is_whole_when_scans_are_divided_anew(spark, tmp_path):
    rows = [(i // 2, "w " * (i % 50), ("a", "b", None)[i % 3]) for i in range(600)]
    documents(spark, rows).repartition(3).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    limit = "spark.sql.files.maxPartitionBytes"
    before, seen = spark.conf.get(limit), []
    try:
        for size in ("128m", "1k"):
            spark.conf.set(limit, size)
            seen.append({(r["row"], r["doc_id"], r["copies"]) for r in mixing.mix_copies(docs).collect()})
    finally:
        spark.conf.set(limit, before)
    assert seen[0] == seen[1] and len(seen[0]) == len(rows)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(copies for _, _, copies in seen[0])


def plain_targets(words, weights, most):
    """Shares by weight; a source over its limit keeps that and the rest is shared again."""
    order = sorted(words, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    fixed, total = {}, sum(words.values())
    while True:
        free = [s for s in order if s not in fixed]
        left = total - sum(fixed.values())
        shares = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s: most * words[s] for s in free if shares[s] > most * words[s]}
        if not over:
            return {**fixed, **shares}
        fixed |= over


def test_targets_and_rates_equal_a_plain_solver(spark):
    rng = random.Random(8)
    rows = [(source, rng.choice([0.1, 0.5, 1.0, 2.5]), rng.randint(0, 400))
            for source, n in [("a", 3), ("b", 40), ("c", 90), ("d", 5), ("é", 30), (None, 60)] for _ in range(n)]
    sizes = spark.createDataFrame(rows, "source string, prior double, size long")
    words = Counter()
    for source, _, size in rows:
        words[source] += size
    targets = plain_targets(words, (5, 2, 1), 3)
    found = {r["source"]: r for r in mixing.balance(sizes, mixing.source_targets(sizes)).collect()}
    assert found.keys() == targets.keys()
    for source, row in found.items():
        assert abs(row["target"] - targets[source]) < 1e-6 * targets[source]
        taken = lambda tilt: sum(size * min(3.0, prior * math.exp(tilt)) for s, prior, size in rows if s == source)
        low, high = -20.0, 20.0
        for _ in range(100):
            middle = (low + high) / 2
            low, high = (middle, high) if taken(middle) < targets[source] else (low, middle)
        for prior in {prior for s, prior, size in rows if s == source and size}:
            rates = [min(3.0, prior * math.exp(tilt)) for tilt in (row["tilt"], high)]
            assert abs(rates[0] - rates[1]) < 1e-6


def test_texts_of_few_words_are_taken_less(spark):
    # Both kinds are made up and equally long.
    rows = [(i, " ".join(["same"] * 30 if i % 2 else [f"w{i}x{k}" for k in range(30)]), "ab"[i % 4 // 2]) for i in range(400)]
    docs = documents(spark, [(i, text, None) for i, text, _ in rows]).withColumn("source", F.when(F.col("doc_id") % 4 < 2, "a").otherwise("b"))
    mixed = mixing.mix_copies(docs, prior=mixing.variety()).toPandas()
    for _, own in mixed.groupby("target"):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 30
        assert own[own.doc_id % 2 == 1]["taken"].sum() * 10 < own[own.doc_id % 2 == 0]["taken"].sum()
