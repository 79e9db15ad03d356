import random

from pyspark.sql import functions as F

from piezoflow.llm import language, quality
from piezoflow.llm.workers import ship_package

from .helpers import ODD, documents

# Made-up word parts; each invented language builds its words from its own.
PARTS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "ung", "ver", "ich"], "cc": ["eau", "que", "oir", "ment"]}


def invented(lang: str, n: int, seed: int) -> str:
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 3))) for _ in range(n))


def test_languages_of_unseen_texts_are_told_apart(spark):
    ship_package(spark)
    rows = [(i, invented(lang, 40, i), lang) for lang in PARTS for i in range(60)]
    seen = spark.createDataFrame([r for r in rows if r[0] < 40], "doc_id long, text string, lang string")
    model = language.learn_languages(seen)
    assert model.languages == ["aa", "bb", "cc"]
    new = spark.createDataFrame([r for r in rows if r[0] >= 40], "doc_id long, text string, lang string")
    found = new.select("lang", language.language_of(F.col("text"), model).alias("f")).select("lang", "f.*", F.col("f.lang").alias("got"))
    assert all(r["got"] == r[0] and 0.5 < r["score"] <= 1 for r in found.collect())
    odd = documents(spark, ODD).select("doc_id", language.language_of(F.col("text"), model).alias("f")).collect()
    assert {r["doc_id"] for r in odd if r["f"]["lang"] == "und"} == {1, 2, 3}


def test_without_labelled_languages_every_text_is_undetermined(spark):
    model = language.learn_languages(documents(spark, ODD))
    docs = documents(spark, ODD)
    assert {r[0] for r in docs.select(language.language_of(F.col("text"), model)["lang"]).collect()} == {"und"}
    assert {r[0] for r in docs.where(language.has_language(F.col("text"), model)).select("doc_id").collect()} == {4, 5, 6, 7, 8}


def test_a_table_of_one_repeated_row_teaches_its_language(spark):
    ship_package(spark)
    docs = spark.range(5000).selectExpr("1L as doc_id", "'the same text' as text", "'aa' as lang")
    assert language.learn_languages(docs, max_rows=20).languages == ["aa"]


def test_codewords_of_many_languages_stay_apart():
    code = language.codewords(12)
    distance = min((a != b).sum() for i, a in enumerate(code) for b in code[:i])
    assert distance >= code.shape[1] // 4
    assert language.codewords(1).shape == (1, 1)


def test_interaction_sum_equals_the_sum_over_pairs():
    at, x = quality.features(b"some words and some more words")
    model = quality.fit([(at, x), quality.features(b"x x x x x x")], [1, 0])
    pairs = sum(float(model.factors[a] @ model.factors[b]) * x[i] * x[j]
                for i, a in enumerate(at) for j, b in enumerate(at) if i < j)
    assert abs(model.margin(at, x)[0] - (model.bias + float(model.weights[at] @ x) + pairs)) < 1e-4


def test_quality_of_unseen_texts(spark):
    ship_package(spark)
    good = [(i, invented("aa", 60, i)) for i in range(120)]
    poor = [(i, (invented("aa", 3, i) + " | ") * 20) for i in range(120, 240)]
    docs = spark.createDataFrame(good + poor, "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") < 120).cast("int").alias("quality"))
    model = quality.learn_quality(docs, labels.where("doc_id % 3 != 0"))
    rows = docs.where("doc_id % 3 = 0").select("doc_id", quality.quality_of(F.col("text"), model).alias("score")).collect()
    assert all((r["score"] > 0.5) == (r["doc_id"] < 120) for r in rows)
    scores = documents(spark, ODD).select(quality.quality_of(F.col("text"), model)).collect()
    assert len(scores) == len(ODD) and all(0 <= r[0] <= 1 for r in scores)


def test_documents_may_have_columns_named_like_those_of_the_labels(spark):
    ship_package(spark)
    docs = spark.range(60).selectExpr("id as doc_id", "if(id % 2 = 0, 'plain words in a row', '| # | #') as text",
                                      "'extra' as quality", "7 as label", "0 as numbers")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as quality")
    model = quality.learn_quality(docs, labels)
    again = quality.learn_quality(docs.repartition(7), labels)
    assert (model.weights == again.weights).all() and model.weights.any()


def test_metadata_takes_part_in_quality(spark):
    docs = spark.range(200).selectExpr("id as doc_id", "'the same text' as text", "if(id % 2 = 0, 0.9, 0.1) as stars")
    labels = docs.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as quality")
    ship_package(spark)
    model = quality.learn_quality(docs, labels, ("stars",))
    rows = docs.select("doc_id", quality.quality_of(F.col("text"), model, ("stars",)).alias("s")).collect()
    assert all((r["s"] > 0.5) == (r["doc_id"] % 2 == 0) for r in rows)
