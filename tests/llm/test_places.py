from pyspark.sql import functions as F

from piezoflow.llm.places import likely_rows


def test_chosen_rows_always_pass_and_most_others_do_not(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("row"), "id")
    passed = {r["id"] for r in likely_rows(rows, rows.where("id % 10 = 0").select("row"), "row").collect()}
    assert passed.issuperset(range(0, 20_000, 10)) and len(passed) < 2_200
    assert likely_rows(rows, rows.where("id < 0"), "row").count() == 0
