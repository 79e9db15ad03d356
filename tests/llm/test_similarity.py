import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from piezoflow.llm import licenses, nearest, ngram_join
from piezoflow.llm.components import connected_components
from piezoflow.llm.workers import ship_package

from .helpers import ODD, documents


def components_of(texts: dict[int, str | None], words: int, percent: int) -> dict[int, int]:
    """Components by comparing every pair."""
    sets = {}
    for i, text in texts.items():
        own = (text or "").lower().split()
        sets[i] = {tuple(own[k:k + words]) for k in range(max(1, len(own) - words + 1))} if own else set()
    group = {i: i for i in texts}
    for a in texts:
        for b in texts:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_near_copies_equal_the_comparison_of_every_pair(spark, words, percent):
    ship_package(spark)
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts: dict[int, str | None] = {}
    for base in range(12):
        body = rng.choices(vocabulary, k=rng.choice([4, 30, 120])) + (passage if base % 2 else [])
        for _ in range(9):
            copy = list(body)
            for _ in range(rng.choice([0, 0, 1, 2, 6])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts[len(texts)] = " ".join(copy)
    texts |= {500: None, 501: "", 502: "two words", 503: "Two  words", 504: None}
    docs = documents(spark, [(i, text, None) for i, text in texts.items()])
    found = {r["doc_id"]: r["component_id"] for r in ngram_join.near_duplicates(docs, words, percent).collect()}
    assert found == components_of(texts, words, percent)


def test_near_copies_of_odd_rows(spark):
    ship_package(spark)
    assert ngram_join.near_duplicates(documents(spark, ODD)).count() == len(ODD)
    assert ngram_join.near_duplicates(documents(spark, [])).count() == 0
    assert sorted(r["doc_id"] for r in ngram_join.without_copies(documents(spark, ODD)).collect()) == list(range(1, 9))


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(links).collect()} == {1}


def test_license_phrases_and_reworded_notices(spark):
    ship_package(spark)
    reworded = "Permission is granted, free of charge, to any person obtaining a copy of this software."
    rows = [(10, "Released under the MIT License. Under the MIT license!", None), (11, "x. Apache License, Version 2.0 cc-by-nc", None),
            (12, "filler " * 50 + reworded, None), (13, "a copy of the software is granted to this person", None)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(documents(spark, rows + ODD)).collect()}
    assert tuple(found[10])[1:] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert tuple(found[11])[1:] == (9, 2, 1, 6, "apache-2,cc-by-nc", "apache-2,cc-by-nc", 1.0)
    assert (found[12]["base_labels"], found[12]["labels"]) == ("", "mit") and 0.8 <= found[12]["score"] < 1
    assert found[13]["labels"] == "" and found[13]["first_word"] is None
    assert tuple(found[1])[1:] == (0, 0, None, None, "", "", 0.0)
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_notices_that_differ_in_a_word_or_two_keep_their_own_license(spark):
    ship_package(spark)
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    notices = {
        cc.format(""): "", cc.format("-ShareAlike"): "", cc.format("-NonCommercial"): "cc-by-nc", cc.format(" Non-Commercial"): "cc-by-nc",
        "This work is licensed under the Mozilla Public License, version 2.0.": "",
        "You can redistribute it and/or modify it under the terms of the Mozilla Public License.": "",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "This work is licensed under the GNU Public License, version 2.": "gpl",
        cc.format("") + " filler" * 50 + " noncommercial": "",
    }
    docs = documents(spark, [(i, text, None) for i, text in enumerate(notices)])
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(notices))] == list(notices.values())


def test_nearest_vectors_equal_the_comparison_of_all(spark):
    ship_package(spark)
    rng = np.random.default_rng(2)
    values = rng.normal(0, 1, (700, 24)).round(1)
    values[100:140] = values[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000, None), (1001, [None] * 24), (1100, [float("nan")] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    vectors = nearest.whole_vectors(table, "vec_id", "embedding")
    got = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in nearest.top_k(vectors, F.col("id") % 100 == 0).collect()}
    whole = np.floor(1024 * values).astype(np.int64)
    want = {}
    for q in range(0, 700, 100):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        want |= {(q, rank): (int(i), int(scores[i])) for rank, i in enumerate(order, 1)}
    assert got == want


def test_fewer_vectors_than_asked_for(spark):
    ship_package(spark)
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [3.0]), (2, [])], "id long, v array<double>")
    rows = nearest.top_k(table, F.col("id") == 0).collect()
    assert sorted((r["rank"], r["id"], r["score"]) for r in rows) == [(1, 1, 3), (2, 2, 0)]
    assert nearest.top_k(table.where("id > 5"), F.col("id") == 0).count() == 0


def test_similar_notices_of_other_licenses_get_their_own_label(spark):
    ship_package(spark)
    free = "Permission is hereby granted, free of charge, to any person {}obtaining a copy of "
    gnu = "You can redistribute it and/or modify it under the terms of the GNU {}General Public License as published"
    notices = {
        free.format("") + "this software and associated documentation files": "mit",
        free.format("or organization ") + "the software and accompanying documentation covered by this license": "boost",
        free.format("") + "the Font Software, to use, study, copy, merge": "ofl",
        gnu.format(""): "gpl", gnu.format("Lesser "): "lgpl", gnu.format("Affero "): "agpl",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache-2",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this '
        "file except in compliance with the License. You may obtain a copy of the License at": "mpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    }
    docs = documents(spark, [(i, f"words before {text} and after", "a") for i, text in enumerate(notices)])
    found = {r["doc_id"]: r["labels"] for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(len(notices))] == list(notices.values())


def test_a_repeated_query_row_finds_each_neighbour_once(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0])] * 3 + [(i, [float(i), 1.0]) for i in range(1, 15)], "id long, v array<double>")
    rows = nearest.top_k(table, F.col("id") == 0).collect()
    assert sorted((r["rank"], r["id"]) for r in rows) == [(i + 1, 14 - i) for i in range(10)]


def test_texts_that_share_a_long_passage_but_are_no_copies_never_become_pairs(spark):
    # 300 sets: positions of shared tokens follow a share of own ones, 8 % in all but every hundredth.
    rows = [("shared", key, 1000, 10 if key % 100 == 0 else 80, key) for key in range(300)]
    entries = spark.createDataFrame(rows, "token string, key long, n long, at long, component long")
    pairs = ngram_join.meeting_pairs(entries, entries, 90).collect()
    assert sorted(map(tuple, pairs)) == [(0, 100), (0, 200), (100, 200)]


def test_meeting_pairs_equal_the_filter_on_every_pair(spark):
    rng = random.Random(4)
    sets = [(rng.randint(0, 1), key, n, rng.randint(0, n // 4), rng.randint(0, 9)) for key in range(250) for n in [rng.choice([1, 2, 9, 50, 55, 300, 330, 400])]]
    entries = spark.createDataFrame(sets, "token int, key long, n long, at long, component long")
    for percent in (80, 90):
        want = {(a[1], b[1]) for a in sets for b in sets if a[1] < b[1] and a[0] == b[0] and a[4] != b[4]
                and min(a[2] - a[3], b[2] - b[3]) * (100 + percent) >= percent * (a[2] + b[2])}
        pairs = [tuple(r) for r in ngram_join.meeting_pairs(entries, entries, percent).collect()]
        assert len(pairs) == len(want) and set(pairs) == want
