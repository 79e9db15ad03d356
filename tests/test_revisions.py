"""Versions of field readings, readings never delivered, and periods without an inspection. All readings are made up."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from piezoflow.functions.json import comparable_json
from piezoflow.operators.uninspected import uninspected_periods
from piezoflow.sources.schemas import INSPECTIONS, INSTRUMENT_CHANGES
from sequential_model import id_text, strict_json


def test_equal_json_values_give_equal_text(spark):
    alike = [["1", "1.0", "1e0", "10E-1", "0.1e1"], ["0", "-0", "0.0", "0e5"], ["-1200", "-1.2e3"], ["12", "1.2e1"],
             ['{"a":1,"b":[2.50]}', ' {"b": [2.5], "a": 1.0}'], ['"1.0"'], ['"1"'], ["null"], ["{}"], ["[]"], ["true"],
             [r'"a\"1.0\\"', r'"a\"1.0\\"'], [r'"a\"1\\"'], ["9007199254740993"], ["9007199254740992"], ['"é\\n"'],
             ['{"a":null}'], ["0.12"], ["102"]]
    rows = spark.createDataFrame([(i, t) for i, texts in enumerate(alike) for t in texts], "i int, t string")
    found = defaultdict(set)
    for r in rows.select("i", comparable_json(F.to_json(F.parse_json("t"))).alias("c")).collect():
        found[r["c"]].add(r["i"])
    assert sorted(map(sorted, found.values())) == [[i] for i in range(len(alike))]


def plain_revisions(rows):
    """Versions of (reading_id, flush_ts, batch_seq, cat_pos, pos, JSON), one delivery after the other."""
    last = {}
    for key, at, *place, text in sorted(rows, key=lambda r: r[:5]):
        last[key, at] = (place[0], {k: v for k, v in json.loads(text).items() if k not in ("id", "foto", "caminho_imagem")})
    versions = defaultdict(list)
    for (key, at), (batch, content) in sorted(last.items(), key=lambda x: x[0]):
        held = versions[key]
        if held and held[-1][4] == content:
            held[-1][3] += 1
            continue
        changed = []
        if held:
            held[-1][1] = at
            before, none = held[-1][4], object()
            changed = sorted(k for k in {*before, *content} if before.get(k, none) != content.get(k, none))
        held.append([at, None, batch, 1, content, changed])
    return sorted((key, i, v[0], v[1], v[2], v[3], v[5]) for key, held in versions.items() for i, v in enumerate(held, 1))


def plain_lost(messages, delivered_seqs):
    """Lost readings of accepted readings messages (seq, stream_id, payload)."""
    held, last = set(), {}
    for seq, stream, payload in sorted(messages):
        value = strict_json(payload)[1]
        campo = value.get("Campo") if isinstance(value, dict) else None
        for cat_pos, (category, items) in enumerate(campo.items() if isinstance(campo, dict) else ()):
            for pos, r in enumerate(items if isinstance(items, list) else ()):
                if isinstance(r, dict):
                    key = id_text(r.get("id"))
                    same = (stream, key, None if key is not None else json.dumps(r, sort_keys=True))
                    if seq in delivered_seqs:
                        held.add(same)
                    else:
                        last[same] = (seq, stream, category, cat_pos, pos, key, r)
    return sorted((row for same, row in last.items() if same not in held), key=lambda r: (r[0], r[3], r[4]))


def lost_rows(df):
    return sorted(((*r[:6], json.loads(r[6])) for r in df.collect()), key=lambda r: (r[0], r[3], r[4]))


def test_periods_end_with_inspections_and_with_publication(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    changes = [(1, 1, day(0), b"PZ", b"A ", 18), (2, 1, day(50), b"INA", b"A", 18), (3, 1, day(300), b"PZ", b"I", 18),
               (4, 1, day(300), b"PZ", b"A", 18), (5, 1, day(400), b"PZ", None, 18), (6, 2, day(0), b"PZ", b"A", 18),
               (7, 3, day(0), b"PZ", b"A", 3), (8, 4, day(0), b"PZ", b"A", None), (9, 5, day(500), b"PZ", b"A", 18)]
    inspections = [(1, day(90), 1.0), (1, day(90), None), (1, day(181), 1.0), (1, None, 1.0), (1, day(450), 1.0),
                   (3, day(100), 1.0), (9, day(1), 1.0)]
    got = uninspected_periods(spark.createDataFrame(changes, INSTRUMENT_CHANGES), spark.createDataFrame(inspections, INSPECTIONS),
                              day(500))
    assert sorted(map(tuple, got.collect())) == [(1, day(90), day(181), 91, False), (1, day(181), day(400), 219, False),
                                                 (2, day(0), day(500), 500, True)]
