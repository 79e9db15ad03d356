import datetime as dt
import json

import duckdb
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import sequential_model as model
from helpers import assert_same_as_sql, duck
from piezoflow.operators import reconcile_sql
from piezoflow.operators.scan import running_last
from piezoflow.plans import reconcile_flow as rf
from piezoflow.plans import reconcile_queries as q
from piezoflow.sources.schemas import MESSAGES

T0 = dt.datetime(2024, 1, 15, 12, 0, 0)
BASE = "http://base"
BATCH_A = json.dumps({"lote": "a", "Campo": {
    "PZ": [{"id": 1, "CD_PIEZOMETRO": 10, "foto": "x", "obs": None},
           {"id": 2, "caminho_imagem": "old/2.jpg"},
           {"id": 3},
           {"id": 4, "caminho_imagem": ""},
           {"id": "1", "CD_PIEZOMETRO": 11}],
    "PV": [{"id": 5}], "VAZIO": [], "NULO": None}})

# Made-up message log: one stream, photo 3 already stored.
HAND_LOG = [
    (1, 0.0, "in/leituras", '{"Campo":{"PZ":[{"id":99}]}}'),
    (2, 0.5, "in/fotos/1", '{"fotoBase64":"AAAA"}'),
    (3, 1.0, "in/fotos/1", '{"fotoBase64":"/9j/2Q=="}'),
    (4, 1.5, "in/leituras", BATCH_A),
    (5, 3.0, "in/fotos/5", '{"fotoBase64":"QUJD"}'),
    (6, 4.5, "in/leituras", "{bad"),
    (7, 6.0, "in/fotos/4", '{"fotoBase64":"REVG"}'),
    (8, 7.0, "out/PZ", "[]"),
    (9, 20.0, "in/leituras", '{"Campo":{"PZ":[{"id":4,"CD_PIEZOMETRO":12},{"id":1}]}}'),
    (10, 20.5, "in/fotos/8", '{"fotoBase64":"R0hJ"}'),
    (11, 30.0, "in/leituras", '{"Campo":{"PZ":[{"id":8}]}}'),
    (12, 31.0, "in/leituras", "null"),
    (13, 40.0, "in/fotos/1", '{"fotoBase64":"SktM"}'),
    (14, 41.0, "in/leituras", '{"Campo":{"PZ":[{"id":1,"CD_PIEZOMETRO":10}]}}'),
]


def _hand_flow(spark):
    rows = [(s, "s1", T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=t), topic, p)
            for s, t, topic, p in HAND_LOG]
    log = spark.createDataFrame(rows, MESSAGES)
    store = spark.createDataFrame([("3",)], "photo_id string")
    return rf.ReconcileFlow(log, store, base_url=BASE, readings_topic="in/leituras",
                            photo_root="in/fotos", own_prefix="out")


def test_hand_derived_reconciliation(spark):
    flow = _hand_flow(spark)
    got = sorted(((r.flush_ts - T0).total_seconds(), r.cat_pos, r.pos, r.reading_id, r.source,
                  r.photo_seq, r.image_url) for r in rf.reconciled_readings(flow).collect())
    url = BASE + "/ver-fotos/{}.jpg"
    assert got == [
        (5.0, 0, 0, "1", "new", 3, url.format(1)),
        (5.0, 0, 1, "2", "carried", None, "old/2.jpg"),
        (5.0, 0, 2, "3", "stored", None, url.format(3)),
        (5.0, 0, 3, "4", "none", None, None),
        (5.0, 0, 4, "1", "stored", None, url.format(1)),
        (5.0, 1, 0, "5", "new", 5, url.format(5)),
        (22.5, 0, 0, "4", "new", 7, url.format(4)),
        (22.5, 0, 1, "1", "stored", None, url.format(1)),
        (43.0, 0, 0, "1", "new", 13, url.format(1)),
    ]
    catalog = sorted((r.photo_seq, r.instrument_code, r.file_name) for r in rf.catalog_rows(flow).collect())
    assert catalog == [(3, 10, "1.jpg"), (5, 0, "5.jpg"), (7, 12, "4.jpg"), (13, 10, "1.jpg")]
    assert [(r.photo_id, r.photo_seq) for r in flow.pending.collect()] == [("8", 10)]
    assert {r.seq: r.reason for r in flow.messages.rejected.collect()} == {6: "invalid_json"}
    store = spark.createDataFrame([("3", b"old")], "photo_id string, content binary")
    final = {r.photo_id: (bytes(r.content), r.written_seq) for r in rf.final_store(flow, store).collect()}
    assert final == {"1": (b"JKL", 13), "3": (b"old", None), "4": (b"DEF", 7), "5": (b"ABC", 5)}
    batch_a = [r for r in flow.batches.collect() if r.batch_seq == 4][0]
    payload = json.loads(batch_a.payload)
    assert payload["lote"] == "a" and payload["Campo"]["VAZIO"] == [] and payload["Campo"]["NULO"] is None
    first = payload["Campo"]["PZ"][0]
    assert "foto" not in first and first["obs"] is None and first["caminho_imagem"] == url.format(1)
    assert payload["Campo"]["PZ"][3]["caminho_imagem"] is None
    assert set(payload["Campo"]) == {"PZ", "PV", "VAZIO", "NULO"}
    assert (batch_a.reading_count, batch_a.new_photo_count) == (6, 2)


def _model(data_dir):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    msgs = [dict(zip(["seq", "stream_id", "ts", "topic", "payload"], r)) for r in con.sql(
        f"SELECT seq, stream_id, timezone('UTC', ts), topic, payload FROM '{data_dir}/messages.parquet'"
    ).fetchall()]
    store = [r[0] for r in con.sql(f"SELECT photo_id FROM '{data_dir}/photo_store.parquet'").fetchall()]
    return model.run(msgs, store)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_whole_log_equals_sequential_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = _model(data_dir)
    flow = q._flow(spark, data_dir)
    assert sorted(tuple(r) for r in rf.reconciled_readings(flow).collect()) == sorted(expected["readings"])
    assert sorted(tuple(r) for r in flow.matches.collect()) == sorted(expected["matches"])
    assert sorted((r.stream_id, r.photo_id, r.photo_seq) for r in flow.pending.collect()) == \
        sorted(expected["pending"])
    assert sorted((r.stream_id, r.batch_seq, r.flush_ts, r.reading_count, r.new_photo_count)
                  for r in flow.batches.collect()) == sorted(expected["batches"])
    assert {r.seq: r.reason for r in flow.messages.rejected.collect()} == expected["rejected"]


def test_source_counts_are_consistent(spark, sf001):
    flow = q._flow(spark, sf001)
    counts = dict(flow.resolved.groupBy("source").count().collect())
    assert counts.get("new", 0) == flow.matches.count()
    assert counts.get("stored", 0) == flow.stored.count()


def test_chunked_scan_equals_plain_window_on_hot_key(spark):
    # One hot key holding most rows, spread over many chunks.
    rows = [("hot" if i % 5 else f"k{i % 7}", i, (i * 7919) % 13 or None) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, o long, v long").withColumn("chunk", F.col("o") / 97)
    df = df.withColumn("chunk", F.floor("chunk"))
    w = Window.partitionBy("k").orderBy("o")
    plain = df.select("k", "o",
                      F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("inc"),
                      F.last("v", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("exc"))
    inc = running_last(df, ["k"], ["o"], "chunk", F.col("v"), "inc").select("k", "o", "inc")
    exc = running_last(df, ["k"], ["o"], "chunk", F.col("v"), "exc", inclusive=False).select("k", "o", "exc")
    chunked = inc.join(exc, ["k", "o"])
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, chunked.select("k", "o", "inc", "exc").collect()))


SQL_QUERIES = [
    ("explode_readings", reconcile_sql.EXPLODE_READINGS_SQL),
    ("photo_urls", reconcile_sql.PHOTO_URLS_SQL),
    ("readings_without_id", reconcile_sql.READINGS_WITHOUT_ID_SQL),
    ("unknown_instrument_readings", reconcile_sql.UNKNOWN_INSTRUMENT_READINGS_SQL),
    ("match_photos", reconcile_sql.MATCH_PHOTOS_SQL),
    ("match_stored_photos", reconcile_sql.MATCH_STORED_PHOTOS_SQL),
    ("pending_photos", reconcile_sql.PENDING_PHOTOS_SQL),
    ("reconciled_readings", reconcile_sql.RECONCILED_READINGS_SQL),
    ("image_source_counts", reconcile_sql.IMAGE_SOURCE_COUNTS_SQL),
    ("append_photo_catalog", reconcile_sql.APPEND_PHOTO_CATALOG_SQL),
    ("photo_match_latency", reconcile_sql.PHOTO_MATCH_LATENCY_SQL),
    ("photo_overwrites", reconcile_sql.PHOTO_OVERWRITES_SQL),
    ("store_photos", reconcile_sql.STORE_PHOTOS_SQL),
    ("expired_pending_photos", reconcile_sql.EXPIRED_PENDING_PHOTOS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_QUERIES, ids=[n for n, _ in SQL_QUERIES])
def test_matches_reference_sql(spark, sf001, odd, name, sql):
    for data_dir in (sf001, odd):
        assert_same_as_sql(getattr(q, name)(spark, data_dir), duck(data_dir), sql)
