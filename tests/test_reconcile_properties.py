"""Random small message logs: the Spark reconciliation equals the sequential model."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import sequential_model as model
from piezoflow.plans.reconcile_flow import ReconcileFlow, reconciled_readings
from piezoflow.sources.schemas import MESSAGES

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)
IDS = ["1", "2", "3", "007", "7"]

# Made-up payloads for the tests, including malformed and falsy ones.
reading = st.fixed_dictionaries({}, optional={
    "id": st.sampled_from([1, 2, 3, 7, 7.0, "7", "007", None]),
    "caminho_imagem": st.sampled_from(["", "old.jpg", None]),
    "foto": st.just("x"),
})
batch = st.fixed_dictionaries({"Campo": st.dictionaries(
    st.sampled_from(["PZ", "PV", "INA"]), st.one_of(st.none(), st.lists(reading, max_size=3)),
    max_size=3)}).map(json.dumps)
readings_payload = st.one_of(batch, st.sampled_from(["null", "0", '""', "false", "{bad", '{"x":1}']))
photo_payload = st.sampled_from(['{"fotoBase64":"QUJD"}', '{"fotoBase64":"REVG"}', "null",
                                 '{"fotoBase64":"Q"}', '{"y":1}'])
message = st.tuples(
    st.sampled_from(["s1", "s2"]),
    st.floats(min_value=0.0, max_value=3.0),
    st.one_of(st.tuples(st.just("obra/campo/leituras"), readings_payload),
              st.tuples(st.sampled_from([f"obra/campo/fotos/{i}" for i in IDS]), photo_payload)))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(message, min_size=1, max_size=25), st.sets(st.sampled_from(IDS), max_size=2))
def test_random_logs_match_model(spark, log, store):
    rows, clock = [], {"s1": 0.0, "s2": 0.0}
    for seq, (stream, step, (topic, payload)) in enumerate(log, start=1):
        clock[stream] += round(step, 3)
        ts = T0 + dt.timedelta(seconds=clock[stream])
        rows.append((seq, stream, ts, ts, topic, payload))
    expected = model.run([dict(seq=r[0], stream_id=r[1], ts=r[2], topic=r[4], payload=r[5]) for r in rows],
                         sorted(store))
    log_df = spark.createDataFrame(rows, MESSAGES)
    store_df = spark.createDataFrame([(i,) for i in sorted(store)], "photo_id string")
    flow = ReconcileFlow(log_df, store_df, cut_lineage=False, chunk_seconds=1)
    assert sorted(tuple(r) for r in reconciled_readings(flow).collect()) == sorted(expected["readings"])
    assert sorted((r.stream_id, r.photo_id, r.photo_seq) for r in flow.pending.collect()) == \
        sorted(expected["pending"])
    assert {r.seq: r.reason for r in flow.messages.rejected.collect()} == expected["rejected"]
