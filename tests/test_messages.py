import datetime as dt

import pytest
from piezoflow.plans.message_flow import MessageFlow
from piezoflow.sources.schemas import MESSAGES


T0 = dt.datetime(2024, 1, 15, 12, 0, 0)


def _log(spark, rows):
    """Made-up messages for the tests; some payloads are malformed on purpose."""
    full = [(seq, stream, T0 + dt.timedelta(seconds=t), T0 + dt.timedelta(seconds=t), topic, payload)
            for seq, stream, t, topic, payload in rows]
    return spark.createDataFrame(full, MESSAGES)


R = "obra/campo/leituras"
P = "obra/campo/fotos"


def test_burst_edges(spark):
    log = _log(spark, [
        (1, "a", 0.0, R, '{"Campo":{"PZ":[{"id":1}]}}'),
        (2, "a", 2.0, P + "/1", '{"fotoBase64":"QUJD"}'),      # exactly the gap: same burst
        (3, "a", 3.0, R, "{bad"),                               # rejected: does not bridge
        (4, "a", 4.1, P + "/2", "null"),                        # null photo: rejected
        (5, "a", 5.0, P + "/leituras-1", '{"Campo":{}}'),       # counts as readings
        (6, "b", 0.5, P, '{"fotoBase64":"QUJD"}'),              # bare root: id 'fotos'
        (7, "a", 5.5, "obra/campo/status", "{}"),               # not subscribed
        (8, "a", 5.6, "obra/saida/piezometro/PZ", "[]"),        # own output
    ])
    flow = MessageFlow(log)
    bursts = sorted((r.stream_id, r.first_seq, r.last_seq, r.message_count)
                    for r in flow.bursts.collect())
    assert bursts == [("a", 1, 2, 2), ("a", 5, 5, 1), ("b", 6, 6, 1)]
    rejected = {r.seq: r.reason for r in flow.rejected.collect()}
    assert rejected == {3: "invalid_json", 4: "null_photo"}
    routed = {r.seq: (r.kind, r.photo_id) for r in flow.routed.collect()}
    assert routed[5] == ("readings", None) and routed[6] == ("photo", "fotos")
    assert 7 not in routed and 8 not in routed


def test_batch_outcomes(spark):
    log = _log(spark, [
        (1, "a", 0.0, R, '{"Campo":{"PZ":[{"id":1}]}}'),
        (2, "a", 1.0, R, '{"Campo":{"PZ":[{"id":2}],"PV":null,"E":[]}}'),   # wins
        (3, "b", 0.0, R, '{"Campo":{"PZ":[{"id":1}]}}'),
        (4, "b", 1.0, R, "0"),                                           # cancels
        (5, "c", 0.0, R, '{"Campo":{"PZ":"texto"}}'),                     # invalid
        (6, "d", 0.0, R, '{"Campo":{"PZ":[null]}}'),                      # invalid
        (7, "e", 0.0, R, '{"lote":"x"}'),                                  # invalid: no Campo
        (8, "f", 0.0, R, '""'),                                            # cancels
        (9, "g", 0.0, R, '{"a":1} trailing'),                              # not one value
        (10, "h", 0.0, R, '{"a":1,"a":2}'),                                # repeated key
        (11, "i", 0.0, R, '{"a":1}] x'),                                   # closes early
        (12, "j", 0.0, R, '[1], [2]'),                                      # two values
        (13, "k", 0.0, R, ' \n{"Campo":{}} \t'),                           # blanks around
    ])
    flow = MessageFlow(log)
    batches = [(r.stream_id, r.batch_seq, r.category_count, r.reading_count)
               for r in flow.batches.collect()]
    assert sorted(batches) == [("a", 2, 3, 1), ("k", 13, 0, 0)]
    rejected = {r.seq: r.reason for r in flow.rejected.collect()}
    assert rejected == {5: "invalid_batch", 6: "invalid_batch", 7: "invalid_batch",
                        9: "invalid_json", 10: "invalid_json", 11: "invalid_json",
                        12: "invalid_json"}


def test_photo_validation(spark):
    payloads = {
        1: '{"fotoBase64":"QUJD"}', 2: '{"fotoBase64":"QUI"}', 3: '{"fotoBase64":"-_-_"}',
        4: '{"fotoBase64":"data:image/jpeg;base64,QUJD"}', 5: '{"fotoBase64":"QU JD"}',
        6: '{"fotoBase64":"Q"}', 7: '{"fotoBase64":null}', 8: '{"x":1}', 9: '"QUJD"',
        10: '{"fotoBase64":"QQ="}',
    }
    log = _log(spark, [(s, "a", s * 10.0, f"{P}/{s}", p) for s, p in payloads.items()])
    flow = MessageFlow(log)
    valid = {r.seq: bytes(r.content) for r in flow.photos.collect()}
    assert valid == {1: b"ABC", 2: b"AB", 3: bytes([0xfb, 0xff, 0xbf])}
    rejected = {r.seq for r in flow.rejected.collect() if r.reason == "invalid_photo"}
    assert rejected == {4, 5, 6, 7, 8, 9, 10}


def test_chunk_size_does_not_change_bursts(spark, sf001):
    from piezoflow.sources.tables import read_messages
    log = read_messages(spark, sf001)
    coarse = sorted(map(tuple, MessageFlow(log).bursts.collect()))
    fine = sorted(map(tuple, MessageFlow(log, chunk_seconds=1).bursts.collect()))
    assert coarse == fine
