import datetime as dt
import json

import pytest
from piezoflow.operators import snapshot as snap
from piezoflow.sources.schemas import INSPECTIONS, INSTRUMENTS


def _day(d):
    return dt.datetime(2024, 1, d)


def _hand_tables(spark):
    instruments = spark.createDataFrame([
        (1, b"PZ-1", b"Um", b"PZ  ", b"A", 18),
        (1, b"PZ-1", b"Um", b"PZ  ", b"A", 18),          # exact copy
        (2, b"PZ-2", b"Dois", b"PZ", b"A", 18),
        (3, b"PZ-3", b"Tr\xeas", None, b"A", 18),
        (4, b"PZ-4", None, b"  ", b"A ", 18),
        (5, b"PV-5", b"Cinco", b"PV", b"I", 18),
        (6, b"PZ-6", b"Seis", b"PZ", b"A", 7),
        (7, b"PZ-7", b"Sete", b"OUTROS", b"A", 18),
        (8, b"PZ-8", b"Oito", b"PZ", None, 18),
        (9, b"PZ-9", b"Nove", b"PZ", b"A", None),
    ], INSTRUMENTS)
    inspections = spark.createDataFrame([
        (1, _day(1), 99.0), (1, _day(2), 3.0), (1, _day(2), 5.0), (1, _day(2), 5.0),
        (3, _day(1), 7.0), (3, _day(2), None),
        (4, None, 8.0),
        (5, _day(1), 1.0), (6, _day(1), 1.0),
        (7, _day(3), -9999.0),
        (42, _day(5), 1.0),                                # not in the register
    ], INSPECTIONS)
    return instruments, inspections


def test_hand_derived_snapshot(spark):
    instruments, inspections = _hand_tables(spark)
    items = {r.instrument_id: r for r in snap.snapshot_items(instruments, inspections).collect()}
    assert sorted(items) == [1, 2, 3, 4, 7]
    assert (items[1].group_type, items[1].inspected_at, items[1].reading) == ("PZ", _day(2), 5.0)
    assert (items[2].inspected_at, items[2].reading) == (None, None)
    assert (items[3].group_type, items[3].type, items[3].inspected_at, items[3].reading) == \
        ("OUTROS", None, _day(2), None)
    assert (items[4].group_type, items[4].type, items[4].name, items[4].status) == ("OUTROS", "", None, "A")
    assert (items[7].group_type, items[7].reading) == ("OUTROS", -9999.0)
    groups = {r.group_type: r for r in snap.snapshot_groups(snap.snapshot_items(instruments, inspections)).collect()}
    assert groups["OUTROS"].instrument_ids == [3, 4, 7]
    assert groups["OUTROS"].null_type_count == 2
    published = {r.topic: r for r in snap.instrument_snapshot(
        snap.snapshot_items(instruments, inspections)).collect()}
    assert set(published) == {"obra/saida/piezometro/PZ", "obra/saida/piezometro/OUTROS"}
    pz = json.loads(published["obra/saida/piezometro/PZ"].payload)
    assert [i["CD_PIEZOMETRO"] for i in pz] == [1, 2]
    assert pz[0]["DT_INSPECAO"] == "2024-01-02T00:00:00.000Z"
    assert pz[1] == {"CD_PIEZOMETRO": 2, "ID_PIEZOMETRO": "PZ-2", "NM_PIEZOMETRO": "Dois",
                     "TP_PIEZOMETRO": "PZ", "CD_EMPRESA": 18, "FG_SITUACAO": "A",
                     "DT_INSPECAO": None, "QT_LEITURA": None}
    orphans = snap.orphan_inspections(instruments, inspections).collect()
    assert [(r.instrument_id, r.rows) for r in orphans] == [(42, 1)]


def test_empty_register_publishes_nothing(spark):
    instruments, inspections = _hand_tables(spark)
    none_active = instruments.where("instrument_id = 5")
    assert snap.instrument_snapshot(snap.snapshot_items(none_active, inspections)).count() == 0


def test_large_group_payload_is_ordered(spark):
    rows = [(i, b"T", b"N", b"PZ", b"A", 18) for i in range(200_000, 0, -1379)]
    instruments = spark.createDataFrame(rows, INSTRUMENTS)
    inspections = spark.createDataFrame([], INSPECTIONS)
    out = snap.instrument_snapshot(snap.snapshot_items(instruments, inspections), bucket_bits=10).first()
    ids = [i["CD_PIEZOMETRO"] for i in json.loads(out.payload)]
    assert ids == sorted(r[0] for r in rows)
    assert out.item_count == len(rows)
