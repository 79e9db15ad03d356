"""Field readings in the inspection history, levels, group sizes and photo files. All rows are made up for the tests."""

import bisect
import datetime as dt
import hashlib
import math
import os
import random
import zoneinfo
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from piezoflow.operators.group_sizes import daily_snapshot_groups
from piezoflow.operators.levels import levels_on_common_dates
from piezoflow.plans import loads
from piezoflow.sinks import monthly, versioned
from piezoflow.sinks.photo_files import export_photos
from piezoflow.sources.photo_folder import import_photo_folder
from piezoflow.sources.schemas import INSPECTIONS, INSTRUMENT_CHANGES

UTC = dt.timezone.utc


def field_rows(spark, rows):
    """Exploded readings of (seq, instrument code, JSON)."""
    return spark.createDataFrame(rows, "batch_seq long, instrument_code long, json string").select(
        F.lit("s").alias("stream_id"), "batch_seq", F.lit(0).alias("cat_pos"), F.lit(0).alias("pos"), "instrument_code",
        F.parse_json("json").alias("reading"))


def test_merging_field_readings_rewrites_only_months_that_change(spark, tmp_path):
    day = lambda month, d, hour=0: dt.datetime(2025, month, d, hour)
    history = [(1, day(1, 5), 2.0), (1, day(1, 5), 2.0), (1, None, None), (2, day(2, 1), -9999.0), (9, day(3, 1), 1.0)]
    good = lambda value, when: f'{{"leitura": {value}, "data_leitura": "{when}"}}'
    readings = [(10, 1, good(2, "2025-01-04T21:00:00-03:00")),  # in the history already
                (11, 1, good(3.5, "2025-01-31T23:00:00-03:00")), (12, 1, good(3.5, "2025-02-01T02:00:00+00:00")),
                (13, 0, good(1, "2025-01-01T00:00:00+00:00")), (14, 7, good(1, "2025-01-01T00:00:00+00:00")),
                (15, 2, good('"1"', "2025-01-01T00:00:00+00:00")), (16, 2, good(1, "yesterday"))]
    tables = (spark.createDataFrame(history, INSPECTIONS), field_rows(spark, readings),
              spark.createDataFrame([(1,), (1,), (2,)], "instrument_id long"))
    root = str(tmp_path / "merged")
    expected = {(1, day(1, 5), 2.0, True, True), (1, None, None, True, False), (2, day(2, 1), -9999.0, True, False),
                (9, day(3, 1), 1.0, True, False), (1, day(2, 1, 2), 3.5, False, True)}
    held = lambda: sorted(map(tuple, monthly.read_history(spark, f"{root}/history").collect()), key=repr)
    assert loads.merge_field_readings(*tables, root) == ["2025-01", "2025-02", "2025-03", "none"]
    assert held() == sorted(expected, key=repr)
    files = lambda: sorted(os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/history") for name in names)
    before = files()
    assert loads.merge_field_readings(*tables, root) == [] and files() == before
    later = (tables[0], field_rows(spark, [(20, 2, good(4, "2025-03-09T00:00:00+00:00"))]), tables[2])
    assert loads.merge_field_readings(*later, root) == ["2025-03"]
    assert held() == sorted({*expected, (2, day(3, 9), 4.0, False, True)}, key=repr)
    quarantine = spark.read.parquet(*[f"{path}/readings" for path in versioned._committed(spark, f"{root}/quarantine").values()])
    assert sorted((r["batch_seq"], r["reason"]) for r in quarantine.collect()) == [
        (13, "no_instrument_code"), (14, "unknown_instrument"), (15, "no_number"), (16, "no_time")]


def plain_levels(rows):
    known = defaultdict(dict)
    for instrument, at, value in rows:
        if (at and value is not None and math.isfinite(value) and value != -9999
                and dt.datetime(1900, 1, 1) <= at < dt.datetime(2025, 5, 1)):
            known[instrument][at] = max(value, known[instrument].get(at, -math.inf))
    for instrument, levels in known.items():
        times = sorted(levels)
        for month in (dt.datetime(y, m, 1) for y in range(1900, 2026) for m in range(1, 13)):
            if times[0] <= month <= times[-1]:
                if month in levels:
                    yield instrument, month.date(), levels[month], 0.0
                else:
                    i = bisect.bisect(times, month)
                    a, b = times[i - 1], times[i]
                    share = (month - a) / (b - a)
                    yield instrument, month.date(), levels[a] + (levels[b] - levels[a]) * share, (b - a) / dt.timedelta(days=1)


def test_levels_equal_a_plain_interpolation(spark):
    rng = random.Random(2)
    moments = [dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(24 * 400)) for _ in range(60)]
    moments += [dt.datetime(2024, m, 1) for m in (1, 4, 5)] + [None, dt.datetime(1899, 12, 30), dt.datetime(2124, 1, 1)]
    values = [0.0, -3.5, 12.25, 7.0, -9999.0, math.nan, math.inf, None]
    rows = [(rng.randrange(12), rng.choice(moments), rng.choice(values)) for _ in range(400)]
    found = levels_on_common_dates(spark.createDataFrame(rows, INSPECTIONS).repartition(4)).collect()
    rounded = lambda rows: sorted((i, m, round(v, 9), round(g, 9)) for i, m, v, g in rows)
    assert rounded(found) == rounded(plain_levels(rows))


def test_group_sizes_equal_a_count_on_every_day(spark):
    rng = random.Random(4)
    zone = zoneinfo.ZoneInfo("America/Sao_Paulo")
    first, last = dt.date(2018, 10, 25), dt.date(2018, 11, 20)  # summer time starts on 4 November
    cutoff = lambda day: dt.datetime.combine(day, dt.time(6), zone).astimezone(UTC).replace(tzinfo=None)
    near = [dt.timedelta(0), dt.timedelta(microseconds=1), dt.timedelta(hours=-1), dt.timedelta(minutes=59), dt.timedelta(hours=9)]
    rows = [(n, rng.randrange(15), cutoff(first + dt.timedelta(days=rng.randrange(-5, 30))) + rng.choice(near),
             rng.choice([b"PZ", b"PZ  ", b"pz", None, b" ", b"INA"]), rng.choice([b"A", b"A ", b"A", b" A", b"I", None]),
             rng.choice([18, 18, 18, 7, None])) for n in range(200)]

    def groups(day):
        state = {}
        for _, instrument, at, kind, status, company in sorted(rows, key=lambda r: (r[2], r[0])):
            if at <= cutoff(day):
                published = status is not None and status.rstrip(b" ") == b"A" and company == 18
                state[instrument] = ((kind or b"").decode().strip() or "OUTROS") if published else None
        return state

    expected = []
    for day in (first + dt.timedelta(days=n) for n in range((last - first).days + 1)):
        now, before = groups(day), groups(day - dt.timedelta(days=1))
        moved = Counter(g for i, g in now.items() if g and before.get(i) not in (None, g))
        expected += [(day, g, n, moved[g]) for g, n in Counter(filter(None, now.values())).items()]
    found = daily_snapshot_groups(spark.createDataFrame(rows, INSTRUMENT_CHANGES), first, last).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_photos_become_files_and_files_become_photos(spark, tmp_path):
    folder, outside = tmp_path / "photos", tmp_path / "evil.jpg"
    ids = ["7", "007", ".hidden", "_x", "a b+%20é", "", "é" * 125, "é" * 126, "../evil", "a\\b", "n\0l", "x.jpg", "."]
    photos = [(i, b"" if i == "7" else i.encode() * 3) for i in ids]
    store = spark.createDataFrame(photos, "photo_id string, content binary").repartition(3)
    folder.mkdir()
    (folder / "notes.txt").write_text("stays")
    (folder / "sub.jpg").mkdir()
    skipped = {"é" * 126, "../evil", "a\\b", "n\0l"}
    for _ in range(2):
        report = {r["photo_id"]: tuple(r)[1:] for r in export_photos(store, f"file:{folder}").collect()}
        assert report == {i: (False, None, len(c), None) if i in skipped else
                          (True, f"{i}.jpg", len(c), hashlib.sha256(c).hexdigest()) for i, c in photos}
        assert {p.name for p in folder.iterdir()} == {f"{i}.jpg" for i in ids if i not in skipped} | {"notes.txt", "sub.jpg"}
    assert not outside.exists()
    expected = {i: c for i, c in photos if i not in skipped}
    root = str(tmp_path / "table")
    imported = lambda: sorted((r["photo_id"], r["stored_at"], bytes(r["content"]), r["n_bytes"])
                              for r in import_photo_folder(spark, str(folder), root).collect())
    first = imported()
    assert {i: c for i, _, c, _ in first} == expected and all(n == len(c) for _, _, c, n in first)
    assert imported() == first
    (folder / "7.jpg").write_bytes(b"new")
    (folder / "007.jpg").unlink()
    assert {i: c for i, _, c, _ in imported()} == expected | {"7": b"new"}
