"""The delivery queue and the ranges of processed messages. All rows are made up for the tests."""

import datetime as dt
import random
from itertools import groupby

from piezoflow.plans import delivery_queue as queue
from piezoflow.plans.processed_ranges import processed_ranges, take_in
from piezoflow.sources.schemas import MESSAGES

START = dt.datetime(2025, 3, 1)


def test_ranges_split_where_late_messages_fall(spark, tmp_path):
    rng = random.Random(6)
    rows = []
    for seq in range(0, 900, 3):
        ts = START + dt.timedelta(minutes=10 * seq / 3)
        late = rng.choice([0] * 12 + [dt.timedelta(hours=30) / dt.timedelta(minutes=1)])
        rows.append((seq, "s", ts, ts + dt.timedelta(minutes=late), "t", "{}"))
    rows.append((901, "s", START + dt.timedelta(days=2, hours=3), START + dt.timedelta(days=3), "t", "{}"))  # exactly at midnight
    rows.sort()
    midnight = lambda row: dt.datetime.combine(row[3].date(), dt.time()) + dt.timedelta(days=1)
    messages = spark.createDataFrame(rows, MESSAGES).repartition(3)
    for day in (1, 2, 2, 5):
        now = START + dt.timedelta(days=day)
        take_in(spark, messages, str(tmp_path), now)
        series = [(run, [r[0] for r in own]) for run, own in groupby([r for r in rows if r[3] < now], midnight)]
        assert (sorted(map(tuple, processed_ranges(spark, str(tmp_path)).collect()))
                == [(own[0], own[-1], len(own), run) for run, own in series])
