"""Jobs that keep a table below a target folder, run twice on data that has grown."""

import datetime as dt

from piezoflow.plans import reconcile_queries
from piezoflow.sources.schemas import  MESSAGES, PHOTO_STORE

from test_growing_log import message


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)


FIRST = [message(1, 0, photo_id="7"), message(2, 10, photo_id="8"), message(3, 100, readings=[{"id": 8, "CD_PIEZOMETRO": 3}])]
LATER = [message(4, 300, readings=[{"id": 7, "CD_PIEZOMETRO": 3}]), message(5, 400, photo_id="9")]


def test_the_catalogue_has_one_row_for_each_upload(spark, tmp_path):
    target = str(tmp_path / "catalog")
    for rows, expected in ((FIRST, [2]), (FIRST, [2]), (FIRST + LATER, [1, 2])):
        folder = write(spark, tmp_path / "log", messages=(rows, MESSAGES), photo_store=([], PHOTO_STORE))
        found = reconcile_queries.append_photo_catalog(spark, folder, target).collect()
        assert sorted(r["photo_seq"] for r in found) == expected
