import os

import pytest

from conftest import data_root
from helpers import assert_same_as_sql, duck
from piezoflow.operators import audit_sql, snapshot_sql
from piezoflow.plans import audit_queries, history_queries

QUERIES = [
    (audit_queries.delivery_outcomes, audit_sql.DELIVERY_OUTCOMES_SQL),
    (audit_queries.webhook_failure_summary, audit_sql.WEBHOOK_FAILURE_SUMMARY_SQL),
    (audit_queries.catalog_store_audit, audit_sql.CATALOG_STORE_AUDIT_SQL),
    (audit_queries.catalog_reuploads, audit_sql.CATALOG_REUPLOADS_SQL),
    (audit_queries.stored_photo_ids, audit_sql.STORED_PHOTO_IDS_SQL),
    (audit_queries.instrument_photo_counts, audit_sql.INSTRUMENT_PHOTO_COUNTS_SQL),
    (history_queries.daily_snapshot_history, snapshot_sql.DAILY_SNAPSHOT_HISTORY_SQL),
    (history_queries.snapshot_changes, snapshot_sql.SNAPSHOT_CHANGES_SQL),
]


@pytest.mark.parametrize("fn,sql", QUERIES, ids=[f.__name__ for f, _ in QUERIES])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_matches_reference_sql(spark, fn, sql, scale):
    data_dir = os.path.join(data_root(), scale)
    assert_same_as_sql(fn(spark, data_dir), duck(data_dir), sql)


def test_photo_counts_join_the_register(spark, sf001):
    out = {r.instrument_code: r for r in audit_queries.instrument_photo_counts(spark, sf001).collect()}
    con = duck(sf001)
    expected = dict(con.sql("SELECT instrument_code, count(*) FROM photo_catalog GROUP BY 1").fetchall())
    assert {k: v.photo_rows for k, v in out.items()} == expected
    known = {r[0] for r in con.sql("SELECT DISTINCT instrument_id FROM instruments").fetchall()}
    assert all(v.in_register == (k in known) for k, v in out.items())
    assert all((v.name is None) or v.in_register for v in out.values())
