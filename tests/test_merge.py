"""Merging fetched page records into current sessions (made-up records and pages)."""

from __future__ import annotations

import datetime as dt

from shiftbook.operators import records
from shiftbook.sources.tables import RECORD_SCHEMA_DDL

T = dt.datetime


def _rec(i, status, updated, minutes="60"):
    return (i, "A", "2026-01-05 09:00:00", None, minutes, None, status, "0", "c", updated)


def test_merge_rules(spark):
    current = spark.createDataFrame(
        [_rec(1, "started", "2026-01-05 09:00:00"), _rec(2, "completed", "2026-01-05 18:00:00"),
         _rec(3, "completed", "2026-01-05 18:00:00")],
        RECORD_SCHEMA_DDL,
    )
    page_ddl = RECORD_SCHEMA_DDL + ", page_id BIGINT, fetched_at TIMESTAMP_NTZ"
    pages = spark.createDataFrame(
        [
            _rec(1, "completed", "2026-01-05 18:00:00") + (10, T(2026, 1, 6)),  # newer: wins
            _rec(2, "completed", "2026-01-05 18:00:00", "90") + (11, T(2026, 1, 6)),  # equal: page wins
            _rec(2, "completed", "2026-01-05 18:00:00", "95") + (12, T(2026, 1, 7)),  # later fetch wins
            _rec(3, "started", "2026-01-05 09:00:00") + (13, T(2026, 1, 7)),  # older: loses
            _rec(4, "started", None) + (14, T(2026, 1, 7)),  # new id, null update
            (None,) + _rec(5, "x", "z")[1:] + (15, T(2026, 1, 7)),  # no id: ignored
        ],
        page_ddl,
    )
    got = {r.id: (r.status, r.duration_minutes) for r in records.merge_versions(current, pages).collect()}
    assert got == {1: ("completed", "60"), 2: ("completed", "95"), 3: ("completed", "60"), 4: ("started", "60")}
