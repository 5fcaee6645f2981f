"""Version history, open sessions and overnight sessions on made-up landing rows."""

from __future__ import annotations

import datetime as dt

from shiftbook.operators import quality, records, sessions
from shiftbook.sources.tables import LANDING_SCHEMA_DDL

T = dt.datetime


def _row(i, enter, exit_, minutes, status, updated, landed):
    return (i, "A", enter, exit_, minutes, None, status, "0", "c", updated, landed)


ROWS = [
    _row(1, "2026-01-05 09:00:00", None, None, "started", "2026-01-05 09:00:00", T(2026, 1, 5, 10)),
    _row(1, "2026-01-05 09:00:00", None, None, "started", "2026-01-05 09:00:00", T(2026, 1, 5, 10)),
    _row(1, "2026-01-05 09:00:00", "2026-01-06 02:00:00", None, "completed", "2026-01-06 02:00:00", T(2026, 1, 6, 3)),
    _row(2, "2026-01-07 22:00:00", None, None, "started", "2026-01-07 22:00:00", T(2026, 1, 8, 1)),
    # A late landing of an older version of id 3: it sets the last landing time.
    _row(3, "2026-01-02 09:00:00", "2026-01-02 10:00:00", "60", "completed", "2026-01-02 10:00:00", T(2026, 1, 9, 0)),
]


def test_version_history(spark):
    recs = spark.createDataFrame(ROWS, LANDING_SCHEMA_DDL)
    got = {r.id: r for r in records.version_history(recs).collect()}
    assert set(got) == {1}
    h = got[1]
    assert (h.rows, h.versions, h.statuses) == (3, 2, ["completed", "started"])
    assert (h.first_ingested, h.last_ingested) == (T(2026, 1, 5, 10), T(2026, 1, 6, 3))


def test_open_and_overnight_sessions(spark):
    recs = spark.createDataFrame(ROWS, LANDING_SCHEMA_DDL)
    prepared = sessions.prepare_sessions(records.current_records(recs))
    opened = {r.id: r.open_hours for r in quality.open_sessions(prepared, recs).collect()}
    assert opened == {2: 26.0}
    overnight = {r.id: (r.days_spanned, r.duration_ms)
                 for r in quality.overnight_sessions(sessions.completed_sessions(prepared)).collect()}
    assert overnight == {1: (1, 17 * 3_600_000)}
