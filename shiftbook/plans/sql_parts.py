"""Reference SQL (DuckDB dialect) for the shared derivations, used to test the queries.

The tables are registered as views under their own names. Each query module composes
these common table expressions with its own final SELECT; the Spark code never runs them.
"""

from __future__ import annotations

from shiftbook.functions.parsing import PLAIN_NUMBER_PATTERN, WALL_TIME_PATTERN


def parse_wall_sql(col: str) -> str:
    """DuckDB twin of the wall-time parser: the accepted form, else NULL."""
    return f"TRY_CAST(regexp_extract({col}, '{WALL_TIME_PATTERN}', 1) AS TIMESTAMP)"


def minutes_ms_sql(col: str) -> str:
    """DuckDB twin of the supplied-minutes parser: whole milliseconds, else NULL."""
    t = f"trim({col}, ' ')"
    return (
        f"CASE WHEN regexp_matches({t}, '{PLAIN_NUMBER_PATTERN}') THEN "
        f"CAST(round(CAST({t} AS DECIMAL(38,9)) * 60000) AS BIGINT) END"
    )


CURRENT_RECORDS_CTE = """current_records AS (
  SELECT id, subscriber_id, enter_date_time, exit_date_time, duration_minutes,
         work_description, status, is_exact, created_at, updated_at, ingested_at
  FROM (SELECT *, row_number() OVER (
          PARTITION BY id ORDER BY updated_at DESC, ingested_at DESC, status DESC NULLS LAST,
          duration_minutes DESC NULLS LAST, exit_date_time DESC NULLS LAST, enter_date_time DESC NULLS LAST,
          subscriber_id DESC NULLS LAST, created_at DESC NULLS LAST, is_exact DESC NULLS LAST,
          work_description DESC NULLS LAST) AS rn
        FROM attendance_records) r
  WHERE rn = 1
)"""

PREPARED_SESSIONS_CTE = f"""parsed_sessions AS (
  SELECT id, subscriber_id, status,
         {parse_wall_sql('enter_date_time')} AS enter_ts,
         {parse_wall_sql('exit_date_time')} AS exit_ts,
         {minutes_ms_sql('duration_minutes')} AS supplied_ms
  FROM current_records
),
prepared_sessions AS (
  SELECT id, subscriber_id, status, enter_ts, exit_ts,
         CAST(COALESCE(supplied_ms,
                  (epoch_us(exit_ts) - epoch_us(enter_ts) - (epoch_us(exit_ts) - epoch_us(enter_ts)) % 1000) // 1000)
              AS BIGINT) AS duration_ms,
         CAST(enter_ts AS DATE) AS date,
         CAST(hour(enter_ts) * 60 + minute(enter_ts) AS INTEGER) AS arrival_minute,
         CAST(hour(exit_ts) * 60 + minute(exit_ts) AS INTEGER) AS exit_minute
  FROM parsed_sessions
)"""

def elapsed_ms_sql(start: str, end: str) -> str:
    d = f"(epoch_us({end}) - epoch_us({start}))"
    return f"({d} - {d} % 1000) // 1000"


COMPLETED_SESSIONS_CTE = """completed_sessions AS (
  SELECT * FROM prepared_sessions WHERE status = 'completed' AND duration_ms IS NOT NULL
)"""

DAILY_BOUNDS_CTE = """daily_bounds AS (
  SELECT subscriber_id, date, CAST(year(date) AS INTEGER) AS year,
         CAST(count(*) AS BIGINT) AS sessions,
         CAST(sum(duration_ms) AS BIGINT) AS duration_ms,
         CAST(sum(duration_ms) AS BIGINT) / 3600000 AS total_hours,
         sum(duration_ms) >= 32400000 AS meets_9h,
         min(arrival_minute) AS first_arrival_minute,
         max(exit_minute) AS last_exit_minute
  FROM completed_sessions WHERE date IS NOT NULL
  GROUP BY subscriber_id, date
),
daily_hours AS (
  SELECT subscriber_id, date, year, sessions, duration_ms, total_hours, meets_9h FROM daily_bounds
)"""

PEOPLE_CTE = """people AS (SELECT DISTINCT subscriber_id FROM current_records)"""


def clock_label_sql(minute: str) -> str:
    """12-hour clock label of an integer minute expression, null-preserving."""
    return (
        f"CASE WHEN {minute} IS NULL THEN NULL ELSE "
        f"printf('%d:%02d %s', CAST((({minute}) // 60 + 11) % 12 + 1 AS INTEGER), "
        f"CAST(({minute}) % 60 AS INTEGER), CASE WHEN {minute} < 720 THEN 'AM' ELSE 'PM' END) END"
    )


WEEKDAY_NAME_SQL = (
    "list_extract(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'], "
    "CAST(isodow({d}) AS INTEGER))"
)


def weekday_name_sql(d: str) -> str:
    return WEEKDAY_NAME_SQL.format(d=d)


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


BASE_CTES = (CURRENT_RECORDS_CTE, PREPARED_SESSIONS_CTE, COMPLETED_SESSIONS_CTE)
DAILY_CTES = BASE_CTES + (DAILY_BOUNDS_CTE,)
