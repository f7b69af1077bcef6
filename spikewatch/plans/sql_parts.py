"""Shared pieces of the reference SQL (DuckDB dialect) that the plans' SQL builds on.

The reference SQL states, independently of Spark, what a job returns.  It
reads the input tables as views named ``log_lines``, ``log_messages`` and
``cik_tickers`` and re-derives every parsed field with the same rules as
:mod:`spikewatch.functions.fields`: split on every comma, strict zero-padded
UTC times, lenient integers and the company-id repair.
"""

from __future__ import annotations


def _number(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract(trim({x}), '^([+-]?[0-9]+)([.][0-9]*)?$', 1), '') AS INTEGER)"


_TIME_TEXT = "(f[2] || ' ' || f[3])"


def decoded(blob: str) -> str:
    """A blob as UTF-8 text, each undecodable byte shown as U+FFFD."""
    return (
        f"coalesce(try(decode({blob})), "
        f"regexp_replace(CAST({blob} AS VARCHAR), '\\\\x[0-9A-F]{{2}}', '\ufffd', 'g'))"
    )


_FIELDS = f"""
    f[1] AS ip, f[2] AS date, f[3] AS time,
    CASE WHEN regexp_full_match({_TIME_TEXT}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
         THEN try_strptime({_TIME_TEXT}, '%Y-%m-%d %H:%M:%S') END AS event_time,
    {_number("CASE WHEN length(f[5]) > 9 THEN substring(f[6], 4, 7) ELSE f[5] END")} AS cik,
    f[6] AS accession, f[7] AS extention,
    {_number("f[8]")} AS code, {_number("f[9]")} AS size, {_number("f[10]")} AS idx,
    {_number("f[11]")} AS norefer, {_number("f[12]")} AS noagent, {_number("f[13]")} AS find,
    {_number("f[14]")} AS crawler,
    len(f) AS n_fields, coalesce(length(f[5]) > 9, false) AS repaired"""

# Parsed history requests (header lines dropped) as the CTE ``history``.
HISTORY = f"""
history_parts AS (
    SELECT file_name, value, string_split(value, ',') AS f FROM log_lines
),
history AS (
    SELECT file_name, value, {_FIELDS}
    FROM history_parts WHERE f[1] <> 'ip'
)"""

# Parsed live requests (header records dropped) as the CTE ``live``.
LIVE = f"""
live_parts AS (
    SELECT "partition", "offset", "timestamp", key,
           {decoded("value")} AS line,
           string_split({decoded("value")}, ',') AS f
    FROM log_messages
),
live AS (
    SELECT "partition", "offset", "timestamp", key, line, {_FIELDS}
    FROM live_parts WHERE f[1] <> 'ip'
)"""


def window_start(ts: str, seconds: int = 300) -> str:
    """Epoch-aligned window start of a timestamp expression."""
    us = seconds * 1_000_000
    return f"make_timestamp((epoch_us({ts}) // {us}) * {us})"


def window_end(ts: str, seconds: int = 300) -> str:
    us = seconds * 1_000_000
    return f"make_timestamp((epoch_us({ts}) // {us}) * {us} + {us})"


def slot(ts: str) -> str:
    return f"strftime({ts}, '%H:%M:%S')"


# History window counts and the baseline as CTEs ``history_counts`` and ``baseline``.
BASELINE = f"""
history_counts AS (
    SELECT {window_start("event_time")} AS "start", {window_end("event_time")} AS "end", cik, count(*) AS cnt
    FROM history WHERE event_time IS NOT NULL
    GROUP BY ALL
),
baseline AS (
    SELECT {slot('"start"')} AS start_time, {slot('"end"')} AS end_time, cik, avg(cnt) AS avg_cnt
    FROM history_counts GROUP BY ALL
)"""

# Live window counts (non-NULL id and time) as the CTE ``live_counts``.
LIVE_COUNTS = f"""
live_counts AS (
    SELECT {window_start("event_time")} AS stream_start, {window_end("event_time")} AS stream_end,
           cik, count(*) AS stream_count
    FROM live WHERE event_time IS NOT NULL AND cik IS NOT NULL
    GROUP BY ALL
),
live_slots AS (
    SELECT *, {slot("stream_start")} AS start_time, {slot("stream_end")} AS end_time FROM live_counts
)"""

# Alerts of the whole live table, without lateness, as the CTE ``alerts``.
ALERTS = f"""
alerts AS (
    SELECT l.stream_start, l.stream_end, l.cik AS stream_cik, l.stream_count,
           l.start_time, l.end_time, b.cik, b.avg_cnt, b.avg_cnt * 4 AS big_cnt
    FROM live_slots l JOIN baseline b
      ON l.cik = b.cik AND l.start_time = b.start_time AND l.end_time = b.end_time
    WHERE l.stream_count > b.avg_cnt * 4
)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"
