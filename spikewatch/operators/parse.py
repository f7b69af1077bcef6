"""From raw log lines and broker records to typed request rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spikewatch.functions.fields import (
    NUMERIC_FIELDS,
    cik_was_repaired,
    decoded,
    event_time,
    field,
    is_header,
    number,
    repaired_cik,
    split_line,
)

# Columns of a parsed request, in order.
REQUEST_COLUMNS = (
    "ip", "date", "time", "event_time", "cik", "accession", "extention",
    "code", "size", "idx", "norefer", "noagent", "find", "crawler",
)

# Broker record columns carried onto each parsed live request.
RECORD_COLUMNS = ("partition", "offset", "timestamp")

_PARTS = "_parts"

# Highest field position each parsed column reads.
_LAST_FIELD = {
    "ip": 0, "date": 1, "time": 2, "event_time": 2, "cik": 5, "accession": 5, "extention": 6,
    **NUMERIC_FIELDS,
}


def drop_headers(lines: DataFrame, line_col: str = "value") -> DataFrame:
    """Drop every header line, wherever it occurs in a file or stream."""
    return lines.where(~is_header(split_line(line_col)))


def parse_logs(
    lines: DataFrame,
    line_col: str = "value",
    keep: Sequence[str] = (),
    audit: bool = False,
    columns: Sequence[str] = REQUEST_COLUMNS,
) -> DataFrame:
    """Typed requests of a DataFrame of log lines; header lines are dropped.

    The line is split once; fields 0-2, 5 and 6 stay text, the event time is
    parsed strictly in UTC, the company id is repaired and fields 7-13 become
    lenient INTs.  ``columns`` picks the parsed columns to compute (all by
    default) and the columns named in ``keep`` are passed through in front.
    With ``audit=True`` three more columns describe the raw line:
    ``n_fields`` (number of comma-separated pieces), ``raw_cik`` (field 4 as
    written) and ``repaired`` (whether the id came from the accession).

    The parsed row is emitted through a one-row generator.  Filters on parsed
    columns, including the not-NULL filters that the optimizer infers from
    later joins and window bounds, then run on the computed values instead of
    being pushed into the scan as copies of the split and the time parse,
    one copy per predicate.
    """
    # Split only as far as the last field used: the remainder stays one piece.
    limit = -1 if audit else max(_LAST_FIELD[c] for c in columns) + 2 if columns else 2
    parts = lines.select(*keep, split_line(line_col, limit).alias(_PARTS)).where(~is_header(_PARTS))
    p = F.col(_PARTS)
    fields = {
        "ip": field(p, 0),
        "date": field(p, 1),
        "time": field(p, 2),
        "event_time": event_time(field(p, 1), field(p, 2)),
        "cik": repaired_cik(field(p, 4), field(p, 5)),
        "accession": field(p, 5),
        "extention": field(p, 6),
        **{name: number(field(p, i)) for name, i in NUMERIC_FIELDS.items()},
    }
    if audit:
        fields.update(
            n_fields=F.size(p),
            raw_cik=field(p, 4),
            repaired=cik_was_repaired(field(p, 4)),
        )
        columns = [*columns, "n_fields", "raw_cik", "repaired"]
    row = F.struct(*[F.col(c) for c in keep], *[fields[c].alias(c) for c in columns])
    return parts.select(F.inline(F.array(row)))


def message_lines(messages: DataFrame) -> DataFrame:
    """Broker records with their payload decoded to a ``line`` column."""
    return messages.withColumn("line", decoded("value"))


def parse_messages(messages: DataFrame, audit: bool = False, columns: Sequence[str] = REQUEST_COLUMNS) -> DataFrame:
    """Typed live requests of broker records; header records are dropped.

    ``partition``, ``offset`` and ``timestamp`` are copied from the record and
    the rest is parsed from its decoded line exactly as :func:`parse_logs`
    does, so batch and stream agree on every field.  The key is ignored.
    """
    return parse_logs(message_lines(messages), line_col="line", keep=RECORD_COLUMNS, audit=audit, columns=columns)


def dated(requests: DataFrame) -> DataFrame:
    """Requests that fall in a window: those with an event time."""
    return requests.where(F.col("event_time").isNotNull())


def attributed(requests: DataFrame) -> DataFrame:
    """Requests with both an event time and a company id."""
    return requests.where(F.col("event_time").isNotNull() & F.col("cik").isNotNull())
