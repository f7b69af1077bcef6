"""Field access and lenient typing for one comma-separated access-log line.

A line has no quoting: every comma separates two fields, so a quoted comma
shifts the later fields.  Fields are addressed by 0-based position:

    0 ip, 1 date, 2 time, 3 zone, 4 cik, 5 accession, 6 extention, 7 code,
    8 size, 9 idx, 10 norefer, 11 noagent, 12 find, 13 crawler, 14 browser

Malformed values never raise: a missing field, an unparseable number or an
impossible time becomes NULL.  This keeps the expressions safe under ANSI
mode, where a plain cast or an out-of-range array index would fail the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the positional fields of a log line, in order.
FIELD_NAMES = (
    "ip", "date", "time", "zone", "cik", "accession", "extention", "code",
    "size", "idx", "norefer", "noagent", "find", "crawler", "browser",
)

# Integer-valued fields and their positions.
NUMERIC_FIELDS = {
    "code": 7, "size": 8, "idx": 9, "norefer": 10, "noagent": 11, "find": 12, "crawler": 13,
}

# A number is an optional sign and digits, optionally followed by a point and
# more digits; the integral part is kept.
NUMBER_PATTERN = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# Date and time must be zero-padded; the parser then rejects impossible dates.
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# The header line repeats the field names; its first field is exactly this.
HEADER_FIRST_FIELD = "ip"

# A company id longer than this is garbage and is recovered from the accession.
MAX_CIK_LENGTH = 9


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_line(line: Column | str, limit: int = -1) -> Column:
    """The line split on every comma, keeping empty trailing fields.

    With a positive ``limit`` only the first ``limit - 1`` fields are cut
    off and the last piece holds the rest of the line.
    """
    return F.split(_col(line), ",", limit)


def field(parts: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a split line, NULL when the line is shorter."""
    return F.get(_col(parts), F.lit(i))


def first_field(line: Column | str) -> Column:
    """Text before the first comma, or the whole line when it has none."""
    return F.substring_index(_col(line), ",", 1)


def is_header(parts: Column | str) -> Column:
    """True for a header line (first field exactly ``ip``), false otherwise."""
    return F.coalesce(field(parts, 0) == F.lit(HEADER_FIRST_FIELD), F.lit(False))


def number(text: Column | str) -> Column:
    """Lenient INT: trimmed sign-and-digits with an optional fraction, else NULL.

    ``'200.0'`` gives 200, ``' 12.9'`` gives 12, ``'n/a'``, ``''`` and values
    outside the INT range give NULL.
    """
    digits = F.regexp_extract(F.trim(_col(text)), NUMBER_PATTERN, 1)
    return digits.try_cast("int")


def event_time(date: Column | str, time: Column | str) -> Column:
    """UTC timestamp of ``date`` and ``time`` read strictly as yyyy-MM-dd HH:mm:ss.

    The text is given an explicit UTC offset, so the instant does not depend
    on the session time zone.
    """
    text = F.concat(_col(date), F.lit(" "), _col(time))
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(TIME_PATTERN), parsed)


def repaired_cik(raw_cik: Column | str, accession: Column | str) -> Column:
    """Company id with the repair rule applied.

    An id longer than nine characters is garbage: characters 4 to 10 of the
    accession number (the filer id without its leading zeros) are used instead.
    NULL when the raw id is missing.
    """
    raw = _col(raw_cik)
    source = F.when(F.length(raw) > MAX_CIK_LENGTH, F.substring(_col(accession), 4, 7)).otherwise(raw)
    return number(source)


def cik_was_repaired(raw_cik: Column | str) -> Column:
    """True when the raw id was long enough to be replaced by the accession."""
    return F.coalesce(F.length(_col(raw_cik)) > MAX_CIK_LENGTH, F.lit(False))


def decoded(binary: Column | str) -> Column:
    """Binary payload as text; invalid UTF-8 bytes become U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))


def is_valid_text(binary: Column | str) -> Column:
    """True when the binary payload is valid UTF-8."""
    return F.is_valid_utf8(_col(binary).cast("string"))


def slot_label(ts: Column | str) -> Column:
    """Time of day of a window bound as ``HH:mm:ss`` (session time zone, UTC)."""
    return F.date_format(_col(ts), "HH:mm:ss")
