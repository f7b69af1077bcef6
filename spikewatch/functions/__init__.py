"""Column expressions for the access-log format.

All of them are built from Spark's built-in functions, so they stay inside
whole-stage code generation and behave the same in batch and streaming plans.
"""

from spikewatch.functions.fields import (
    FIELD_NAMES,
    NUMERIC_FIELDS,
    decoded,
    event_time,
    field,
    is_header,
    is_valid_text,
    number,
    repaired_cik,
    slot_label,
    split_line,
    first_field,
)

__all__ = [
    "FIELD_NAMES",
    "NUMERIC_FIELDS",
    "decoded",
    "event_time",
    "field",
    "first_field",
    "is_header",
    "is_valid_text",
    "number",
    "repaired_cik",
    "slot_label",
    "split_line",
]
