"""Embedding CSV text in pages: base64 payloads, placeholders and build stamps."""
from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders in board templates: the data one is the quoted argument of an inline
# function call, the other marks where the build id goes.
DATA_MARKER = "__BAKED_CSV__"
ID_MARKER = "__BUILD_ID__"
SCRIPT_TAG = "<script"

# A payload is a run of at least 40 base64 characters directly between the call
# opening "})('" and the closing "')".
PAYLOAD = r"\}\)\('([A-Za-z0-9+/=]{40,})'\)"
# Padded base64: data characters, then at most two '=' at the very end.
PADDED_BASE64 = r"^[A-Za-z0-9+/]*={0,2}$"

STAMP_FORMAT = "yyyyMMdd-HHmmss"


def pack(text: Column) -> Column:
    """Standard padded base64 of the text's UTF-8 bytes, on one line."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), "[\r\n]", "")


def find_payload(body: Column) -> Column:
    """The embedded payload of a page, or null when there is none."""
    return F.when(body.rlike(PAYLOAD), F.regexp_extract(body, PAYLOAD, 1))


def payload_status(payload: Column) -> Column:
    """``not_found``, ``corrupt`` (bad padding or not UTF-8) or ``ok``."""
    well_formed = (F.length(payload) % 4 == 0) & payload.rlike(PADDED_BASE64)
    return (
        F.when(payload.isNull(), F.lit("not_found"))
        .when(~well_formed, F.lit("corrupt"))
        .when(~F.call_function("is_valid_utf8", F.unbase64(payload)), F.lit("corrupt"))
        .otherwise(F.lit("ok"))
    )


def unpacked_text(payload: Column) -> Column:
    return F.unbase64(payload).cast("string")


def stamp(ts_utc: Column) -> Column:
    """``yyyyMMdd-HHmmss`` of an instant in UTC, whatever the session time zone."""
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), ts_utc), STAMP_FORMAT)


def stamp_time(build_id: Column) -> Column:
    """A build id read back as a UTC instant; null when it is not a valid stamp."""
    parts = F.regexp_extract_all(build_id, F.lit(r"(\d+)"), 1)
    valid = build_id.rlike(r"^\d{8}-\d{6}$")
    d, t = parts[0], parts[1]
    made = F.try_make_timestamp(
        F.substring(d, 1, 4).cast("int"), F.substring(d, 5, 2).cast("int"), F.substring(d, 7, 2).cast("int"),
        F.substring(t, 1, 2).cast("int"), F.substring(t, 3, 2).cast("int"), F.substring(t, 5, 2).cast("decimal(16,6)"),
        F.lit("UTC"),
    )
    return F.when(valid, made)
