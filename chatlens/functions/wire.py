"""Wire codec: one UTF-8 JSON object per chat message.

Decoding applies the fixed four-field message schema.  The time may be text of the form
``yyyy-MM-dd HH:mm:ss`` (UTC), ISO-8601 text with an offset, or a JSON number of seconds since the
epoch.  A text field given as another JSON value keeps its JSON text.  A field that cannot be
converted becomes null while the others are kept.  A payload that is not valid UTF-8 or not exactly
one JSON object gives a null struct: it is parsed as the first of two objects in a list, and only
counts if the second is found right behind it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WIRE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

PAYLOAD_SCHEMA = "array<struct<timestamp: string, channel: string, author: string, content: string>>"
NUMBER = r"^-?[0-9]+(\.[0-9]+)?(E-?[0-9]+)?$"
PLAIN_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
ZONED_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([+-][0-9]{2}(:?[0-9]{2})?|Z)$"
# Seconds of the years 1 to 9999.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def payload_text(value: Column) -> Column:
    """Binary or string payload -> its text, null unless it is valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def _mark(text: Column) -> Column:
    return F.hex(F.xxhash64(text))


def parse_payload(text: Column) -> Column:
    """Parse a payload and, behind it, an object that names the payload's hash."""
    listed = F.concat(F.lit("["), text, F.lit(',{"channel":"'), _mark(text), F.lit('"}]'))
    options = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(listed, PAYLOAD_SCHEMA, options)


def only_object(text: Column, parsed: Column) -> Column:
    """The object of a payload parsed by ``parse_payload``, null if it held anything else."""
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))["channel"] == _mark(text)), F.get(parsed, F.lit(0)))


def _number_of(text: Column, field: str) -> Column:
    """The unquoted number that a payload gives for ``field``, as typed; empty if it gives none."""
    return F.regexp_extract(text, rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)


def wire_text(text: Column, value: Column, field: str) -> Column:
    """A text field's value; a number is taken from the payload, as parsing rewrites it."""
    number = _number_of(text, field)
    return F.when(value.rlike(NUMBER) & (number != ""), number).otherwise(value)


def wire_time(text: Column, time: Column) -> Column:
    """A payload's time as a timestamp, null unless it has one of the accepted forms."""
    with_minutes = F.regexp_replace(time, r"([+-][0-9]{2})$", "$1:00")
    with_colon = F.regexp_replace(with_minutes, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    seconds = _number_of(text, "timestamp").try_cast("double")
    in_range = (seconds >= FIRST_SECOND) & (seconds <= LAST_SECOND)
    return (
        F.when(time.rlike(PLAIN_TIME), F.try_to_timestamp(time))
        .when(time.rlike(ZONED_TIME), F.try_to_timestamp(with_colon))
        .when(time.rlike(NUMBER) & in_range, F.timestamp_micros(F.round(seconds * 1000000).cast("long")))
    )


def encode_payload(
    timestamp: Column, channel: Column, author: Column, content: Column
) -> Column:
    """Four message columns -> UTF-8 JSON bytes; null fields are written as null."""
    record = F.struct(
        F.date_format(timestamp, WIRE_TIME_FORMAT).alias("timestamp"),
        channel.alias("channel"),
        author.alias("author"),
        content.alias("content"),
    )
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")
