"""Column functions for order payloads: decoding, parsing, times and totals.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import VariantType

from orderpulse import schemas

# ISO-8601 date-time: date, 'T', time with optional seconds and fraction,
# then an optional offset ('Z', '+hh:mm' or '+hhmm').
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"
_HAS_OFFSET = r"(Z|[+-]\d{2}:?\d{2})$"

JSON_NUMBER = r"^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$"
JSON_INTEGER = r"^-?(0|[1-9]\d*)$"


def decode_payload(value: Column | str = "value") -> Column:
    """The record value as UTF-8 text."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def event_time(text: Column | str) -> Column:
    """Parse an ISO-8601 date-time; text without an offset is UTC.

    Anything else, including numbers and day-first forms, gives NULL. The
    result does not depend on the session time zone: text without an offset
    gets an explicit 'Z' before the conversion.
    """
    t = F.col(text) if isinstance(text, str) else text
    full = F.regexp_replace(t, r"(T\d{2}:\d{2})(?=$|Z|[+-])", "$1:00")
    zoned = F.when(t.rlike(_HAS_OFFSET), full).otherwise(F.concat(full, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME), F.try_to_timestamp(zoned)).otherwise(F.lit(None).cast("timestamp"))


def is_one_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object, with nothing after it.

    The JSON functions stop at the end of the first value; inside brackets,
    further text is an error or a second element.
    """
    inside = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<order_id string>>")
    return F.coalesce((F.size(inside) == 1) & F.get(inside, F.lit(0)).isNotNull() & F.json_object_keys(text).isNotNull(), F.lit(False))


def _text_only(value: Column) -> Column:
    """The text of a JSON string; NULL for any other JSON type."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def parse_order(text: Column, header_only: bool = False) -> Column:
    """Parse order JSON text into the order struct.

    A field missing or of the wrong JSON type is NULL, others are kept;
    text that is not a JSON object makes every field NULL. With
    ``header_only`` the lines are not materialised. The event time is parsed
    by :func:`event_time`.
    """
    schema = schemas.ORDER_HEADER_WIRE if header_only else schemas.ORDER_WIRE
    parsed = F.from_json(F.when(is_one_object(text), text), schema, {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})
    fields = [parsed.getField(f.name) for f in schema.fields if f.name != "timestamp"]
    fields = [(_text_only(c) if f.dataType == VariantType() else c).alias(f.name) for c, f in zip(fields, schema.fields)]
    fields.append(event_time(parsed.getField("timestamp")).alias("timestamp"))
    return F.struct(*fields)


def order_date(ts: Column | str = "timestamp") -> Column:
    """The calendar date of an event in the (UTC) session zone."""
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def order_amount(lines: Column | str = "order_lines") -> Column:
    """Order total: the sum of volume * price over the lines, left to right.

    NULL when the lines are NULL or any line lacks volume or price; 0 for an
    empty order. A fold over the array, with no explode or shuffle.
    """
    arr = F.col(lines) if isinstance(lines, str) else lines
    return F.aggregate(
        arr,
        F.lit(0.0).cast("double"),
        lambda acc, line: acc + line.getField("volume").cast("double") * line.getField("price"),
    )


ORDER_JSON_OPTIONS = {
    # Six fractional digits and an explicit +00:00 offset keep every
    # microsecond and make the instant unambiguous.
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
    "ignoreNullFields": "false",
}


def serialize_order(
    order_id="order_id", customer_id="customer_id", order_lines="order_lines", amount="amount", timestamp="timestamp"
) -> Column:
    """Encode an order as one JSON object with full-precision UTC times."""
    cols = [order_id, customer_id, order_lines, amount, timestamp]
    names = ["order_id", "customer_id", "order_lines", "amount", "timestamp"]
    parts = [(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in zip(cols, names)]
    return F.to_json(F.struct(*parts), ORDER_JSON_OPTIONS)
