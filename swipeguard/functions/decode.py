"""Decode raw point-of-sale messages into typed transaction fields.

A payload is one JSON object.  Field names match exactly; unknown fields are
ignored.  Ids and postcodes may be JSON numbers or strings of decimal digits
(leading zeros allowed); the amount may be a JSON number or a numeric string.
Every field is first read as text, checked, then cast, so a quoted number is
accepted where a typed reader would silently turn it into null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import PAYLOAD_TEXT_SCHEMA
from .timeparse import parse_stream_time

_CORRUPT = "_corrupt_payload"
_NEXT_FIELD = r'\}\s*,\s*"'
_INTEGER_TEXT = r"\A-?[0-9]+\z"
_DECIMAL_TEXT = r"\A-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"

DECODED_FIELDS = ["card_id", "member_id", "amount", "pos_id", "postcode", "transaction_dt"]


def _int_field(text: Column, to: str) -> Column:
    """Integer value of a field's text, null if absent or not an integer."""
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(to))


def _double_field(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_TEXT) & (F.abs(value) < float("inf")), value)


def decode_payload(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add the six typed fields, ``event_time`` and ``decode_ok`` to each message.

    ``decode_ok`` is false when the payload is not a JSON object, when card_id,
    amount or postcode is missing, null or not numeric, or when member_id or
    pos_id is present but not numeric; then all decoded fields are null.
    """
    # The reader stops after one value and would ignore what follows it.  Inside an object of
    # our own, anything but one JSON object hides the mark behind it or spoils the whole.
    schema = T.StructType([T.StructField("m", PAYLOAD_TEXT_SCHEMA), T.StructField("end_mark", T.IntegerType()),
                           T.StructField(_CORRUPT, T.StringType())])
    wrapped = F.concat(F.lit('{"m":'), F.col(payload_col), F.lit(',"end_mark":1}'))
    j = F.from_json(wrapped, schema, {"columnNameOfCorruptRecord": _CORRUPT, "mode": "PERMISSIVE",
                                      "allowSingleQuotes": "false"})
    # What follows the object could still continue ours with fields of its own.  As array
    # elements, such fields are no values at all; few payloads need this second look.
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col(payload_col), F.lit("]")), "array<string>")) == 1

    def read(parsed: Column) -> Column:
        txt = {name: parsed.m[name] for name in DECODED_FIELDS}
        values = {"card_id": _int_field(txt["card_id"], "bigint"), "member_id": _int_field(txt["member_id"], "bigint"),
                  "amount": _double_field(txt["amount"]), "pos_id": _int_field(txt["pos_id"], "bigint"),
                  "postcode": _int_field(txt["postcode"], "int"), "transaction_dt": txt["transaction_dt"]}
        is_object = (parsed.m.isNotNull() & parsed.end_mark.isNotNull() & parsed[_CORRUPT].isNull()
                     & (~F.col(payload_col).rlike(_NEXT_FIELD) | F.coalesce(alone, F.lit(False))))
        ok = is_object
        for name in ("card_id", "amount", "postcode"):
            ok = ok & values[name].isNotNull()
        for name in ("member_id", "pos_id"):
            ok = ok & (txt[name].isNull() | values[name].isNotNull())
        return F.struct(F.coalesce(ok, F.lit(False)).alias("ok"), *[value.alias(name) for name, value in values.items()])

    # Inside the function, the parsed object is a value at hand.  As a column, it would be parsed
    # again for each field that a later filter looks at.
    fields = F.get(F.transform(F.array(j), read), F.lit(0))
    decoded = messages.withColumn("_f", fields)
    keep = F.col("_f.ok")
    for name in DECODED_FIELDS:
        decoded = decoded.withColumn(name, F.when(keep, F.col(f"_f.{name}")))
    return (decoded.withColumn("event_time", F.when(keep, parse_stream_time(F.col("_f.transaction_dt"))))
            .withColumn("decode_ok", keep).drop("_f"))
