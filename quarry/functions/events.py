"""The click-event envelope and its JSON decoding, as built-in expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Envelope fields in their order: app key, device, operation, event time,
# payload, user, session, address, app version, device model, channel,
# advertising id.
ENVELOPE_FIELDS = ("ak", "udid", "op", "ts", "param", "uid", "sid", "ip", "av", "dm", "ch", "ifa")
CORRUPT_FIELD = "_corrupt_record"

PARAM_TYPE = T.MapType(T.StringType(), T.StringType())

# Every scalar field is read as text: a bare number keeps its digits. The
# payload is a map whose nested arrays and objects stay compact JSON text.
ENVELOPE_SCHEMA = T.StructType(
    [T.StructField(n, PARAM_TYPE if n == "param" else T.StringType()) for n in ENVELOPE_FIELDS]
)
_PARSE_SCHEMA = T.StructType(ENVELOPE_SCHEMA.fields + [T.StructField(CORRUPT_FIELD, T.StringType())])

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "allowUnquotedFieldNames": "true",
}

DATA_KEY = "DATA"
DATA_ITEMS_TYPE = "array<string>"


def parse_schema(fields: Sequence[str] = ENVELOPE_FIELDS) -> T.StructType:
    """Decoding schema for the wanted envelope fields.

    ``param`` is always decoded: it is the one field whose JSON type (an
    object, or null) decides whether a line is a valid envelope. The text
    fields accept any JSON value, so leaving them out never changes which
    lines are malformed, and the parser does less work.
    """
    wanted = set(fields) | {"param", CORRUPT_FIELD}
    return T.StructType([f for f in _PARSE_SCHEMA.fields if f.name in wanted])


def decode_envelope(value: Column, fields: Sequence[str] = ENVELOPE_FIELDS) -> Column:
    """Struct of the (wanted) envelope fields plus a corrupt-record field; null for blank input."""
    return F.from_json(value, parse_schema(fields), JSON_OPTIONS)


# The decoder stops after the first JSON value and ignores what follows, so
# a valid envelope must also end with its closing brace (JSON whitespace after
# it is allowed), and what precedes that brace must be one value.
_ENDS_AS_OBJECT = r"\}[ \t\n\r]*$"
_ENDS_AS_ARRAY = r"\][ \t\n\r]*$"

# An opening brace after a closing one, or one that no JSON object can start
# with. Text with neither, and as many opening as closing braces, is one object.
_BRACES_APART = r"\}[^{}]*\{|[^:\[, \t\n\r]\{"
_SECOND_BRACKET = r"(?s)\].*\]"


def is_one_value(text: Column) -> Column:
    """Text that holds one JSON value: as a list item before another, it gives a list of two.

    Counting the items is quick but rejects bare field names, so only what it rejects is decoded.
    """
    pair = F.concat(F.lit("["), text, F.lit(",0]"))
    items = F.from_json(pair, DATA_ITEMS_TYPE, {"allowUnquotedFieldNames": "true"})
    return F.when(F.json_array_length(pair) == 2, F.lit(True)).otherwise(F.coalesce(F.size(items) == 2, F.lit(False)))


def _is_one_object(text: Column) -> Column:
    """Whether text that begins with an object and ends with a brace ends with that object; most text needs no second parse."""
    count = lambda brace: F.length(F.replace(text, F.lit(brace), F.lit("")))
    return F.when(text.rlike(_BRACES_APART) | (count("{") != count("}")), is_one_value(text)).otherwise(F.lit(True))


def is_malformed(decoded: Column, value: Column | None = None) -> Column:
    """A line is malformed when it did not decode to one envelope object.

    Covers empty and blank lines (null struct), truncated text, ``null``,
    arrays, scalars and a ``param`` that is not an object; given the raw
    ``value``, also text trailing after the object, such as a second one.
    """
    bad = decoded.isNull() | decoded[CORRUPT_FIELD].isNotNull()
    return bad if value is None else bad | ~value.rlike(_ENDS_AS_OBJECT) | ~_is_one_object(value)


def envelope_columns(decoded: Column, fields: Sequence[str] = ENVELOPE_FIELDS) -> list[Column]:
    """The wanted envelope fields of a decoded struct, as top-level columns."""
    return [decoded[n].alias(n) for n in fields]


def param_value(param: Column, name: str) -> Column:
    """Text of ``param[name]``; null when the map or the name is missing."""
    return F.try_element_at(param, F.lit(name))


def data_raw(param: Column) -> Column:
    """The DATA payload entry as text (array or string), null when absent."""
    return param_value(param, DATA_KEY)


def data_items(param: Column) -> Column:
    """Items of the DATA payload: a JSON array, or a string holding one.

    Strings stay text, numbers keep their digits, objects and arrays become
    compact JSON, JSON null is null. Null when DATA is absent, null or not an array.
    """
    raw = data_raw(param)
    one = F.when(raw.rlike(_SECOND_BRACKET), is_one_value(raw)).otherwise(F.lit(True))
    return F.when(raw.rlike(_ENDS_AS_ARRAY) & one, F.from_json(raw, DATA_ITEMS_TYPE))


def is_bad_payload(param: Column) -> Column:
    """DATA present and not null, but neither an array nor a string holding one."""
    return data_raw(param).isNotNull() & data_items(param).isNull()
