"""Strict JSON decoding and encoding, for topic messages and online documents."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from cardpulse.functions.values import ColumnOrName, record

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_seal"
_SENTINEL_VALUE = secrets.randbits(63)

# Text whose strings hold no control characters and only the escapes that JSON has.
_VALID_JSON_STRINGS_PATTERN = (
    r'^(?:[^"]++|"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+")*+\z'
)


def decode_json_object(text: ColumnOrName, fields: StructType) -> Column:
    """The given fields of ``text``; null unless the text is exactly one complete JSON object.

    A field of the wrong type is null and leaves the others alone. ``from_json`` by itself cannot
    tell ``{}`` from a broken text and ignores whatever follows the object. So the text is parsed
    as the first item of an array whose second item holds a number that no sender can know: the
    parser only gets that far if it has read a whole object and nothing else.

    The result is a generator of exactly one row. Filters are not pushed through a generator, so
    the text is parsed once, however many of its fields are tested later.
    """
    sealed = F.concat(
        F.lit("["), text, F.lit(f',{{"{_SENTINEL_FIELD}":{_SENTINEL_VALUE}}}]')
    )
    item = StructType([*fields, StructField(_SENTINEL_FIELD, LongType())])

    def first_if_whole(items: Column) -> Column:
        first = F.get(items, 0)
        whole = (F.size(items) == 2) & (
            F.get(items, 1)[_SENTINEL_FIELD] == _SENTINEL_VALUE
        )
        # The parser can take a broken string for a mistyped field, so a null calls for a closer look.
        filled = F.least(
            F.lit(True), *[F.isnotnull(first[name]) for name in fields.names]
        )
        return F.when(
            whole & (filled | F.rlike(text, F.lit(_VALID_JSON_STRINGS_PATTERN))), first
        )

    parsed = F.from_json(sealed, ArrayType(item), _STRICT_JSON_OPTIONS)
    return F.explode_outer(F.transform(F.array(parsed), first_if_whole))


def encode_json_object(**fields: ColumnOrName) -> Column:
    """A JSON object with the fields in the given order; nulls are written out."""
    return F.to_json(record(**fields), {"ignoreNullFields": "false"})
