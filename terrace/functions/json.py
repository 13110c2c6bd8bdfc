"""Decoding JSON payloads.

Fixed text fields are read with ``from_json``. Spark's parsers stop after the first value and ignore the rest of a text,
so a text is parsed as the first of two elements of an array. The second one holds a hash of the text, which
the text itself can't foresee: where it comes second, the text was exactly one value.
Where the type of a value matters (is it a string,
is it a number), the payload is parsed into Spark's variant type instead; ``try_parse_json`` gives
null for text that is not JSON, so undecodable payloads never fail a job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"



SEAL = "_seal"


def _hash(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _sealed(text: Column) -> Column:
    """An array of the text's value and an object that holds the text's hash."""
    return F.concat(F.lit("["), text, F.lit(f',{{"{SEAL}":"'), _hash(text), F.lit('"}]'))


def _first(text: Column, array: Column, seal: Callable[[Column], Column], first: Callable[[Column], Column]) -> Column:
    """The first element of a parsed array if the seal comes second, else null; the array is parsed once."""
    return F.get(F.transform(F.array(array), lambda a: F.when(seal(a) == _hash(text), first(a))), 0)


def object_fields(text: Column, names: list[str]) -> Column:
    """A struct of the named top-level fields of a JSON object, as text; null unless the text is one object.

    A JSON-null or missing field is null; a number, boolean, array or object gives its JSON text.
    Use :func:`is_object` on the result to tell objects from anything else.
    """
    schema = ", ".join(f"`{name}`: string" for name in names)
    parsed = F.from_json(_sealed(text), f"array<struct<{schema}, {SEAL}: string>>",
                         {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return _first(text, parsed, lambda a: F.get(a, F.lit(1))[SEAL], lambda a: F.get(a, F.lit(0)))


def is_object(fields: Column) -> Column:
    """True when the value read by :func:`object_fields` was a JSON object."""
    return fields.isNotNull()


def parse_json(text: Column) -> Column:
    """The parsed value of ``text``, or null when it is not exactly one JSON value."""
    return _first(text, F.try_parse_json(_sealed(text)), lambda a: F.try_variant_get(a, f"$[1].{SEAL}", "string"),
                  lambda a: F.variant_get(a, "$[0]", "variant"))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed (``parsed`` is not null) and its top-level value is an object."""
    return parsed.isNotNull() & text.rlike(r"^\s*\{")


def json_type(parsed: Column, path: str) -> Column:
    """The variant type name of the value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID'...)."""
    return F.schema_of_variant(F.variant_get(parsed, path, "variant"))


def json_string(parsed: Column, path: str) -> Column:
    """The value at ``path`` as text: strings as they are, other values as their JSON text.

    A missing field or a JSON null gives null.
    """
    return F.try_variant_get(parsed, path, "string")


def json_string_only(parsed: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(parsed, path) == "STRING", F.try_variant_get(parsed, path, "string"))


def json_number(parsed: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else null."""
    return F.when(json_type(parsed, path).rlike(_NUMBER_TYPES), F.try_variant_get(parsed, path, "double"))
