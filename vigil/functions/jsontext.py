"""Lenient reading of JSON text into typed columns.

Producers send numbers as strings, booleans as 0/1 or text, and bare NaN or
Infinity tokens.  The text is parsed once into a VARIANT value and each field
is cast from it, so a field that does not convert becomes null instead of
failing the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vigil.functions.columns import col, finite_or_null, lenient_boolean

# Up to the next bare NaN or (-)Infinity, whole strings are skipped, so text inside quotes stays as sent.
_NON_FINITE_TOKEN = r'''\G((?:[^"NI-]++|"(?:[^"\\]++|\\.)*+"|(?!-?Infinity|NaN)[NI-])*+)(?:-?Infinity|NaN)'''


def parse_lenient(text) -> Column:
    """Parse JSON text into a VARIANT; bare NaN and Infinity count as null, invalid text gives null."""
    cleaned = F.regexp_replace(col(text), _NON_FINITE_TOKEN, "$1null")
    return F.coalesce(F.try_parse_json(col(text)), F.try_parse_json(cleaned))


def is_object(v) -> Column:
    return F.coalesce(F.schema_of_variant(col(v)).startswith("OBJECT<"), F.lit(False))


def is_nonempty_object(v) -> Column:
    return is_object(v) & (F.schema_of_variant(col(v)) != F.lit("OBJECT<>"))


def _path(key: str) -> str:
    return f"$['{key}']"


def get_double(v, key: str) -> Column:
    """A finite double from a number, a numeric string or a boolean (1/0); else null."""
    return finite_or_null(F.try_variant_get(col(v), _path(key), "double"))


def get_number(v, key: str) -> Column:
    """A finite double from a number or numeric string; booleans and text give null."""
    value = F.try_variant_get(col(v), _path(key), "variant")
    kind = F.schema_of_variant(value)
    numeric = kind.isin("BIGINT", "DOUBLE", "STRING", "FLOAT", "INT", "SMALLINT", "TINYINT") | kind.startswith(
        "DECIMAL"
    )
    return F.when(numeric, finite_or_null(F.try_variant_get(col(v), _path(key), "double")))


def get_integer(v, key: str) -> Column:
    """An integer from an integral number or numeric string; else null."""
    d = get_number(v, key)
    return F.when(d == F.floor(d), d.cast("long"))


def get_boolean(v, key: str) -> Column:
    """true/false, 0/1 and their text forms in any case; else null."""
    return lenient_boolean(F.try_variant_get(col(v), _path(key), "string"))


def get_string(v, key: str) -> Column:
    """The text of a string field exactly as sent; other JSON values give their JSON text."""
    return F.try_variant_get(col(v), _path(key), "string")


_NUMERIC_KINDS = ("BIGINT", "DOUBLE", "STRING", "FLOAT", "INT", "SMALLINT", "TINYINT")


def with_fields(df, variant_col: str, keys, kinds=("type", "num", "str"), prefix: str = "_vg_f_"):
    """Extract each JSON field once into plain columns: its VARIANT type name
    (``type``), its value cast to double (``num``) and to text (``str``).

    Reading a field from a VARIANT is not cheap, and conditional expressions
    are not de-duplicated by Spark, so the typed columns below are derived
    from these extracted columns instead of reading the field again.
    """
    v = F.col(variant_col)
    cols = {}
    for k in keys:
        if "type" in kinds:
            cols[f"{prefix}{k}_type"] = F.schema_of_variant(F.try_variant_get(v, _path(k), "variant"))
        if "num" in kinds:
            cols[f"{prefix}{k}_num"] = F.try_variant_get(v, _path(k), "double")
        if "str" in kinds:
            cols[f"{prefix}{k}_str"] = F.try_variant_get(v, _path(k), "string")
    return df.withColumns(cols)


def bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    The optimizer copies a projected expression into every place that uses
    it, so an expression that names a VARIANT read several times would read
    it several times; a lambda variable is evaluated once.
    """
    return F.transform(F.array(value), body)[0]


def _finite(x: Column) -> Column:
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def field_double(key: str, prefix: str = "_vg_f_") -> Column:
    """Finite double from a number, numeric string or boolean (1/0); else null."""
    return bind(F.col(f"{prefix}{key}_num"), _finite)


def field_number(key: str, prefix: str = "_vg_f_") -> Column:
    """Finite double from a number or numeric string; booleans and other values give null."""
    kind = F.col(f"{prefix}{key}_type")
    numeric = kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL")
    return F.when(numeric, bind(F.col(f"{prefix}{key}_num"), _finite))


def field_integer(key: str, prefix: str = "_vg_f_") -> Column:
    """An integer from an integral number or numeric string, read from its text so that no digit is lost."""
    exact = F.when(field_number(key, prefix).isNotNull(), F.col(f"{prefix}{key}_str").try_cast("long"))
    return F.coalesce(exact.try_cast("long"), bind(field_number(key, prefix), lambda d: F.when(d == F.floor(d), d.try_cast("long"))))


def field_boolean(key: str, prefix: str = "_vg_f_") -> Column:
    return bind(F.col(f"{prefix}{key}_str"), lenient_boolean)


def field_text(key: str, prefix: str = "_vg_f_") -> Column:
    """The text of a string field exactly as sent; other JSON values give null."""
    return F.when(F.col(f"{prefix}{key}_type") == "STRING", F.col(f"{prefix}{key}_str"))


def drop_fields(df, prefix: str = "_vg_f_"):
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])
