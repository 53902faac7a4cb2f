"""JSON type checks on ``VARIANT`` values, all evaluated in the JVM.

``try_parse_json`` keeps the JSON kind of every scalar: integers without
fraction or exponent become BIGINT (or DECIMAL(p,0) beyond the long range),
other numbers DECIMAL or DOUBLE, text STRING and null VOID.  That is enough to
tell whether a field holds a value of its declared type without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def kind(v: Column) -> Column:
    """JSON kind of a variant scalar ('BIGINT', 'DECIMAL(3,1)', 'STRING', 'VOID', ...)."""
    return F.schema_of_variant(v)


def holds_type(v: Column, dtype: T.DataType) -> Column:
    """True when the variant is JSON null or a value of ``dtype``.

    long and int: an integer literal within range; double: any JSON number;
    string: JSON text; boolean: true/false.  NULL when ``v`` is NULL (absent).
    """
    k = kind(v)
    is_null = k == "VOID"
    if isinstance(dtype, T.LongType):
        ok = k == "BIGINT"
    elif isinstance(dtype, T.IntegerType):
        ok = (k == "BIGINT") & F.try_variant_get(v, "$", "int").isNotNull()
    elif isinstance(dtype, (T.DoubleType, T.FloatType)):
        ok = (k == "BIGINT") | (k == "DOUBLE") | k.startswith("DECIMAL")
    elif isinstance(dtype, T.StringType):
        ok = k == "STRING"
    elif isinstance(dtype, T.BooleanType):
        ok = k == "BOOLEAN"
    else:
        raise ValueError(f"no JSON type rule for {dtype}")
    return F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(is_null | ok)


def field(obj: Column, name: str) -> Column:
    """Field ``name`` of a ``map<string, variant>``; NULL when absent."""
    return F.try_element_at(obj, F.lit(name))


def typed_or_null(obj: Column, name: str, dtype: T.DataType) -> Column:
    """The field's value when it holds ``dtype``, else NULL (lenient reading)."""
    v = field(obj, name)
    return F.when(F.coalesce(holds_type(v, dtype), F.lit(False)),
                  F.try_variant_get(v, "$", dtype.simpleString()))


def parse_object(text: Column) -> Column:
    """Variant of a JSON object's text; NULL for invalid JSON or a non-object."""
    v = F.try_parse_json(text)
    return F.when(F.try_variant_get(v, "$", "map<string,variant>").isNotNull(), v)
