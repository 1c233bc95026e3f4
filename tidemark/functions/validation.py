"""Declared-type checks on value text, as JVM expressions.

Supported declarations: ``bigint``, ``int``, ``decimal(p,s)``, ``boolean``,
``date`` (``yyyy-MM-dd``, a real date), ``timestamp`` (``yyyy-MM-dd
HH:mm:ss`` with up to six fraction digits) and ``string``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^-?[0-9]+\z"
_DECIMAL = r"^-?([0-9]+)(\.([0-9]+))?\z"
_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _decimal_fits(value: Column, declared: Column) -> Column:
    p = F.regexp_extract(declared, r"decimal\((\d+),\s*(\d+)\)", 1).cast("int")
    s = F.regexp_extract(declared, r"decimal\((\d+),\s*(\d+)\)", 2).cast("int")
    int_digits = F.length(F.regexp_replace(F.regexp_extract(value, _DECIMAL, 1), "^0+", ""))
    frac_digits = F.length(F.regexp_extract(value, _DECIMAL, 3))
    return value.rlike(_DECIMAL) & (int_digits <= p - s) & (frac_digits <= s)


def fits_declared_type(value: Column, declared: Column) -> Column:
    """True when the (non-NULL) value text fits the declared type."""
    t = F.lower(F.trim(declared))
    return (
        F.when(t == "string", F.lit(True))
        .when(t == "bigint", value.rlike(_INTEGER) & value.try_cast("bigint").isNotNull())
        .when(t == "int", value.rlike(_INTEGER) & value.try_cast("int").isNotNull())
        .when(t.startswith("decimal"), _decimal_fits(value, t))
        .when(t == "boolean", value.isin("true", "false"))
        .when(t == "date", value.rlike(_DATE) & F.try_to_date(value, "yyyy-MM-dd").isNotNull())
        .when(t == "timestamp", value.rlike(_TIMESTAMP) & value.try_cast("timestamp_ntz").isNotNull())
        .otherwise(F.lit(False))
    )
