"""Fixed text forms of values, as JVM column expressions.

Every value that leaves a job as text -- a plain cell of the target, a value
sent to the protection service, a value under encryption -- uses one form:

* integers and decimals: decimal digits;
* dates: ``yyyy-MM-dd``;
* timestamps: ``yyyy-MM-dd HH:mm:ss`` plus ``.`` and the fraction without
  trailing zeros when the fraction is not zero;
* floating point: the shortest decimal that reads back to the same value,
  at least one digit after the point, E notation from 1.0E7 up and below 1.0E-3;
* binary: lower-case hex; arrays, maps and structs: JSON;
* strings: unchanged. NULL stays NULL.

Spark's own casts give these forms, so all of it stays in generated code --
except that, on Java runtimes before 19, the cast of a double can print one
digit too many or miss a shorter form (seen for 1.0E23 and for magnitudes around 1e16-1e18). Such texts are
recognized by their 16 or more significant digits in E notation and rebuilt from the shortest
``%.Ne`` rendering that reads back to the same double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _shortest_scientific(c: Column) -> Column:
    """Java-style ``d.dddE<n>`` text of double ``c`` with the fewest digits that read back exactly."""
    digits = F.sequence(F.lit(0), F.lit(16))
    forms = F.transform(digits, lambda p: F.call_function("format_string", F.concat(F.lit("%."), p.cast("string"), F.lit("e")), c))
    choice = F.element_at(F.filter(forms, lambda t: t.try_cast("double") == c), 1)
    mantissa = F.regexp_extract(choice, r"^(-?[0-9]+(\.[0-9]*?)?)0*e", 1)
    mantissa = F.when(mantissa.contains("."), F.regexp_replace(mantissa, r"\.$", ".0")).otherwise(F.concat(mantissa, F.lit(".0")))
    exponent = F.regexp_extract(choice, r"e([+-][0-9]+)$", 1).cast("int")
    return F.concat(mantissa, F.lit("E"), exponent.cast("string"))


def _double_text(c: Column) -> Column:
    text = c.cast("string")
    too_long = F.length(F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.", "")) >= 16
    return F.when(too_long, _shortest_scientific(c)).otherwise(text)


def text_of(c: Column, dtype: T.DataType) -> Column:
    """The text form of column ``c`` whose type is ``dtype``."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.BinaryType):
        return F.lower(F.hex(c))
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    if isinstance(dtype, T.VariantType):
        return F.to_json(c)
    if isinstance(dtype, T.DoubleType):
        return _double_text(c)
    return c.cast("string")
