"""Text and number expressions: stripping, typing and formatting values.

Template values are text.  A value is read as an integer when it is an
optional sign and digits, else as a float when it is a finite decimal with an
optional fraction and exponent, else it stays text.  These helpers express
those rules, and the number formats the catalogue writes, as built-in Spark
expressions so they run inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() removes it: ASCII space and the controls
# \t \n \v \f \r \x1c-\x1f, then U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000 (Java regex escapes).
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# The same characters as one string, for trimming without a regular expression.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INTEGER = "integer"
FLOAT = "float"
TEXT = "text"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, newlines included."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def to_double(c: Column) -> Column:
    """The number written in ``c`` (already stripped), or null when it is not
    a finite decimal number."""
    v = F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
    return F.when(F.abs(v) < F.lit(float("inf")), v)


def value_kind(raw: Column) -> Column:
    """integer, float or text for a raw value; null when the value is absent."""
    return (
        F.when(raw.isNull(), F.lit(None).cast("string"))
        .when(raw.rlike(INTEGER_PATTERN), F.lit(INTEGER))
        .when(to_double(raw).isNotNull(), F.lit(FLOAT))
        .otherwise(F.lit(TEXT))
    )


def int_value(raw: Column) -> Column:
    return F.when(raw.rlike(INTEGER_PATTERN), raw.try_cast("bigint"))


def num_value(raw: Column) -> Column:
    return to_double(raw)


def python_round2(v: Column) -> Column:
    """Round to 2 decimals on the exact binary value, ties to even.

    ``100 * v`` is rounded once in floating point.  Its rounding error is
    recovered exactly with a Veltkamp split of ``v``; when the product lands
    on a half, the sign of that error says which way the exact value lies.
    """
    p = v * F.lit(100.0)
    c = v * F.lit(134217729.0)
    hi = c - (c - v)
    err = (F.lit(100.0) * hi - p) + F.lit(100.0) * (v - hi)
    fl = F.floor(p).cast("double")
    half = (p - fl) == F.lit(0.5)
    nudged = fl + F.when(err > 0, F.lit(1.0)).otherwise(F.lit(0.0))
    return F.when(half & (err != 0), nudged).otherwise(F.rint(p)) / F.lit(100.0)


def python_float_text(v: Column) -> Column:
    """A double written as Python writes a float: 77.0, 6.5, 1e-05, 1.5e+16."""
    a = F.abs(v)
    whole = (F.floor(v).cast("double") == v) & (a < F.lit(1e16))
    plain = F.regexp_replace(v.cast("decimal(38,18)").cast("string"), r"0+$", "")
    sci_re = r"^(-?[0-9]+(\.[0-9]*[1-9])?)(\.0)?E(-?)([0-9]+)$"
    java = v.cast("string")
    mantissa = F.regexp_extract(java, sci_re, 1)
    sign = F.when(F.regexp_extract(java, sci_re, 4) == "-", F.lit("-")).otherwise(F.lit("+"))
    exponent = F.lpad(F.regexp_extract(java, sci_re, 5), 2, "0")
    sci = F.concat(mantissa, F.lit("e"), sign, exponent)
    return (
        F.when(whole, F.format_string("%.1f", v))
        .when(a >= F.lit(1e-4), plain)
        .otherwise(sci)
    )


def typed_text(raw: Column) -> Column:
    """How a typed value prints: integers without leading zeros, floats as
    Python writes them, text as it is."""
    kind = value_kind(raw)
    return (
        F.when(kind == INTEGER, F.coalesce(int_value(raw).cast("string"), raw))
        .when(kind == FLOAT, python_float_text(num_value(raw)))
        .otherwise(raw)
    )


def plain_number(v: Column) -> Column:
    """A double in plain decimal notation: at most 15 significant digits,
    no exponent, trailing zeros dropped, whole numbers without a fraction
    (``0`` not ``0.0``).

    Coordinates go through a decimal cast, which is far cheaper than a
    formatter; values too large for it fall back to ``exact_plain_number``.
    """
    a = F.abs(v)

    def short(scale: int) -> Column:
        # 15 significant digits: 12 decimals for hundreds, 13 for tens, 14 for units.
        return F.regexp_replace(v.try_cast(f"decimal(38,{scale})").cast("string"), r"\.?0+$", "")

    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when((a >= F.lit(1e2)) & (a < F.lit(1e3)), short(12))
        .when((a >= F.lit(1e1)) & (a < F.lit(1e2)), short(13))
        .when((a >= F.lit(1.0)) & (a < F.lit(1e1)), short(14))
        .otherwise(exact_plain_number(v))
    )


def exact_plain_number(v: Column) -> Column:
    """A double in plain decimal notation with up to 15 significant digits.

    No exponent, trailing zeros dropped, whole numbers without a fraction
    (``0`` not ``0.0``).
    """
    s = F.format_string("%.14e", F.abs(v))
    digits = F.concat(F.substring(s, 1, 1), F.substring(s, 3, 14))
    e = F.substring_index(s, "e", -1).try_cast("int")
    body = (
        F.when(e >= 14, F.concat(digits, F.repeat(F.lit("0"), e - 14)))
        .when(
            e >= 0,
            F.concat(F.substr(digits, F.lit(1), e + 1), F.lit("."), F.substr(digits, e + 2, F.lit(15))),
        )
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits))
    )
    trimmed = F.when(
        F.instr(body, ".") > 0, F.regexp_replace(F.regexp_replace(body, r"0+$", ""), r"\.$", "")
    ).otherwise(body)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(v) | (F.abs(v) == F.lit(float("inf"))), v.cast("string"))
        .when(v == 0, F.lit("0"))
        .when(v < 0, F.concat(F.lit("-"), trimmed))
        .otherwise(trimmed)
    )
