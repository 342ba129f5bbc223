"""Parsing and printing of instrument numbers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain or scientific decimal with optional sign: 12.53, 4.9E+02, -5.2, .5, 7.
DECIMAL = r"[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?"
DECIMAL_FULL = rf"^{DECIMAL}$"
# Censored instrument text: a mark, optional spaces, then the limit.
CENSORED_FULL = rf"^([<>])\s*({DECIMAL})$"

_INT_MIN, _INT_MAX = -2147483648, 2147483647


def parse_decimal(text: Column) -> Column:
    """The number a decimal text spells; NULL for NaN, censored text, other text and NULL.

    The text is tested against the decimal pattern first, because a bare cast would also
    accept forms such as ``2d`` or ``Infinity``.
    """
    return F.when(text.rlike(DECIMAL_FULL), text.try_cast("double"))


def parse_dilution_number(conc: Column) -> Column:
    """Single-analyte concentration text: a lone ``-`` (below range) is 0, else a decimal."""
    return F.when(conc == "-", F.lit(0.0)).otherwise(parse_decimal(conc))


def censor_mark(text: Column) -> Column:
    """``lt`` for ``< N``, ``gt`` for ``> N``, else NULL (text is trimmed first)."""
    t = F.trim(text)
    return F.when(_censored(t), F.when(t.startswith("<"), F.lit("lt")).otherwise(F.lit("gt")))


def _censored(trimmed: Column) -> Column:
    """Censored text; most values are plain numbers, which their first character tells apart."""
    return (trimmed.startswith("<") | trimmed.startswith(">")) & trimmed.rlike(CENSORED_FULL)


def censored_number(text: Column) -> Column:
    """The limit of censored text, or the value of a plain decimal; NULL otherwise."""
    t = F.trim(text)
    return (F.when(_censored(t), F.regexp_extract(t, CENSORED_FULL, 2).try_cast("double"))
            .otherwise(parse_decimal(t)))


def whole_int(number: Column) -> Column:
    """A double kept as int only if it is whole and within int range."""
    return _once(number, lambda n: F.when((n == F.floor(n)) & (n >= _INT_MIN) & (n <= _INT_MAX), n.cast("int")))


def parse_whole_number(text: Column) -> Column:
    """Text read as a number, then kept as int only if whole and in int range."""
    return _once(text, lambda t: whole_int(parse_decimal(t)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


# Trailing zeros after the point (and a bare point) at the end of a number's digits.
_TRAILING_ZEROS = r"(\.\d*[1-9])0+$|\.0+$"
# 15 significant digits in scientific form; java.text.DecimalFormat rounds the exact binary
# value (half-even on exact ties), as C's printf does. Java's %g formatter would round the
# shortest decimal text instead and differ from printf on near-ties.
_SCIENTIFIC_15 = "0.00000000000000E0"
_BIGINT_SAFE = 9.2e18


def number_text(value: Column) -> Column:
    """Shortest text with at most 15 significant digits, as printf ``%.15g`` then trimmed.

    62040.0 gives ``62040``, 1e7 gives ``10000000``, 0.1 + 0.2 gives ``0.3`` and 1.5e-10
    gives ``1.5e-10``. As in ``%g``, the exponent ``X`` of the rounded value picks the form:
    plain digits with ``14 - X`` decimals when ``-4 <= X < 15``, else ``d.ddde±XX``. NULL
    stays NULL.
    """
    # Whole numbers of 16 to 19 digits are rounded exactly as integers first: their shortest
    # decimal text can end in a tie digit that the binary value does not have.
    big = (F.abs(value) >= 1e15) & (F.abs(value) < _BIGINT_SAFE) & (value == F.floor(value))
    whole = value.cast("bigint").cast("decimal(20,0)")
    digits = F.length(F.abs(value.cast("bigint")).cast("string"))
    rounded = F.when(digits == 16, F.bround(whole, -1)).when(digits == 17, F.bround(whole, -2))
    rounded = rounded.when(digits == 18, F.bround(whole, -3)).otherwise(F.bround(whole, -4))
    value = F.when(big, rounded.cast("double")).otherwise(value)
    sci = F.call_function("format_number", value, F.lit(_SCIENTIFIC_15))
    exponent = F.substring_index(sci, "E", -1).try_cast("int")
    mantissa = F.regexp_replace(F.substring_index(sci, "E", 1), _TRAILING_ZEROS, "$1")
    exp_abs = F.abs(exponent).cast("string")
    exp_text = F.concat(F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
                        F.when(F.abs(exponent) < 10, F.concat(F.lit("0"), exp_abs))
                        .otherwise(exp_abs))
    decimals = F.lit(14) - exponent
    pattern = F.concat(F.lit("0"), F.when(decimals > 0, F.concat(F.lit("."),
                                                                 F.repeat(F.lit("0"), decimals)))
                       .otherwise(F.lit("")))
    plain = F.regexp_replace(F.call_function("format_number", value, pattern), _TRAILING_ZEROS,
                             "$1")
    special = (F.when(F.isnan(value), F.lit("nan"))
               .when(value == float("inf"), F.lit("inf"))
               .when(value == float("-inf"), F.lit("-inf")))
    text = (F.when((exponent >= -4) & (exponent < 15), plain)
            .otherwise(F.concat(mantissa, F.lit("e"), exp_text)))
    return F.when(value.isNotNull(), F.coalesce(special, text))
