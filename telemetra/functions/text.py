"""Text rules for broker payloads, as native Spark column expressions.

The feed is text written by small boards and by other jobs, so numbers arrive
in every spelling a Python producer accepts: signs, padding, ``1_000``,
digits of any script, ``nan`` and ``inf``.  The rules here accept exactly that
grammar and reject what only the JVM would take (``1d``, ``1.5f``, hex).
Everything stays inside whole-stage code generation; no row goes to Python.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: every code point whose isspace()
# is true.  Built from that rule rather than listed.
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# Decimal digits of every script (Unicode category Nd) other than ASCII, and
# the ASCII digit each stands for.  Built from the Unicode database.
_OTHER_DIGITS = [chr(c) for c in range(128, sys.maxunicode + 1)
                 if unicodedata.decimal(chr(c), None) is not None]
OTHER_DIGITS_FROM = "".join(_OTHER_DIGITS)
OTHER_DIGITS_TO = "".join(str(unicodedata.decimal(c)) for c in _OTHER_DIGITS)

# Number grammar (Java regular expressions).  A digit part is digits with
# single underscores between them.
_DIGIT_PART = r"\p{Nd}+(?:_\p{Nd}+)*"
INTEGER_PATTERN = rf"^[+-]?{_DIGIT_PART}$"
DECIMAL_PATTERN = (rf"^[+-]?(?:{_DIGIT_PART}(?:\.(?:{_DIGIT_PART})?)?|\.{_DIGIT_PART})"
                   rf"(?:[eE][+-]?{_DIGIT_PART})?$")
SPECIAL_PATTERN = r"(?i)^[+-]?(?:nan|inf|infinity)$"
# The common case: ASCII digits, no digit-group underscores.
ASCII_INTEGER_PATTERN = r"^[+-]?[0-9]+$"
ASCII_DECIMAL_PATTERN = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"

# Doubles at or above 2**53 in magnitude are whole numbers whose exact decimal
# expansion has more digits than the shortest round-trip form.
_EXACT_INTEGER_LIMIT = float(2 ** 53)


def strip_whitespace(col: Column) -> Column:
    """Remove white space (as Python defines it) from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def _ascii_digits(col: Column) -> Column:
    """Map digits of other scripts to ASCII and drop digit-group underscores."""
    plain = F.when(col.rlike(r"[^\x00-\x7f]"),
                   F.translate(col, OTHER_DIGITS_FROM, OTHER_DIGITS_TO)).otherwise(col)
    return F.regexp_replace(plain, "_", "")


def parse_integer(col: Column) -> Column:
    """Integer text to BIGINT; null when it is not an integer or overflows.

    ``col`` should be a column reference (it is read several times).
    """
    plain = col.rlike(ASCII_INTEGER_PATTERN)
    return (F.when(plain, col.try_cast("bigint"))
            .when(col.rlike(INTEGER_PATTERN), _ascii_digits(col).try_cast("bigint")))


def parse_number(col: Column) -> Column:
    """Decimal text to DOUBLE; null when it is not a number.

    Accepts an optional sign, digits with optional fraction and exponent, and
    nan / inf / infinity in any case.  Values beyond the double range become
    infinities, as in IEEE parsing.  Plain ASCII numbers take the short path;
    ``col`` should be a column reference (it is read several times).
    """
    lowered = F.lower(col)
    special = (F.when(lowered.endswith("nan"), F.lit(float("nan")))
               .when(lowered.startswith("-"), F.lit(float("-inf")))
               .otherwise(F.lit(float("inf"))))
    return (F.when(col.rlike(ASCII_DECIMAL_PATTERN), col.try_cast("double"))
            .when(col.rlike(SPECIAL_PATTERN), special)
            .when(col.rlike(DECIMAL_PATTERN), _ascii_digits(col).try_cast("double")))


def two_decimals(col: Column) -> Column:
    """Render a double with exactly two decimals, as Python's ``'%.2f'`` does.

    Rounds the exact binary value with ties to even and uses no grouping
    separators; NaN and infinities are spelled ``nan``, ``inf`` and ``-inf``.
    Whole numbers beyond 2**53 are written with all their exact digits.

    Nearly every number is of moderate size and plainly nearer to one hundredth than to the next: its digits
    are those of the rounded hundredths.  Only the others need the slower exact rounding.
    """
    hundredths = F.rint(col * 100)
    size = F.abs(hundredths)
    plain = (F.abs(col * 100 - hundredths) < 0.499) & (size >= 1) & (size < 1e12)
    digits = F.concat(F.when(col < 0, "-").otherwise(""), F.floor(size / 100).cast("string"), F.lit("."),
                      F.lpad((size % 100).cast("int").cast("string"), 2, "0"))
    exact = F.concat(F.reflect(F.lit("scala.math.BigDecimal"), F.lit("exact"), col), F.lit(".00"))
    return (F.when(plain, digits)
            .when(F.isnan(col), F.lit("nan"))
            .when(col == float("inf"), F.lit("inf"))
            .when(col == float("-inf"), F.lit("-inf"))
            .when(F.abs(col) >= _EXACT_INTEGER_LIMIT, exact)
            .otherwise(F.translate(F.format_number(col, 2), ",", "")))


def utf8_text(col: Column) -> Column:
    """Decode UTF-8 bytes to text; null when absent or not valid UTF-8."""
    return F.try_validate_utf8(col.cast("string"))
