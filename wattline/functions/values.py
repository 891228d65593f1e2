"""Column expressions shared by the operators: parsing feed text, units, rounding.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from feed text: space, tab, line feed, vertical tab, form feed, return.
_SPACE_CHARS = " \t\n\u000b\f\r"
# The digits of a plant id.
_DIGITS = r"^[0-9]+$"
# Plain decimal text: optional minus, digits, optionally a point and up to three digits.
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{0,3})?$"
# The start of an ISO local date.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

MWH_TYPE = "decimal(18,3)"
MONTH_MWH_TYPE = "decimal(18,1)"
GWH_PER_MWH = Decimal("0.001")
HOURS_PER_YEAR = 8760


def strip_space(col: Column) -> Column:
    """``col`` without surrounding white space."""
    return F.trim(col, F.lit(_SPACE_CHARS))


def plant_id_from_label(label: Column) -> Column:
    """Digits after the last hyphen of the trimmed label, as a bigint; else null.

    The text after the last hyphen is taken with ``substring_index`` and
    checked to be all digits, which avoids a regular-expression scan of the
    whole label.
    """
    text = strip_space(label)
    tail = F.substring_index(text, "-", -1)
    return F.when(F.instr(text, "-") > 0, F.when(tail.rlike(_DIGITS), tail.try_cast("bigint")))


def mwh_from_text(total: Column) -> Column:
    """Plain decimal text as MWh; anything unparsable or missing becomes 0."""
    text = strip_space(total)
    parsed = F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(MWH_TYPE))
    return F.coalesce(parsed, F.lit(0).cast(MWH_TYPE))


def local_day(stamp: Column) -> Column:
    """The calendar day written at the start of a local timestamp, never shifted.

    ``2025-09-01T00:00:00+03:00`` and ``2025-09-01 00:00:00+03:00`` both give
    2025-09-01 in any session time zone; text not starting with a valid
    yyyy-MM-dd gives null.
    """
    head = F.substring(stamp, 1, 10)
    return F.when(head.rlike(_ISO_DAY), head.try_cast("date"))


def period_of(year: Column, month: Column) -> Column:
    """``yyyy-MM`` text of a year and month."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(month.cast("string"), 2, "0"))


def to_gwh(mwh: Column) -> Column:
    """Exact decimal conversion from MWh to GWh."""
    return mwh * F.lit(GWH_PER_MWH)


def round_tenth(value: Column, dtype: str = "decimal(18,1)") -> Column:
    """Half-even rounding to one decimal place."""
    return F.bround(value, 1).cast(dtype)


def half_even_quotient(top: Column, bottom: Column) -> Column:
    """``top / bottom`` rounded half-even to a bigint, exactly; null for a zero ``bottom``.

    Both are decimals without decimal places, and ``bottom`` is not negative.
    """
    size, by = F.abs(top), F.nullif(bottom, F.lit(0))
    rest = size % by
    down = ((size - rest) / by).cast("bigint")
    twice = rest * F.lit(2)
    up = (twice > by) | ((twice == by) & (down % 2 == 1))
    rounded = down + up.cast("bigint")
    return F.when(top < 0, -rounded).otherwise(rounded)


def half_even_percent(part: Column, whole: Column, places: int = 0) -> Column:
    """``part`` as a percentage of ``whole``, rounded half-even without floating point.

    Both are decimals or whole numbers with at most six decimal places.  The
    result is a bigint, or a double when ``places`` is above 0; a null or zero
    ``whole`` gives null.
    """
    def whole_number(value: Column) -> Column:
        return (F.abs(value).cast("decimal(26,6)") * F.lit(1_000_000)).cast("decimal(33,0)")

    top = (whole_number(part) * F.lit(Decimal(10 ** (2 + places)))).cast("decimal(38,0)")
    size = half_even_quotient(top, whole_number(whole))
    signed = F.when((part < 0) != (whole < 0), -size).otherwise(size)
    return signed if places == 0 else signed / F.lit(10.0 ** places)


def capacity_factor(gwh: Column, capacity_mw: Column, hours: Column | int = HOURS_PER_YEAR) -> Column:
    """Whole-percent capacity factor, half-even; null without a positive capacity.

    """
    hours_col = hours if isinstance(hours, Column) else F.lit(hours)
    possible_mwh = capacity_mw.cast("decimal(18,2)") * hours_col.cast("decimal(6,0)")
    return half_even_percent(gwh.cast("decimal(22,4)") * F.lit(1000), possible_mwh)
