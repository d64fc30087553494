"""Column expressions that turn metadata text into typed values.

Every function takes and returns a ``Column`` and compiles to built-in Spark
expressions, so it runs inside whole-stage code generation with no Python
evaluation. Unusable input gives NULL (or -1 for review scores) instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder the metadata service uses for "no value".
NOT_AVAILABLE = "N/A"
# Distributor value that means "unknown distributor" in the revenue files.
UNKNOWN_DISTRIBUTOR = "-"
# Separator between members of a list field such as Genre or Actors.
LIST_SEPARATOR = ", "

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DAY_MONTH_YEAR = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4}\z"
_FOUR_DIGIT_YEAR = r"^[0-9]{4}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def not_available_to_null(c: Column | str) -> Column:
    """``'N/A'`` becomes NULL; every other value is kept."""
    return F.nullif(_col(c), F.lit(NOT_AVAILABLE))


def parse_integer(c: Column | str) -> Column:
    """Whole number with optional sign, read as a 64-bit integer; else NULL."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("bigint"))


def parse_decimal(c: Column | str) -> Column:
    """Plain decimal text (``7.4``, ``-3``, ``.5``) as an exact decimal; else NULL."""
    c = _col(c)
    return F.when(c.rlike(_DECIMAL), c.try_cast("decimal(38,9)"))


def parse_day_date(c: Column | str) -> Column:
    """``'05 May 2017'`` or ``'5 May 2017'`` as a date; any other form gives NULL."""
    c = _col(c)
    return F.when(c.rlike(_DAY_MONTH_YEAR), F.try_to_date(c, "d MMM yyyy"))


def _year_start(part: Column) -> Column:
    return F.when(part.rlike(_FOUR_DIGIT_YEAR), F.make_date(part.cast("int"), F.lit(1), F.lit(1)))


def parse_year_range(c: Column | str) -> tuple[Column, Column]:
    """Split ``Year`` at its first ASCII hyphen or en dash.

    Returns ``(start, end)``: 1 January of the four-digit year before the
    separator (or of the whole text without one) and of the year after it.
    ``'2011-2019'`` and ``'2011–2019'`` give both ends, ``'2019–'`` and
    ``'2017'`` give a NULL end.
    """
    c = _col(c)
    has_separator = c.rlike("[-–]")
    head = F.regexp_extract(c, "^([^-–]*)", 1)
    tail = F.regexp_extract(c, "^[^-–]*[-–](.*)$", 1)
    start = _year_start(F.when(has_separator, head).otherwise(c))
    end = F.when(has_separator, _year_start(tail))
    return start, end


def parse_runtime(c: Column | str) -> Column:
    """``'142 min'`` as 142 minutes; ``'N/A'`` or other text gives NULL."""
    return parse_integer(F.regexp_replace(_col(c), " min$", ""))


def parse_money(c: Column | str) -> Column:
    """``'$1,234,567'`` as 1234567; ``'N/A'`` or other text gives NULL."""
    return parse_integer(F.translate(_col(c), "$,", ""))


def is_series(type_: Column | str) -> Column:
    """False when ``Type`` is present and not ``'series'``; true otherwise (also when absent)."""
    t = _col(type_)
    return F.when(t.isNotNull() & (t != F.lit("series")), F.lit(False)).otherwise(F.lit(True))


def parse_votes(votes: Column | str, type_: Column | str) -> Column:
    """``imdbVotes`` without commas, kept only when ``Type`` is present and not a series."""
    return F.when(~is_series(type_), parse_integer(F.regexp_replace(_col(votes), ",", "")))


def split_list(c: Column | str) -> Column:
    """Split a list field on exactly ``', '``; ``'N/A'`` or absent gives NULL (no members)."""
    return F.split(not_available_to_null(c), LIST_SEPARATOR)


def rating_to_percent(c: Column | str) -> Column:
    """Ten-point rating text times ten, rounded half away from zero (``8.7`` gives 87)."""
    c = _col(c)
    # Decimals of every length count; a whole part too long for that many is read with fewer.
    numbers = [F.when(c.rlike(_DECIMAL), c.try_cast(f"decimal(38,{places})")) for places in (28, 9)]
    return F.coalesce(*[F.round(number * 10, 0).try_cast("bigint") for number in numbers])


def score_to_percent(c: Column | str) -> Column:
    """Normalise a review score text to an integer percent; -1 when unusable.

    * contains ``%``: the text without it, read as an integer (``85%`` gives 85);
    * else contains ``/``: both sides read as decimals, ``(left / right) * 100``
      in double precision, truncated toward zero (``8.7/10`` gives 86);
    * else the text read as an integer.

    Non-numbers, division by zero, overflow and NULL give -1.
    """
    c = _col(c)
    sides = [F.regexp_extract(c, pattern, 1) for pattern in ("^([^/]*)/", "^[^/]*/(.*)$")]
    left, right = [F.when(side.rlike(_DECIMAL), side.try_cast("double")) for side in sides]
    quotient = F.try_multiply(F.try_divide(left, right), F.lit(100.0)).try_cast("bigint")
    value = (
        F.when(F.instr(c, "%") > 0, parse_integer(F.regexp_replace(c, "%", "")))
        .when(F.instr(c, "/") > 0, quotient)
        .otherwise(parse_integer(c))
    )
    return F.coalesce(value, F.lit(-1).cast("bigint"))


def month_label(d: Column | str) -> Column:
    """Three-letter English month name of a date (``Jan`` ... ``Dec``)."""
    return F.date_format(_col(d), "MMM")


def floor_divide(a: Column, b: Column) -> Column:
    """Exact integral quotient of two non-negative whole decimals.

    ``a - pmod(a, b)`` is a multiple of ``b``, so the division is exact and no
    intermediate rounding can change the result.
    """
    return ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Exact ``total / count`` rounded half away from zero to a 64-bit integer.

    ``round(avg(x))`` rounds twice and can turn 0.4999996 into 1; this uses
    ``(2|s| + n) div 2n`` on whole decimals with the sign of ``s`` restored.
    """
    s = _col(total).cast("decimal(38,0)")
    n = _col(count).cast("decimal(38,0)")
    magnitude = floor_divide(F.abs(s) * 2 + n, n * 2)
    return F.when(n > 0, (F.signum(s).cast("decimal(38,0)") * magnitude).cast("bigint"))


def known_distributor(c: Column | str) -> Column:
    """The distributor name, or NULL for the unknown marker ``'-'``."""
    return F.nullif(_col(c), F.lit(UNKNOWN_DISTRIBUTOR))
