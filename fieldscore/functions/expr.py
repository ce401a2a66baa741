"""Column builders shared by every operator.

All of them return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

def null_double() -> Column:
    return F.lit(None).cast("double")


def null_string() -> Column:
    return F.lit(None).cast("string")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(x: str | Column, digits: int) -> Column:
    """Round half to even at ``digits`` decimals: rint(x * 10^d) / 10^d.

    Spark's ``round`` rounds half up and ``bround`` rounds the decimal value,
    so neither matches binary half-to-even on the scaled double. Adding 0.0
    turns a negative zero into zero.
    """
    scale = float(10 ** digits)
    x = col(x)
    if digits == 0:
        return F.rint(x) + F.lit(0.0)
    return F.rint(x * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den, null when the divisor is zero or either side is null."""
    return F.try_divide(col(num), F.nullif(col(den), F.lit(0.0)))


def hms(seconds: str | Column) -> Column:
    """Seconds as HH:MM:SS: fraction dropped, hours wrapped at 24, null kept null."""
    s = F.floor(col(seconds))
    h = F.pmod(F.floor(s / 3600), F.lit(24))
    m = F.pmod(F.floor(s / 60), F.lit(60))
    sec = F.pmod(s, F.lit(60))
    return F.when(s.isNotNull(), F.format_string("%02d:%02d:%02d", h, m, sec))


# Text that ``initcap`` does not set as ``title_case`` should: a letter run that begins after anything but a space, or a
# letter beyond the usual Latin ones, which may change its length with its case.
NOT_INITCAP = (
    r"[^\p{L} ]\p{L}"
    r"|[^\x00-\x7F\xC0-\xDE\xE0-\x{12F}\x{131}-\x{148}\x{14A}-\x{17E}\x{1A0}\x{1A1}\x{1AF}\x{1B0}\x{1EA0}-\x{1EF9}]"
)


def title_case(c: str | Column) -> Column:
    """Display form of a typed name or place.

    Null becomes ''. Runs of Unicode white space collapse to one space and the
    ends are trimmed. In every maximal run of Unicode letters the first letter
    is upper case and the rest lower case; digits, apostrophes and hyphens
    start a new run, so ``o'neil`` becomes ``O'Neil`` (``initcap`` would give
    ``O'neil``). Plain names take ``initcap``, which costs far less.
    """
    s = F.trim(F.regexp_replace(F.coalesce(col(c), F.lit("")), r"(?U)\s+", " "))
    pieces = F.split(s, r"(?<=\P{L})(?=\p{L})")
    runs = F.array_join(
        F.transform(
            pieces,
            lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30))),
        ),
        "",
    )
    return F.when(s.rlike(NOT_INITCAP), runs).otherwise(F.initcap(s))


EXPORT_TIME_FORMAT = "MMM d, yyyy h:mm:ss a"


def survey_date(c: str | Column) -> Column:
    """Export time text such as 'Jul 5, 2022 9:03:07 AM' as 'dd/MM/yyyy'; unparseable gives null."""
    return F.date_format(F.try_to_timestamp(col(c), F.lit(EXPORT_TIME_FORMAT)), "dd/MM/yyyy")


def decimal_text(x: str | Column) -> Column:
    """A double as plain decimal text with at least one decimal and no exponent.

    Spark prints 40470000.0 as '4.047E7'. The digits of that shortest round-trip text are kept and the
    decimal point is moved by the exponent.
    """
    s = col(x).cast("string")
    power = F.split_part(s, F.lit("E"), F.lit(2)).try_cast("int")
    digits = F.regexp_replace(F.split_part(s, F.lit("E"), F.lit(1)), r"[-.]|\.?0+$", "")
    whole = F.rpad(F.substring(digits, F.lit(1), power + 1), power + 1, "0")
    rest = F.substring(digits, power + 2, F.length(digits))
    large = F.concat(whole, F.lit("."), F.when(rest == "", "0").otherwise(rest))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    plain = F.concat(F.when(s.startswith("-"), "-").otherwise(""), F.when(power >= 0, large).otherwise(small))
    return F.when(s.contains("E"), plain).otherwise(s)


def band(score: str | Column, cuts: Sequence[tuple[float, str]], top: str, inclusive: bool = True) -> Column:
    """Label by the first cut the score is at most (or below when not inclusive)."""
    score = col(score)
    out = None
    for limit, label in cuts:
        cond = score <= F.lit(limit) if inclusive else score < F.lit(limit)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(top)
