"""Column expressions shared by the reports and loads.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# stop words dropped from film search terms
SEARCH_STOP_WORDS = ["a", "an", "and", "the", "of", "in", "on", "to", "is", "for", "with"]

# audience age label of each film rating
RATING_AGE_LABELS = {
    "G": "All ages (0+)",
    "PG": "0+ (parental guidance)",
    "PG-13": "13+",
    "R": "17+",
    "NC-17": "18+",
}

# loyalty card format: LCD- and exactly ten ASCII digits, nothing after (\z: no final newline)
LOYALTY_CARD_PATTERN = r"^LCD-[0-9]{10}\z"

# canonical payment methods of a fuel sale
PAYMENT_METHODS = ["Cash", "Card", "Mobile", "Loyalty"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalised(c: str | Column) -> Column:
    """Natural-key form of a text value: outer spaces removed, lower case."""
    return F.lower(F.trim(col(c)))


def money(c: str | Column, precision: int = 18, scale: int = 2) -> Column:
    """Exact decimal money, rounded once, half away from zero."""
    return col(c).cast(f"decimal({precision},{scale})")


def grouped_number(c: str | Column, digits: int) -> Column:
    """Unpadded text with comma thousands separators, e.g. ``1,234.50``.

    The value is rounded half away from zero first; ``format_number`` alone rounds half
    to even.
    """
    return F.format_number(F.round(col(c), digits), digits)


def ratio_percent(part: str | Column, whole: str | Column, digits: int) -> Column:
    """``part / whole * 100`` rounded half away from zero, for money amounts.

    Operands are narrowed to ``decimal(20,2)`` and multiplied by ``decimal(3,0)`` before
    dividing, so the quotient keeps 14 decimals; wider operands would leave Spark only 6
    and round twice.
    """
    scaled = col(part).cast("decimal(20,2)") * F.lit(100).cast("decimal(3,0)")
    return F.round(scaled / col(whole).cast("decimal(20,2)"), digits)


def quarter_start(c: str | Column) -> Column:
    """First day of the calendar quarter (session time zone, pinned to UTC)."""
    return F.trunc(F.to_date(col(c)), "quarter")


def age_label(rating: str | Column) -> Column:
    expr = None
    for code, label in RATING_AGE_LABELS.items():
        expr = (F.when(col(rating) == code, label) if expr is None
                else expr.when(col(rating) == code, label))
    return expr.otherwise(F.lit(None).cast("string"))


def search_terms(*texts: str | Column) -> Column:
    """Sorted distinct words of the texts: lower case, runs of letters and digits, no stop words.

    NULL texts count as empty; an empty result is an empty array.
    """
    joined = F.lower(F.concat_ws(" ", *[F.coalesce(col(t), F.lit("")) for t in texts]))
    words = F.regexp_extract_all(joined, F.lit(r"[\p{L}\p{Nd}]+"), 0)
    stop = F.array(*[F.lit(w) for w in SEARCH_STOP_WORDS])
    return F.array_sort(F.array_except(words, stop))


def readable_size(num_bytes: str | Column) -> Column:
    """Bytes in the largest of bytes, kB, MB, GB (powers of 1024) that gives at least 1."""
    b = col(num_bytes).cast("double")
    return (F.when(b >= 1024 ** 3, F.concat(F.round(b / 1024 ** 3).cast("long").cast("string"), F.lit(" GB")))
            .when(b >= 1024 ** 2, F.concat(F.round(b / 1024 ** 2).cast("long").cast("string"), F.lit(" MB")))
            .when(b >= 1024, F.concat(F.round(b / 1024).cast("long").cast("string"), F.lit(" kB")))
            .otherwise(F.concat(b.cast("long").cast("string"), F.lit(" bytes"))))


def canonical_choice(c: str | Column, names: list[str]) -> Column:
    """Map a value to the canonical spelling in ``names``, ignoring case and outer spaces."""
    key = normalised(c)
    expr = None
    for name in names:
        cond = key == F.lit(name.strip().lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def failed_rules(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose condition is true, in the given order (never NULL)."""
    tagged = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    # most rows break nothing, and asking that first is much cheaper than filtering an array
    broken = reduce(or_, [F.coalesce(cond, F.lit(False)) for _, cond in checks])
    return F.when(broken, F.filter(tagged, lambda x: x.isNotNull())).otherwise(F.array().cast("array<string>"))
