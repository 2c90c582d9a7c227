"""Column expressions shared by the reports and checks."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a time in row keys and messages, to the microsecond.
TIME_TEXT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
# Calendar month of an order, as used by the monthly reports.
MONTH_TEXT = "yyyy-MM"

CANCELLED = "cancelled"
DELIVERED = "delivered"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(status: str | Column = "current_status") -> Column:
    """An order is live unless its status is Cancelled, in any letter case.

    Other values, including ones outside the status list, count as live.
    """
    return F.lower(col(status)) != F.lit(CANCELLED)


def is_cancelled(status: str | Column = "current_status") -> Column:
    return F.lower(col(status)) == F.lit(CANCELLED)


def says_delivered(status: str | Column = "current_status") -> Column:
    return F.lower(col(status)) == F.lit(DELIVERED)


def line_revenue(quantity: str | Column = "quantity",
                 unit_price: str | Column = "unit_price") -> Column:
    """quantity x unit price as decimal(29,2); null when the price is null."""
    return col(quantity).cast("decimal(10,0)") * col(unit_price)


def sales_month(ts: str | Column = "created_at") -> Column:
    return F.date_format(col(ts), MONTH_TEXT)


def calendar_days(end: str | Column, start: str | Column) -> Column:
    """Whole calendar days between the dates of two times (23:59 -> 00:01 is 1)."""
    return F.datediff(F.to_date(col(end)), F.to_date(col(start)))


def full_name(first: str | Column = "first_name", last: str | Column = "last_name") -> Column:
    """First name, one space, last name; null if either part is null."""
    return F.concat(col(first), F.lit(" "), col(last))


def time_text(ts: str | Column) -> Column:
    text = col(ts).cast("string")  # as stored: formatting would read it in the session's zone
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def key_text(parts: Sequence[str | Column], types: dict[str, str] | None = None) -> Column:
    """A row key as text: parts joined by '|', times to the microsecond."""
    types = types or {}
    rendered = []
    for p in parts:
        if isinstance(p, str) and types.get(p, "").startswith("timestamp"):
            rendered.append(time_text(p))
        else:
            rendered.append(col(p).cast("string"))
    return rendered[0] if len(rendered) == 1 else F.concat_ws("|", *rendered)


def in_list_ignoring_case(c: str | Column, values: Iterable[str]) -> Column:
    return F.lower(col(c)).isin([v.lower() for v in values])


def sum_or_zero(c: str | Column) -> Column:
    """Sum of non-null values, 0 when there are none."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def mean_half_up(total: Column, count: Column, scale: int) -> Column:
    """total / count rounded half away from zero to ``scale`` places, exactly.

    Spark's decimal division already rounds its quotient to six places, and
    rounding that result again can round twice.  Working in units of
    10^-scale with an exact integral division keeps the result exact for any
    count: floor(m / d) is (m - m % d) / d, a division with no remainder.
    """
    unit = 10 ** scale
    scaled = (total * F.lit(unit)).cast("decimal(38,0)")
    m = (F.abs(scaled) * F.lit(2) + count).cast("decimal(38,0)")
    d = (count * F.lit(2)).cast("decimal(38,0)")
    rounded = ((m - m % d) / d).cast("decimal(38,0)")
    signed = F.when(scaled < 0, -rounded).otherwise(rounded)
    return F.when(count > 0, (signed / F.lit(unit)).cast(f"decimal(38,{scale})"))
