"""Column expressions used by the silver models.

Every helper takes and returns :class:`pyspark.sql.Column` objects built from
``pyspark.sql.functions``, so they stay inside whole-stage code generation and
can be reused in any ``select``. Defaults are the warehouse's conventions and can
be overridden per call.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Sentinel birth date used when the text is missing or unparsable.
UNKNOWN_DATE = _dt.date(1900, 1, 1)

# Microseconds in one day; used for time-zone-free date arithmetic.
MICROS_PER_DAY = 86_400_000_000

# Separator placed between surrogate-key inputs (ASCII unit separator).
KEY_SEPARATOR = "\x1f"

# Marital status and gender codes and their labels (case-sensitive).
MARITAL_STATUS_LABELS = {"M": "Married", "S": "Single"}
GENDER_LABELS = {"M": "Male", "F": "Female"}

# Income bands: upper bounds (exclusive) and labels; the last label has no bound.
INCOME_BOUNDS = (25000, 75000, 150000)
INCOME_LABELS = ("Low", "Medium", "High", "Very High")

# Accepted date layouts as (regular expression for the full text, parse pattern).
ISO_DATE = (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")
US_DATE = (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_default(c: ColumnOrName, default) -> Column:
    """``COALESCE(c, default)``."""
    return F.coalesce(_col(c), F.lit(default))


def blank_to_unknown(c: ColumnOrName, label: str = "Unknown") -> Column:
    """NULL or exactly empty text becomes ``label``; anything else is kept as is."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(label))


def decode_codes(c: ColumnOrName, labels: Mapping[str, str], other: str = "Unknown") -> Column:
    """Map codes to labels with exact, case-sensitive matching; others get ``other``."""
    c = _col(c)
    expr = None
    for code, label in labels.items():
        expr = (F.when(c == F.lit(code), F.lit(label)) if expr is None
                else expr.when(c == F.lit(code), F.lit(label)))
    return F.lit(other) if expr is None else expr.otherwise(F.lit(other))


def full_name(prefix: ColumnOrName, first: ColumnOrName, last: ColumnOrName) -> Column:
    """Prefix and a space when the prefix is set, then first, a space, last.

    ``concat`` passes NULL on, so a missing first or last name gives NULL.
    """
    prefix = _col(prefix)
    lead = F.when(prefix.isNotNull() & (prefix != F.lit("")), F.concat(prefix, F.lit(" "))).otherwise(F.lit(""))
    return F.concat(lead, _col(first), F.lit(" "), _col(last))


def hierarchy_path(*levels: ColumnOrName, sep: str = " > ") -> Column:
    """Join hierarchy levels top-down, e.g. ``Continent > Country > Region``."""
    return F.concat_ws(sep, *[_col(c) for c in levels])


def parse_date(text: ColumnOrName, layouts: Sequence[tuple[str, str]] = (ISO_DATE,)) -> Column:
    """Date from text that exactly matches one of ``layouts``; NULL otherwise.

    The regular expression guards the whole text so a trailing time or a
    one-digit month never slips through a lenient parser; impossible days
    (February 30) give NULL.
    """
    text = _col(text)
    parsed = [F.when(text.rlike(rx), F.try_to_date(text, fmt)) for rx, fmt in layouts]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def safe_date(text: ColumnOrName, default: _dt.date = UNKNOWN_DATE,
              layouts: Sequence[tuple[str, str]] = (ISO_DATE,)) -> Column:
    """Lenient date parse with a sentinel for anything unparsable."""
    return F.coalesce(parse_date(text, layouts), F.lit(default))


def strict_date(text: ColumnOrName, what: str = "OrderDate") -> Column:
    """Parse ``yyyy-MM-dd`` text; a non-NULL value that does not parse fails the job."""
    text = _col(text)
    failure = F.when(text.isNotNull(), F.raise_error(F.concat(F.lit(f"invalid {what}: "), text)))
    return F.coalesce(parse_date(text), failure.cast("date"))


def age_years(birth: ColumnOrName, as_of: ColumnOrName, unknown: _dt.date = UNKNOWN_DATE) -> Column:
    """Calendar years between birth and ``as_of`` (year difference); NULL for the sentinel."""
    birth = _col(birth)
    return F.when(birth == F.lit(unknown), F.lit(None).cast("int")).otherwise(
        (F.year(_col(as_of)) - F.year(birth)).cast("int"))


def date_key(d: ColumnOrName) -> Column:
    """Integer ``yyyyMMdd`` key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hash64(*parts: ColumnOrName) -> Column:
    """Repeatable signed 64-bit hash: the first 16 hex digits of the MD5 of the parts.

    Parts are joined with an unprintable separator so ``('ab','c')`` and
    ``('a','bc')`` differ. The same value can be computed by any engine that has
    MD5, which keeps keys stable across systems.
    """
    text = F.concat_ws(KEY_SEPARATOR, *[_col(p).cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 16), 16, -10).cast("long")


def surrogate_key(*parts: ColumnOrName) -> Column:
    """:func:`hash64` of the parts, NULL when any part is NULL."""
    any_null = None
    for p in parts:
        cond = _col(p).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return F.when(any_null, F.lit(None).cast("long")).otherwise(hash64(*parts))


def line_measures(quantity: ColumnOrName, price: ColumnOrName, cost: ColumnOrName,
                  discount: ColumnOrName) -> dict[str, Column]:
    """Sales, cost, profit, net sales and margin of an order line.

    Inputs are expected to be NULL-free already. Profit ignores the discount and
    net sales ignore tax and freight. The margin is a percentage of sales and 0
    when sales are not positive.
    """
    q, p, c, d = (_col(x) for x in (quantity, price, cost, discount))
    sales = q * p
    total_cost = q * c
    profit = sales - total_cost
    return {
        "SalesAmount": sales,
        "TotalCost": total_cost,
        "ProfitAmount": profit,
        "NetSalesAmount": sales - d,
        "ProfitMarginPercent": F.when(sales > 0, profit / sales * 100.0).otherwise(F.lit(0.0)),
    }


def parse_money(text: ColumnOrName, missing=0.0) -> Column:
    """Amount from text like ``'$90,000 '``: strip ``$``, commas and spaces.

    NULL text gives ``missing``; text that is still not a number gives NULL.
    """
    text = _col(text)
    cleaned = F.regexp_replace(text, r"[$, ]", "")
    number = F.when(cleaned.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), cleaned.cast("double"))
    return F.when(text.isNull(), F.lit(missing).cast("double")).otherwise(number)


def band(value: ColumnOrName, bounds: Sequence[float] = INCOME_BOUNDS,
         labels: Sequence[str] = INCOME_LABELS) -> Column:
    """Ordered ``CASE``: the first label whose bound the value is below; NULL stays NULL."""
    value = _col(value)
    expr = F.when(value.isNull(), F.lit(None).cast("string"))
    for bound, label in zip(bounds, labels):
        expr = expr.when(value < F.lit(bound), F.lit(label))
    return expr.otherwise(F.lit(labels[len(bounds)]))


def load_stamp(load_ts: _dt.datetime | None = None) -> Column:
    """The run's load time, one value for every row."""
    if load_ts is None:
        load_ts = _dt.datetime.now(_dt.timezone.utc)
    return F.lit(load_ts).cast("timestamp")


def utc_date(ts: ColumnOrName) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: ColumnOrName, plus_days: int = 0) -> Column:
    """The instant at 00:00 UTC that starts date ``d`` (plus ``plus_days``)."""
    days = F.unix_date(_col(d)).cast("long") + F.lit(plus_days)
    return F.timestamp_micros(days * F.lit(MICROS_PER_DAY))


def instant(micros: int) -> Column:
    """A timestamp literal from microseconds since the epoch (time-zone free).

    Catalyst folds it to a constant, so comparisons with it still reach the
    Parquet scan as pushed filters.
    """
    return F.timestamp_micros(F.lit(int(micros)))
