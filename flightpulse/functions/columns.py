"""Scalar column expressions used across the jobs.

All are built from native Spark functions so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Travel types, from the most local to the least.
DOMESTIC = "Domestic"
CONTINENTAL = "Continental"
INTERCONTINENTAL = "Intercontinental"
TRAVEL_TYPES = (DOMESTIC, CONTINENTAL, INTERCONTINENTAL)

# Sentinel travel date at or after which a booking is treated as undated.
SENTINEL_TRAVEL_DATE = "2100-01-01"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def travel_type(orig_code, dest_code, orig_region, dest_region) -> Column:
    """Same country: Domestic; same (known) region: Continental; else Intercontinental.

    Unknown codes or regions fall through to Intercontinental.
    """
    o, d, ro, rd = col(orig_code), col(dest_code), col(orig_region), col(dest_region)
    return (
        F.when(o.isNotNull() & d.isNotNull() & (o == d), F.lit(DOMESTIC))
        .when(ro.isNotNull() & rd.isNotNull() & (ro == rd), F.lit(CONTINENTAL))
        .otherwise(F.lit(INTERCONTINENTAL))
    )


def ordered_codes(orig: str, dest: str) -> tuple[Column, Column]:
    """Both codes of a route in the order of its market key."""
    o, d = F.col(orig), F.col(dest)
    return F.when(o <= d, o).otherwise(d), F.when(o <= d, d).otherwise(o)


def market_key(a, b) -> Column:
    """Undirected market ``AA-BB`` with the smaller code (by code point) first."""
    a, b = col(a), col(b)
    return F.when(a <= b, F.concat(a, F.lit("-"), b)).otherwise(F.concat(b, F.lit("-"), a))


def month_start(d) -> Column:
    return F.trunc(col(d), "month")


def week_start(d) -> Column:
    """Monday on or before the date."""
    return F.to_date(F.date_trunc("week", col(d)))


def _ymd(c) -> tuple[Column, Column, Column]:
    n = col(c).cast("int")
    return (n / 10000).cast("int"), ((n / 100).cast("int") % 100), (n % 100)


def yyyymmdd_valid(c) -> Column:
    """True when an int such as 20200315 names a real calendar day.

    Pure integer arithmetic, so filters over it stay small generated code.
    """
    y, m, d = _ymd(c)
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days = (
        F.when(m == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(m.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )
    n = col(c).cast("int")
    return (n >= 10000101) & (n <= 99991231) & m.between(1, 12) & (d >= 1) & (d <= days)


def yyyymmdd_month_index(c) -> Column:
    """Months since year 0 of an int such as 20200315 (``year * 12 + month``)."""
    y, m, _ = _ymd(c)
    return y * 12 + m


def yyyymmdd_to_date(c) -> Column:
    """An int such as 20200315 as a date; NULL when it is not a valid day."""
    y, m, d = _ymd(c)
    return F.when(yyyymmdd_valid(c), F.make_date(y, m, d))


def valid_yyyymmdd_to_date(c) -> Column:
    """An int such as 20200315 as a date, for rows already filtered by :func:`yyyymmdd_valid`.

    Skipping the second validity test keeps wide projections within the
    size where Spark still generates code for them.
    """
    y, m, d = _ymd(c)
    return F.make_date(y, m, d)


def parse_month_label(c) -> Column:
    """Parse ``Mon yyyy`` (month name in any case) to the first day of the month.

    Anything else (ISO months, NULL, junk) gives NULL.
    """
    s = col(c)
    ok = s.rlike("^[A-Za-z]{3} [0-9]{4}$")
    return F.when(ok, F.try_to_date(F.initcap(F.lower(s)), "MMM yyyy"))


def one_year_later(d) -> Column:
    """The same calendar day a year later; 29 February maps to 28 February."""
    return F.add_months(col(d), 12)


def horizon_reason(purchase, travel) -> Column:
    """Why a booking falls outside the booking horizon, or NULL when inside.

    Inside means: a travel date before the sentinel cut-off, on or after the
    purchase date and at most one calendar year after it.
    """
    p, t = col(purchase), col(travel)
    return (
        F.when(t.isNull(), F.lit("no_travel_date"))
        .when(t >= F.lit(SENTINEL_TRAVEL_DATE).cast("date"), F.lit("sentinel_date"))
        .when(t < p, F.lit("before_purchase"))
        .when(t > one_year_later(p), F.lit("beyond_one_year"))
    )


def is_blank_or_zero(c) -> Column:
    """True for NULL, '' or the feed's '0' placeholder."""
    c = col(c)
    return c.isNull() | (c == "") | (c == "0")


def safe_ratio(num, den) -> Column:
    """num / den as a double; NULL when the divisor is NULL or not positive."""
    n, d = col(num), col(den)
    return F.when(d > 0, F.try_divide(n.cast("double"), d.cast("double")))


def nonzero_ratio(num, den) -> Column:
    """num / den as a double; NULL when the divisor is NULL or zero."""
    n, d = col(num), col(den)
    return F.when(d != 0, F.try_divide(n.cast("double"), d.cast("double")))


def _sign(after: Column, before: Column) -> Column:
    return F.when((after < 0) & (after < before), F.lit(-1.0)).otherwise(F.lit(1.0))


def clipped_index(after, before, bound: float = 300.0) -> Column:
    """Index of ``after`` against ``before`` where 100 means flat.

    ``100 * |a / b|``, negated when ``a < 0`` and ``a < b``, clipped to
    [-bound, bound].  A zero baseline gives +bound or -bound by the sign of
    ``a`` and NULL for 0/0; either side NULL gives NULL.
    """
    a, b = col(after).cast("double"), col(before).cast("double")
    raw = F.lit(100.0) * F.abs(F.try_divide(a, b)) * _sign(a, b)
    clipped = F.greatest(F.lit(-bound), F.least(F.lit(bound), raw))
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b == 0, F.when(a > 0, F.lit(bound)).when(a < 0, F.lit(-bound)))
        .otherwise(clipped)
    )


def pct_change(after, before) -> Column:
    """Percent change where 0 means flat: ``100 * (|a / b| * s - 1)``; NULL for b = 0."""
    a, b = col(after).cast("double"), col(before).cast("double")
    return F.when(b != 0, F.lit(100.0) * (F.abs(F.try_divide(a, b)) * _sign(a, b) - F.lit(1.0)))


def per_capita(value, population, per: float) -> Column:
    """``per * value / population``; NULL when the value is NULL or the population 0."""
    v, p = col(value), col(population)
    return F.when(p != 0, F.try_divide(F.lit(float(per)) * v.cast("double"), p.cast("double")))


def clean_bulletin_html(c) -> Column:
    """Flatten bulletin HTML the way the bulletin feed is read.

    In order: ``<br/>`` to a newline, ``&#32;`` to a space, ``<a href=`` to a
    space, then delete from the first ``>`` to the last ``</a>`` (greedy,
    across lines).  The greedy deletion is part of the metric's definition.
    """
    s = F.replace(col(c), F.lit("<br/>"), F.lit("\n"))
    s = F.replace(s, F.lit("&#32;"), F.lit(" "))
    s = F.replace(s, F.lit("<a href="), F.lit(" "))
    return F.regexp_replace(s, r"(?s)>.*</a>", "")


# HTML entities decoded by html_text, with what they stand for.
HTML_ENTITIES = (
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&#32;", " "),
    ("&amp;", "&"),
)


def html_text(c) -> Column:
    """Plain text of an HTML fragment: ``<br/>`` to newline, tags removed,
    common entities decoded (``&amp;`` last, so it is not decoded twice), trimmed."""
    s = F.replace(col(c), F.lit("<br/>"), F.lit("\n"))
    s = F.regexp_replace(s, r"<[^>]*>", "")
    for entity, text in HTML_ENTITIES:
        s = F.replace(s, F.lit(entity), F.lit(text))
    return F.regexp_replace(s, r"^\s+|\s+$", "")


# Restriction levels of the entry bulletins and their numeric codes.
RESTRICTION_LEVELS = (
    ("Partially Restrictive", 1),
    ("Totally Restrictive", 2),
    ("Not Restrictive", 3),
)


def restriction_level_code(label) -> Column:
    m = F.create_map(*[x for name, code in RESTRICTION_LEVELS for x in (F.lit(name), F.lit(code))])
    return F.try_element_at(m, col(label))


def restriction_level_label(level) -> Column:
    m = F.create_map(*[x for name, code in RESTRICTION_LEVELS for x in (F.lit(code), F.lit(name))])
    return F.try_element_at(m, col(level).cast("int"))


def sum_or_zero(c) -> Column:
    """Sum counting NULL as 0; a group of only NULLs sums to 0."""
    return F.coalesce(F.sum(col(c)), F.lit(0))


def try_ratio(num, den) -> Column:
    """num / den as a double; NULL when either is NULL or the divisor is 0."""
    return nonzero_ratio(num, den)
