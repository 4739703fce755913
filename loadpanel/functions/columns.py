"""Scalar column expressions used across the load-analytics jobs.

Every function here takes and returns :class:`pyspark.sql.Column` objects and
is built from Spark's built-in functions only, so it stays inside whole-stage
code generation and never crosses into Python at run time.  All timestamps are
``TIMESTAMP_NTZ`` (local wall-clock time); nothing here depends on the
session time zone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or a
# bare fraction) and an optional exponent.  Text such as "NaN", "inf", "1d" or
# "#VALUE!" is not a number even where Spark's cast would accept it.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Names of the demand levels, indexed by level code.
LEVEL_NAMES = ["Idle", "Low", "Medium", "High"]
# Left-closed lower edges (kWh) of demand levels 1, 2 and 3; below 0.1 is Idle.
LEVEL_EDGES = [0.1, 5.0, 20.0]

# Right-closed error-analysis bins of the actual load (kWh): label, lower, upper.
LOAD_BINS = [
    ("0-1", 0.0, 1.0),
    ("1-5", 1.0, 5.0),
    ("5-15", 5.0, 15.0),
    ("15-30", 15.0, 30.0),
    ("30-50", 30.0, 50.0),
    ("50+", 50.0, None),
]

EARTH_RADIUS_M = 6378137.0


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bare(c: Column | str) -> Column:
    """Text without white space of any kind at its ends."""
    return F.btrim(col_(c), F.lit(" \t\n\x0b\x0c\r"))


def to_number(c: Column | str) -> Column:
    """Trimmed text read as a double; anything that is not a plain number is null."""
    t = bare(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def time_label(c: Column | str) -> Column:
    """Normalise a slot label: trim, drop backticks, and format ``H:M[:S]`` as ``HH:MM``.

    Labels whose first two ``:``-separated parts are not integers pass through
    trimmed and without backticks.
    """
    cleaned = F.trim(F.regexp_replace(col_(c), "`", ""))
    parts = F.split(cleaned, ":")
    first = F.trim(F.try_element_at(parts, F.lit(1)))
    second = F.trim(F.try_element_at(parts, F.lit(2)))
    integral = r"^[+-]?[0-9]+$"
    is_time = (F.size(parts) >= 2) & first.rlike(integral) & second.rlike(integral)
    return F.when(
        is_time,
        F.format_string("%02d:%02d", first.cast("int"), second.cast("int")),
    ).otherwise(cleaned)


def label_minutes(label: Column | str) -> Column:
    """Minutes after midnight of a normalised ``HH:MM`` label, null if it is no valid time."""
    lab = col_(label)
    valid = lab.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]$")
    minutes = F.substring(lab, 1, 2).cast("int") * 60 + F.substring(lab, 4, 2).cast("int")
    return F.when(valid, minutes)


def ymd_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` text (or number) as a date; null unless it is a real calendar date."""
    text = F.trim(col_(c).cast("string"))
    return F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))


def date_plus_minutes(day: Column, minutes: Column) -> Column:
    """Local timestamp ``day 00:00 + minutes``; null when either input is null."""
    return F.timestamp_add("MINUTE", minutes, day.cast("timestamp_ntz"))


def floor_hour(ts: Column | str) -> Column:
    return F.date_trunc("HOUR", col_(ts))


def event_timestamp(event_date: Column | str, event_time: Column | str) -> Column:
    """Event day plus whole hours; hour 24 rolls into 00:00 of the next day."""
    return F.timestamp_add("HOUR", col_(event_time), ymd_date(event_date).cast("timestamp_ntz"))


def epoch_to_local(epoch_seconds: Column | str, offset_hours: int = 9) -> Column:
    """UTC epoch seconds as a zone-less local timestamp at a fixed UTC offset."""
    origin = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", col_(epoch_seconds) + F.lit(offset_hours * 3600), origin)


def day_of_week(ts: Column | str) -> Column:
    """Weekday with Monday 0 to Sunday 6."""
    return F.weekday(col_(ts))


def season(month: Column | str) -> Column:
    m = col_(month)
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .when(m.isNotNull(), "fall")
    )


def title_case(c: Column | str) -> Column:
    """Trim, then upper-case each cased letter that does not follow a cased letter.

    Every other cased letter is lower-cased; digits, hyphens, spaces and all
    other uncased characters start a new word, so ``' jeju-si '`` becomes
    ``'Jeju-Si'`` and ``'7kw'`` becomes ``'7Kw'``.  A character is cased when
    its upper- and lower-case forms differ.
    """
    chars = F.split(F.lower(bare(c)), "")

    def is_cased(ch: Column) -> Column:
        return F.upper(ch) != F.lower(ch)

    def titled_char(ch: Column, i: Column) -> Column:
        # ``i`` is 0-based, so 1-based element ``i`` is the previous character.
        previous = F.try_element_at(chars, F.greatest(i, F.lit(1)))
        return F.when(i == 0, F.upper(ch)).when(~is_cased(previous), F.upper(ch)).otherwise(ch)

    titled = F.transform(chars, titled_char)
    return F.when(col_(c).isNotNull(), F.array_join(titled, ""))


def cyclical(value: Column | str, period: float) -> tuple[Column, Column]:
    angle = F.lit(2.0 * math.pi) * col_(value) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def decode_cyclical(sin_c: Column | str, cos_c: Column | str, period: int) -> Column:
    """Recover the integer position from its sine and cosine encoding."""
    raw = F.round(F.atan2(col_(sin_c), col_(cos_c)) * F.lit(float(period)) / F.lit(2.0 * math.pi))
    return F.pmod(raw.cast("int"), F.lit(period))


def clip(c: Column | str, lo: float | None = None, hi: float | None = None) -> Column:
    """Bound a value to ``[lo, hi]``; null stays null."""
    out = col_(c)
    if lo is not None:
        out = F.when(out < lo, F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, F.lit(hi)).otherwise(out)
    return out


def demand_level(kwh: Column | str) -> Column:
    """Left-closed demand level: 0 Idle [0, 0.1), 1 Low [0.1, 5), 2 Medium [5, 20), 3 High.

    Negative loads get -1; null stays null.
    """
    x = col_(kwh)
    return (
        F.when(x.isNull(), F.lit(None).cast("int"))
        .when(x < 0, -1)
        .when(x < LEVEL_EDGES[0], 0)
        .when(x < LEVEL_EDGES[1], 1)
        .when(x < LEVEL_EDGES[2], 2)
        .otherwise(3)
    )


def level_name(level: Column | str) -> Column:
    """Name of a demand level code; null outside 0-3."""
    lv = col_(level)
    expr = F.when(lv.isNull(), F.lit(None).cast("string"))
    for code, name in enumerate(LEVEL_NAMES):
        expr = expr.when(lv == code, name)
    return expr


def load_bin(actual: Column | str) -> Column:
    """Right-closed magnitude bin label of a load; null at or below zero."""
    x = col_(actual)
    expr = F.when(x.isNull() | (x <= 0), F.lit(None).cast("string"))
    for label, _lo, hi in LOAD_BINS:
        expr = expr.when(x <= hi, label) if hi is not None else expr.otherwise(label)
    return expr


def region(lat: Column | str, lon: Column | str) -> Column:
    """Island region of a point: Chuja north of 33.7, Udo east of 126.95, else the main island."""
    return (
        F.when(col_(lat) > 33.7, "Chuja Island")
        .when(col_(lon) > 126.95, "Udo Island")
        .otherwise("Jeju (main)")
    )


def web_mercator(lat: Column | str, lon: Column | str) -> tuple[Column, Column]:
    """WGS84 degrees to Web Mercator metres (x, y)."""
    x = F.lit(EARTH_RADIUS_M) * F.radians(col_(lon))
    y = F.lit(EARTH_RADIUS_M) * F.ln(F.tan(F.lit(math.pi / 4.0) + F.radians(col_(lat)) / 2.0))
    return x, y


def flag(cond: Column) -> Column:
    """A boolean test where an unknown (null) outcome counts as false."""
    return F.coalesce(cond, F.lit(False))


def safe_ratio(num: Column, den: Column) -> Column:
    """``num / den``; null when the denominator is zero or null."""
    return F.when(den != 0, num / den)
