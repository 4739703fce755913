"""Delivered wide meter files, stored one text line per row, to long readings.

A meter file is all rows sharing a ``path``: line 1 names the station, line 2
is the header (a date column under any name, then one label per 15-minute
slot) and every later non-blank line is one day: ``yyyyMMdd`` followed by one
cell per slot.  The same station-day can arrive in several deliveries; the
latest delivery wins and, inside it, the last line of that date.

Plan, chosen for scale:

1. Day lines are reduced to one winning line per ``(station, date)`` with a
   ``max(struct(delivered_at, path, line_no, text))`` aggregate.  That
   aggregate is split into a map-side partial step and a final step, so a
   station that re-sends its month at every sync (a hot key) sends at most one
   candidate per map partition through the shuffle.
2. Each file's header is parsed once (not once per cell) into its normalised
   labels and their minute offsets, then joined to the winning lines on
   ``path``.  Both sides are keyed by file, which spreads evenly.
3. The winning lines are exploded into one row per header label, so each
   file is read with its own header.  Station-hours are added up line by line
   instead (:func:`line_hours`): a day has one winning line, so no quarter-hour
   is ever a row of its own or shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Context, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadpanel.functions.columns import (
    NUMBER_PATTERN,
    date_plus_minutes,
    label_minutes,
    time_label,
    to_number,
    ymd_date,
)

READING_COLUMNS = [
    "customer_id", "reading_date", "slot", "time_label", "ts",
    "load_kwh", "load_missing_original", "path",
]


def station_from_path(path_col: str = "path"):
    """Station id: the digits of the file name before ``.csv``."""
    return F.regexp_extract(F.col(path_col), r"([0-9]+)\.csv$", 1).try_cast("bigint")


def parse_headers(lines: DataFrame) -> DataFrame:
    """One row per file: normalised slot labels and each label's minute offset.

    Most files have the same header, so each distinct one is parsed once.
    """
    files = lines.filter(F.col("line_no") == 2).select("path", "text")
    header = files.select("text").distinct()
    cells = F.split(F.col("text"), ",")
    raw = F.slice(cells, 2, F.greatest(F.size(cells) - 1, F.lit(0)))
    labelled = header.select("text", F.transform(raw, lambda lab: time_label(lab)).alias("time_labels"))
    parsed = labelled.select(
        "text",
        "time_labels",
        F.transform("time_labels", lambda lab: label_minutes(lab)).alias("minutes"),
        F.size("time_labels").alias("n_labels"),
    )
    return files.join(parsed, "text").select("path", "time_labels", "minutes", "n_labels")


def day_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, with their station and date text."""
    days = lines.filter((F.col("line_no") >= 3) & (F.trim(F.col("text")) != ""))
    return days.select(
        station_from_path().alias("customer_id"),
        F.trim(F.split(F.col("text"), ",").getItem(0)).alias("reading_date"),
        "delivered_at",
        "path",
        "line_no",
        "text",
    )


def latest_day_lines(days: DataFrame) -> DataFrame:
    """Keep, per station and date, the line of the latest delivery (ties: greatest path, last line)."""
    best = F.max(F.struct("delivered_at", "path", "line_no", "text")).alias("best")
    return (
        days.groupBy("customer_id", "reading_date")
        .agg(best)
        .select("customer_id", "reading_date", "best.path", "best.text")
    )


def explode_readings(winners: DataFrame, headers: DataFrame) -> DataFrame:
    """Pair each cell with its file's header label: one row per station, date and label.

    Labels, minute offsets and the line's cells (without the date) are zipped
    into one array per line, cut to the header's length, and exploded, so a
    generated row carries one slot and never the whole line.  Cells missing
    from a short line come out null.
    """
    cells = F.split(F.col("text"), ",")
    zipped = F.arrays_zip(
        F.col("time_labels").alias("time_label"),
        F.col("minutes").alias("minutes"),
        F.slice(cells, 2, F.col("n_labels")).alias("cell"),
    )
    joined = winners.join(headers, "path", "inner").select(
        "customer_id",
        "reading_date",
        "path",
        ymd_date(F.col("reading_date")).alias("day"),
        zipped.alias("slots"),
    )
    exploded = joined.select(
        "customer_id", "reading_date", "path", "day",
        F.posexplode("slots").alias("pos", "s"),
    )
    load = to_number(F.col("s.cell"))
    return exploded.select(
        "customer_id",
        "reading_date",
        (F.col("pos") + 1).alias("slot"),
        F.col("s.time_label").alias("time_label"),
        date_plus_minutes(F.col("day"), F.col("s.minutes")).alias("ts"),
        load.alias("load_kwh"),
        load.isNull().alias("load_missing_original"),
        "path",
    )


def meter_readings(meter_lines: DataFrame) -> DataFrame:
    """Quarter-hour readings of the latest delivery of every station-day.

    Columns: customer_id, reading_date, slot, time_label, ts, load_kwh,
    load_missing_original, path.  ``ts`` is null when the date or the label
    is not a valid time (``24:00`` included); ``load_kwh`` is null for
    empty, junk or missing cells.
    """
    lines = meter_lines.select("path", "delivered_at", "line_no", "text")
    winners = latest_day_lines(day_lines(lines))
    return explode_readings(winners, parse_headers(lines)).select(*READING_COLUMNS)


HOUR_SCHEMA = (
    "customer_id long, reading_date string, timestamp_hour timestamp_ntz, readings long, observed long, "
    "load_sum double, first_ts timestamp_ntz, last_ts timestamp_ntz"
)
#: Loads are added up as whole numbers of this fraction of a kWh.
UNITS = 10**10
#: Whole numbers up to here are exact as doubles.
EXACT = 2.0**53
WHITE_SPACE = " \t\n\x0b\x0c\r"
MINUTE_US = 60_000_000
#: Lines whose cells are in memory at once.
LINES = 1024


def cell_numbers(cells: pa.Array) -> np.ndarray:
    """Each cell as :func:`to_number` reads it, NaN where it is no number."""
    plain = pc.match_substring_regex(cells, r"^-?[0-9]{1,20}(\.[0-9]*)?$").to_numpy(zero_copy_only=False)
    numbers = np.full(len(cells), np.nan)
    numbers[plain] = cells.filter(pa.array(plain)).cast(pa.float64()).to_numpy()
    odd = np.flatnonzero(~plain & (pc.binary_length(cells).to_numpy() > 0))
    for i, cell in zip(odd, cells.take(pa.array(odd)).to_pylist()):
        if re.match(NUMBER_PATTERN, cell := cell.strip(WHITE_SPACE)):
            numbers[i] = float(cell)
    return numbers


def add_exactly(loads: list[float]) -> float:
    """The sum of a few loads of any size: as decimals if ten places hold them, else as doubles."""
    exact, rest = Decimal(0), 0.0
    wide = Context(prec=60)
    for load in loads:
        number = Decimal(repr(load))
        short = number.quantize(Decimal(1).scaleb(-10), ROUND_HALF_UP, wide) if abs(load) < 1e18 else None
        if short is not None and float(short) == load:
            exact = wide.add(exact, short)
        else:
            rest += load
    return float(exact) + rest


def _add_up_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(start, LINES) for whole in batches for start in range(0, len(whole), LINES)):
        cells = pc.split_pattern(batch["text"], ",")
        first = cells.offsets.to_numpy().astype(np.int64)
        numbers = cell_numbers(cells.values)
        labels = batch["minutes"]
        slots = np.diff(labels.offsets.to_numpy())
        line = np.repeat(np.arange(len(batch)), slots)
        slot = np.arange(len(line)) - np.repeat(np.cumsum(slots) - slots, slots)
        at = first[line] + 1 + slot  # the first cell is the date
        load = np.where(at < first[line + 1], numbers[np.minimum(at, len(numbers) - 1)], np.nan)

        day = batch["day"].cast(pa.int32())
        minute = pc.fill_null(labels.flatten(), -1).to_numpy().astype(np.int64)
        minute[~day.is_valid().to_numpy(zero_copy_only=False)[line]] = -1
        hour = line * 25 + minute // 60 + 1  # the first of a line's 25 is for slots without a time
        hours = 25 * len(batch)
        readings = np.bincount(hour, minlength=hours)
        seen = np.flatnonzero(~np.isnan(load))
        hour_seen, load_seen = hour[seen], load[seen]
        with np.errstate(over="ignore"):
            units = np.rint(load_seen * UNITS)
        total = np.bincount(hour_seen, units, hours) / UNITS
        unsafe = np.bincount(hour_seen, np.where(units / UNITS == load_seen, np.abs(units), np.inf), hours) >= EXACT
        again = np.flatnonzero(unsafe[hour_seen])
        loads: dict[int, list[float]] = {}
        for h, x in zip(hour_seen[again].tolist(), load_seen[again].tolist()):
            loads.setdefault(h, []).append(x)
        for h, own in loads.items():
            total[h] = add_exactly(own)
        observed = np.bincount(hour_seen, minlength=hours)
        earliest, latest = np.full(hours, 1440), np.full(hours, -1)
        np.minimum.at(earliest, hour, minute)
        np.maximum.at(latest, hour, minute)

        found = np.flatnonzero(readings)
        row, untimed = found // 25, found % 25 == 0
        midnight = pc.fill_null(day, 0).to_numpy().astype(np.int64)[row] * 1440
        time = lambda minutes: pa.array((midnight + minutes) * MINUTE_US, pa.timestamp("us"), mask=untimed)
        yield pa.record_batch([
            batch["customer_id"].take(pa.array(row)), batch["reading_date"].take(pa.array(row)), time((found % 25 - 1) * 60),
            pa.array(readings[found]), pa.array(observed[found]), pa.array(total[found], mask=observed[found] == 0),
            time(earliest[found]), time(latest[found]),
        ], names=["customer_id", "reading_date", "timestamp_hour", "readings", "observed", "load_sum", "first_ts", "last_ts"])


def line_hours(winners: DataFrame, headers: DataFrame) -> DataFrame:
    """One row per station, date and hour: the readings of :func:`explode_readings` added up within each line.

    Slots without a valid time make one row with a null hour.  Loads are summed
    exactly, like :func:`loadpanel.operators.ingest.exact_sum` does, and hours
    have the type that ``date_trunc`` gives them.
    """
    joined = winners.join(headers.select("path", "minutes"), "path")
    return joined.select(
        "customer_id", "reading_date", ymd_date(F.col("reading_date")).alias("day"), "text", "minutes"
    ).mapInArrow(_add_up_lines, HOUR_SCHEMA).withColumn("timestamp_hour", F.col("timestamp_hour").cast("timestamp"))


def meter_hours(meter_lines: DataFrame) -> DataFrame:
    """Station-hours of the latest delivery of every station-day, without the quarter-hours in between."""
    lines = meter_lines.select("path", "delivered_at", "line_no", "text")
    return line_hours(latest_day_lines(day_lines(lines)), parse_headers(lines))


def read_meter_csv(spark, folder: str, pattern: str = "*.csv") -> DataFrame:
    """Read a folder of delivered wide meter CSV files into meter-line rows.

    Each file is read whole (``wholetext``; a meter file is one station's
    days, so it is small) and split into numbered lines, giving the
    ``path, delivered_at, line_no, text`` rows that :func:`meter_readings`
    parses.  ``delivered_at`` is the file's modification time.  Files are
    spread over tasks by Spark's file splitting, never collected.
    """
    raw = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
        .select(
            "value",
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("delivered_at"),
        )
    )
    lines = F.split(F.regexp_replace(F.col("value"), "\r\n?", "\n"), "\n")
    exploded = raw.select("path", "delivered_at", F.posexplode(lines).alias("pos", "text"))
    return exploded.select(
        "path", "delivered_at", (F.col("pos") + 1).cast("int").alias("line_no"), "text"
    ).filter(~((F.col("text") == "") & (F.col("line_no") > 2)))


def delivery_revisions(meter_lines: DataFrame) -> DataFrame:
    """How re-sent files changed each station-month between their first and their final delivery.

    A day's final delivery is the one that :func:`meter_readings` keeps; its
    first is the earliest (ties: smallest path).  Cells are paired by slot and
    counted as filled, changed or withdrawn.  One aggregate finds both
    deliveries of a day, and only days that were re-sent carry their text on.
    """
    lines = meter_lines.select("path", "delivered_at", "line_no", "text")
    days = day_lines(lines).withColumn("day", ymd_date(F.col("reading_date"))).where("customer_id is not null and day is not null")
    first = F.min(F.struct("delivered_at", "path", (-F.col("line_no")).alias("_line"), "text"))
    final = F.max(F.struct("delivered_at", "path", "line_no", "text"))
    sent = days.groupBy("customer_id", "day").agg(
        first.alias("first"), final.alias("final"), (F.min("path") != F.max("path")).alias("resent")
    )
    headers = parse_headers(lines).select("path", "n_labels")
    for side in ("first", "final"):
        own = headers.select(F.col("path").alias(f"{side}_path"), F.col("n_labels").alias(f"{side}_slots"))
        sent = sent.withColumns({
            f"{side}_path": F.col(f"{side}.path"), f"{side}_at": F.col(f"{side}.delivered_at"), f"{side}_text": F.when(F.col("resent"), F.col(f"{side}.text")),
        }).drop(side).join(own, f"{side}_path", "left")

    def numbers(side: str):
        cells = F.slice(F.split(F.col(f"{side}_text"), ","), 2, F.coalesce(F.col(f"{side}_slots"), F.lit(0)))
        return F.transform(F.coalesce(cells, F.array().cast("array<string>")), lambda cell: to_number(cell)).alias(side)

    pairs = sent.select("*", F.arrays_zip(numbers("first"), numbers("final")).alias("cells"))
    count = lambda test: F.sum(F.size(F.filter("cells", lambda c: test(c["first"], c["final"])))).cast("bigint")
    return pairs.groupBy("customer_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if("resent").alias("resent_days"),
        count(lambda a, b: a.isNull() & b.isNotNull()).alias("cells_filled"),
        count(lambda a, b: a != b).alias("cells_changed"),
        count(lambda a, b: a.isNotNull() & b.isNull()).alias("cells_withdrawn"),
        F.min("first_at").alias("first_delivered_at"),
        F.max("final_at").alias("final_delivered_at"),
    )
