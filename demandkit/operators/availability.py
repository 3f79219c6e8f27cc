"""Availability history: online intervals, lifetimes, option versions, slot capacity.

Interval tables are expanded only over the days they cover, after clipping
to the requested range. Dense day grids come from each key row exploding the
range's dates (the range length is a parameter, not data), and daily totals
are merged into that grid by one aggregation rather than a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.dates import DateLike, as_date, ts_lit
from demandkit.functions.numeric import round_half_up
from demandkit.operators.intervals import join_valid_at
from demandkit.operators.series import date_spine

DAY_SECONDS = 86_400


def status_intervals(log: DataFrame, as_of: DateLike | dt.datetime, key: str = "item_id",
                     flag: str = "is_online", ts: str = "update_ts", tie: str = "change_ts") -> DataFrame:
    """Compact an update log into intervals of constant flag.

    Updates with a NULL flag, or at or after ``as_of``, are ignored. Updates
    are ordered by time, then ``tie``, then false before true. The first
    update and every flag change open an interval that ends at the next
    opening; the last ends at ``as_of``.
    """
    end = ts_lit(as_of)
    rows = log.select(key, flag, ts, tie).where(F.col(flag).isNotNull() & (F.col(ts) < end))
    order = Window.partitionBy(key).orderBy(ts, tie, flag)
    prev = F.lag(flag).over(order)
    starts = rows.withColumn("_prev", prev).where(F.col("_prev").isNull() | (F.col("_prev") != F.col(flag)))
    order2 = Window.partitionBy(key).orderBy(ts, tie, flag)
    return starts.select(
        key,
        flag,
        F.lag(flag).over(order2).alias(f"prev_{flag}"),
        F.col(ts).alias("valid_from"),
        F.coalesce(F.lead(ts).over(order2), end).alias("valid_to"),
    )


def _days_covered(start: Column, end: Column, lo: dt.date, hi: dt.date) -> Column:
    """Dates of the days in ``[lo, hi]`` that ``[start, end)`` touches."""
    first = F.greatest(F.to_date(start), F.lit(lo))
    last = F.least(F.to_date(end - F.expr("INTERVAL 1 MICROSECOND")), F.lit(hi))
    return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))


def _overlap_micros(start: Column, end: Column, day: Column) -> Column:
    """Microseconds of ``[start, end)`` inside the day, never negative (exact integer)."""
    day_start = day.cast("timestamp_ntz")
    day_end = F.date_add(day, 1).cast("timestamp_ntz")
    diff = F.timestamp_diff("MICROSECOND", F.greatest(start, day_start), F.least(end, day_end))
    return F.greatest(F.lit(0).cast("long"), diff)


def _seconds(micros: Column) -> Column:
    return micros / F.lit(1_000_000.0)


def _day_fraction(micros: Column, scale: int, places: int) -> Column:
    """``scale * micros / one day`` rounded half up, computed in exact decimals."""
    exact = micros.cast("decimal(20,0)") * F.lit(scale).cast("decimal(5,0)") / F.lit(DAY_SECONDS * 1_000_000).cast(
        "decimal(12,0)")
    return F.round(exact, places).cast("double")


def interval_day_seconds(intervals: DataFrame, keys: list[str], start_col: str, end_col: str,
                         lo: DateLike, hi: DateLike) -> DataFrame:
    """Microseconds of each day in ``[lo, hi]`` covered by each interval (sparse).

    A NULL end is open. Only days an interval touches are produced.
    """
    lo, hi = as_date(lo), as_date(hi)
    open_end = F.coalesce(F.col(end_col), ts_lit(hi + dt.timedelta(days=1)))
    clipped = intervals.select(*keys, F.col(start_col).alias("_s"), open_end.alias("_e")).where(
        (F.col("_s") < ts_lit(hi + dt.timedelta(days=1))) & (F.col("_e") > ts_lit(lo)) & (F.col("_e") > F.col("_s")))
    days = clipped.select(*keys, "_s", "_e", F.explode(_days_covered(F.col("_s"), F.col("_e"), lo, hi)).alias("day"))
    return days.select(*keys, "day", _overlap_micros(F.col("_s"), F.col("_e"), F.col("day")).alias("micros"))


def _grid(keys_df: DataFrame, keys: list[str], lo: dt.date, hi: dt.date) -> DataFrame:
    return keys_df.select(*keys, F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("day"))


def daily_online_minutes(intervals: DataFrame, items: DataFrame, lo: DateLike, hi: DateLike,
                         key: str = "item_id") -> DataFrame:
    """Minutes online per item and day over ``[lo, hi]``, dense for every item in ``items``."""
    lo, hi = as_date(lo), as_date(hi)
    online = intervals.where(F.col("is_online"))
    secs = interval_day_seconds(online, [key], "valid_from", "valid_to", lo, hi)
    grid = _grid(items, [key], lo, hi).withColumn("micros", F.lit(0).cast("long"))
    total = secs.unionByName(grid).groupBy(key, "day").agg(F.sum("micros").alias("_m"))
    minutes = F.col("_m") / F.lit(60_000_000.0)
    return total.select(key, "day", minutes.alias("minutes"), _day_fraction(F.col("_m"), 1, 5).alias("share"))


def _lifetime_end(items: DataFrame) -> Column:
    closed = (~F.col("is_online")) & F.col("last_online_ts").isNotNull()
    return F.when(closed, F.col("last_online_ts"))


def active_calendar(items: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """1/0 per launched item and day: live from its first through its last online date.

    The last online date applies only to items offline now.
    """
    lo, hi = as_date(lo), as_date(hi)
    launched = items.where(F.col("first_online_ts").isNotNull()).select(
        "item_id", F.to_date("first_online_ts").alias("_a"), F.to_date(_lifetime_end(items)).alias("_b"))
    g = _grid(launched, ["item_id", "_a", "_b"], lo, hi)
    live = (F.col("day") >= F.col("_a")) & (F.col("_b").isNull() | (F.col("day") <= F.col("_b")))
    return g.select("item_id", "day", live.cast("int").alias("active"))


def daily_active_share(items: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Per day: live items, launched-ever items and the percent live.

    Each item contributes +1 on the day it goes live and -1 after its last
    day, so the work is one row per item plus one per day, not items x days;
    a running sum over the (range-bounded) days gives the counts.
    """
    lo, hi = as_date(lo), as_date(hi)
    launched = items.where(F.col("first_online_ts").isNotNull())
    a = F.greatest(F.to_date("first_online_ts"), F.lit(lo))
    b = F.to_date(_lifetime_end(launched))
    live_from = F.when(a <= F.coalesce(b, F.lit(hi)), a)
    live_until = F.when(live_from.isNotNull() & (b < F.lit(hi)), F.date_add(b, 1))
    ev = launched.select(
        F.explode(F.array(
            F.struct(F.lit(lo).alias("day"), F.lit(0).alias("d_live"), F.lit(1).alias("d_all")),
            F.struct(live_from.alias("day"), F.lit(1).alias("d_live"), F.lit(0).alias("d_all")),
            F.struct(live_until.alias("day"), F.lit(-1).alias("d_live"), F.lit(0).alias("d_all")),
        )).alias("e")
    ).select("e.*").where(F.col("day").isNotNull() & F.col("day").between(F.lit(lo), F.lit(hi)))
    spine = date_spine(ev.sparkSession, lo, hi, col="day").select("day", F.lit(0).alias("d_live"), F.lit(0).alias("d_all"))
    per_day = ev.unionByName(spine).groupBy("day").agg(F.sum("d_live").alias("dl"), F.sum("d_all").alias("da"))
    # One row per day of the range: a global running window over at most
    # (hi - lo + 1) rows.
    run = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = per_day.select("day", F.sum("dl").over(run).cast("long").alias("active_items"),
                         F.sum("da").over(run).cast("long").alias("all_items"))
    pct = round_half_up(F.try_divide(F.col("active_items") * 100.0, F.col("all_items")), 2)
    return out.withColumn("pct_active", pct)


def lifetime_daily_seconds(items: DataFrame, lo: DateLike, hi: DateLike) -> DataFrame:
    """Seconds of each day inside each launched item's lifetime, dense, and percent of the day."""
    lo, hi = as_date(lo), as_date(hi)
    launched = items.where(F.col("first_online_ts").isNotNull()).select(
        "item_id", F.col("first_online_ts").alias("_s"), _lifetime_end(items).alias("_e"))
    g = _grid(launched, ["item_id", "_s", "_e"], lo, hi)
    end = F.coalesce(F.col("_e"), F.date_add(F.col("day"), 1).cast("timestamp_ntz"))
    micros = _overlap_micros(F.col("_s"), end, F.col("day"))
    return g.select("item_id", "day", _seconds(micros).alias("seconds"), _day_fraction(micros, 100, 2).alias("pct"))


def scd2_daily_seconds(history: DataFrame, lo: DateLike, hi: DateLike, status: str = "active",
                       key: str = "option_id") -> DataFrame:
    """Seconds per key and day covered by versions with ``status`` (overlaps add up). Sparse."""
    versions = history.where(F.col("status") == status)
    secs = interval_day_seconds(versions, [key], "valid_from", "valid_to", lo, hi)
    total = secs.groupBy(key, "day").agg(F.sum("micros").alias("_m")).where(F.col("_m") > 0)
    return total.select(key, "day", _seconds(F.col("_m")).alias("seconds"), _day_fraction(F.col("_m"), 100, 2).alias("pct"))


def partial_availability(day_seconds: DataFrame) -> DataFrame:
    """Key-days whose rounded percent is strictly between 0 and 100."""
    return day_seconds.where((F.col("pct") > 0) & (F.col("pct") < 100))


SLOT_COLS = ["item_id", "option_id", "slot_ts", "is_available", "vacancies", "reserved_vacancies", "max_vacancies",
             "availability_type", "unavailable_reasons", "bookable_until", "valid_from"]


def _slot_day(slots: DataFrame, slot_date: DateLike) -> DataFrame:
    d = as_date(slot_date)
    return slots.where((F.col("slot_ts") >= ts_lit(d)) & (F.col("slot_ts") < ts_lit(d + dt.timedelta(days=1)))
                       & ~F.col("is_deletion"))


def capacity_as_of(slots: DataFrame, slot_date: DateLike, instant: dt.datetime | str) -> DataFrame:
    """Slot versions of one slot date valid at ``instant`` (NULL end is open), deletions excluded."""
    t = ts_lit(instant if isinstance(instant, dt.datetime) else dt.datetime.fromisoformat(str(instant)))
    s = _slot_day(slots, slot_date)
    return s.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))).select(*SLOT_COLS)


def capacity_during_day(slots: DataFrame, slot_date: DateLike, day: DateLike) -> DataFrame:
    """Slot versions of one slot date valid at any moment of ``day``."""
    d = as_date(day)
    s = _slot_day(slots, slot_date)
    start, end = ts_lit(d), ts_lit(d + dt.timedelta(days=1))
    return s.where((F.col("valid_from") < end) & (F.col("valid_to").isNull() | (F.col("valid_to") > start))).select(
        *SLOT_COLS)


def capacity_at(slots: DataFrame, probes: DataFrame, date_col: str = "service_date", at: str = "instant") -> DataFrame:
    """Slot versions of many items, service dates and past moments at once.

    ``probes`` has ``item_id``, a service date and a moment, and any columns of its own. Each probe is returned with
    every version that :func:`capacity_as_of` would give for its item, date and moment; probes without one are absent.
    """
    versions = slots.where(~F.col("is_deletion")).select(*SLOT_COLS, "valid_to", F.to_date("slot_ts").alias(date_col))
    return join_valid_at(probes, versions, ["item_id", date_col], at).drop("valid_to")


def capacity_when_booked(bookings: DataFrame, slots: DataFrame) -> DataFrame:
    """Free places of the booked item and day at the moment of each booking.

    Expects each booking once. ``places_left`` adds up the valid versions, 0 for slots that could not be booked; it is
    NULL, with 0 ``versions``, where the capacity at that moment is unknown.
    """
    booked = bookings.select("booking_id", "item_id", F.to_date("service_ts").alias("service_date"), "booked_ts")
    dates = slots.agg(F.to_date(F.min("slot_ts")).alias("lo"), F.to_date(F.max("slot_ts")).alias("hi"))
    # Most bookings are for days that no slot version describes: they skip the join.
    described = booked.where(F.col("service_date").between(dates.select("lo").scalar(), dates.select("hi").scalar()))
    free = F.when(F.col("is_available"), F.col("vacancies")).otherwise(0)
    known = capacity_at(slots, described, at="booked_ts").groupBy("booking_id").agg(
        F.count(F.lit(1)).alias("versions"), F.sum(free).alias("places_left"))
    return booked.join(known, "booking_id", "left").fillna(0, ["versions"])


def sold_out_time(slots: DataFrame, days: int = 30) -> DataFrame:
    """How long each item and service date was sold out in the ``days`` before the date.

    Capacity is known while any version of the day's slots is valid, and the day is sold out while it is known but no
    valid version can be booked. Time under several versions counts once. Days without known capacity are absent.
    """
    day = F.to_date("slot_ts")
    closes = day.cast("timestamp_ntz")
    opens = F.date_sub(day, days).cast("timestamp_ntz")
    bookable = F.coalesce(F.col("is_available") & (F.col("vacancies") > 0), F.lit(False)).cast("int")
    versions = slots.where(~F.col("is_deletion")).select(
        "item_id", day.alias("service_date"), bookable.alias("free"),
        F.greatest("valid_from", opens).alias("start"), F.least("valid_to", closes).alias("end"),
    ).where("start < end")
    edges = versions.select("item_id", "service_date", F.inline(F.array(
        F.struct(F.col("start").alias("ts"), F.lit(1).alias("known"), F.col("free")),
        F.struct(F.col("end").alias("ts"), F.lit(-1).alias("known"), (-F.col("free")).alias("free")))))
    steps = edges.groupBy("item_id", "service_date", "ts").agg(F.sum("known").alias("known"), F.sum("free").alias("free"))
    # A window holds the changes of one item's slots on one day.
    by_time = Window.partitionBy("item_id", "service_date").orderBy("ts")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    states = steps.select(
        "item_id", "service_date", "ts", (F.sum("known").over(so_far) > 0).alias("is_known"),
        (F.sum("free").over(so_far) > 0).alias("is_free"), F.timestamp_diff("MICROSECOND", F.col("ts"), F.lead("ts").over(by_time)).alias("micros"),
    ).where("is_known")
    minutes = F.col("micros") / F.lit(60_000_000.0)
    return states.groupBy("item_id", "service_date").agg(
        F.sum(minutes).alias("known_minutes"), F.sum(F.when(F.col("is_free"), 0.0).otherwise(minutes)).alias("sold_out_minutes"),
        F.min(F.when(~F.col("is_free"), F.col("ts"))).alias("first_sold_out_ts"))


def places_left(slots: DataFrame, first_date: DateLike, instant: dt.datetime) -> DataFrame:
    """Free places per item and service date from ``first_date`` on, as known at ``instant``.

    Slots that can't be booked count with 0 places; deleted slots don't count.
    """
    t = ts_lit(instant)
    valid = slots.where((F.col("slot_ts") >= ts_lit(first_date)) & ~F.col("is_deletion") & (F.col("valid_from") <= t)
                        & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    free = F.when(F.col("is_available"), F.col("vacancies")).otherwise(0)
    return valid.groupBy("item_id", F.to_date("slot_ts").alias("service_date")).agg(F.sum(free).alias("places_left"))


def mask_offline_days(series: DataFrame, log: DataFrame, as_of: DateLike, date_col: str = "service_date") -> DataFrame:
    """Add ``online_minutes`` and ``target`` to a dense daily series up to ``as_of``.

    The target is NULL on days without sales on which the item was never
    online, and the quantity otherwise. Items without a status log have NULL
    minutes and keep every day.
    """
    last = as_date(as_of) - dt.timedelta(days=1)
    online = interval_day_seconds(status_intervals(log, as_of).where("is_online"), ["item_id"], "valid_from", "valid_to", "1970-01-01", last)
    minutes = online.groupBy("item_id", F.col("day").alias(date_col)).agg((F.sum("micros") / F.lit(60_000_000.0)).alias("_m"))
    logged = log.select("item_id").distinct().withColumn("_logged", F.lit(0.0))
    # There is a row of minutes per item and day, far more than the small log makes Spark expect: both sides are sorted
    # and merged, so the minutes are never collected for a broadcast.
    rows = series.where(F.col(date_col) <= F.lit(last)).join(minutes.hint("merge"), ["item_id", date_col], "left").join(
        logged, "item_id", "left")
    rows = rows.withColumn("online_minutes", F.coalesce("_m", "_logged"))
    closed = (F.col("qty") == 0) & F.coalesce(F.col("online_minutes") == 0, F.lit(False))
    return rows.select("item_id", date_col, "qty", "online_minutes", F.when(~closed, F.col("qty")).alias("target"))
