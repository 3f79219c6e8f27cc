"""Point-in-time views of bookings: open bookings, booking curves, change-log replay.

A booking's state at a past day comes either from the booking row's own
times (booked, cancelled) or from replaying the change-data-capture log.
Per-lead results are built from intervals: each booking (or log version) is
live over a range of leads or snapshot days, rows are first aggregated by
that range and only then expanded, so the work grows with the distinct
ranges and the output, not with bookings x leads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandkit.functions.dates import DateLike, as_date, day_range, ts_lit
from demandkit.functions.numeric import ratio
from demandkit.operators.bookings import distinct_bookings


def open_bookings_as_of(bookings: DataFrame, snapshot: DateLike, cancelled_before_day: bool = True) -> DataFrame:
    """Non-fraud bookings open on a snapshot day.

    Made before the day ends, for a later service date, and not cancelled
    before the day began (a cancellation during the day still counts as
    open). With ``cancelled_before_day=False`` a cancellation any time up to
    the end of the day closes the booking.
    """
    d = as_date(snapshot)
    day_start, day_end = ts_lit(d), ts_lit(d + dt.timedelta(days=1))
    cutoff = day_start if cancelled_before_day else day_end
    b = bookings.select("booking_id", "item_id", "option_id", "service_ts", "booked_ts", "cancelled_ts", "qty",
                        "is_fraud").where(
        ~F.col("is_fraud") & (F.col("booked_ts") < day_end) & (F.col("service_ts") >= day_end)
        & (F.col("cancelled_ts").isNull() | (F.col("cancelled_ts") >= cutoff)))
    return distinct_bookings(b).drop("is_fraud")


def on_the_books(open_bookings: DataFrame) -> DataFrame:
    """Tickets and bookings on the books per item and future service date."""
    return open_bookings.groupBy("item_id", F.to_date("service_ts").alias("service_date")).agg(
        F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("n_bookings"))


def live_leads(max_lead: int, cancelled_col: str = "cancelled_ts", min_lead: int = 1) -> tuple[Column, Column]:
    """First and last lead (days before service) at which a booking is live; none if the first exceeds the last.

    A booking is live at lead n when it was booked on or before service - n
    and not cancelled on or before that date.
    """
    service = F.to_date("service_ts")
    cancel_lead = F.datediff(service, F.to_date(cancelled_col))
    first = F.greatest(F.lit(min_lead), F.coalesce(cancel_lead + 1, F.lit(min_lead)))
    return first, F.least(F.lit(max_lead), F.datediff(service, F.to_date("booked_ts")))


def booking_curve(bookings: DataFrame, max_lead: int = 30, cancelled_col: str = "cancelled_ts") -> DataFrame:
    """Tickets booked and not yet cancelled n days before service, per item and lead.

    Bookings are summed per (item, first lead, last lead) before the leads
    are expanded.
    """
    first, last = live_leads(max_lead, cancelled_col)
    ranges = bookings.select("item_id", first.alias("_lo"), last.alias("_hi"), "qty").where(F.col("_lo") <= F.col("_hi"))
    per_range = ranges.groupBy("item_id", "_lo", "_hi").agg(F.sum("qty").alias("_q"), F.count(F.lit(1)).alias("_n"))
    leads = per_range.select("item_id", "_q", "_n", F.explode(F.sequence("_lo", "_hi")).alias("lead"))
    return leads.groupBy("item_id", "lead").agg(F.sum("_q").alias("qty"))


def pickup_forecast(bookings: DataFrame, snapshot: DateLike, horizon: int = 30) -> DataFrame:
    """Final tickets of the ``horizon`` service days after a snapshot day, from what is on the books by then.

    Services up to the snapshot day show how tickets build up: their final
    tickets over those live n days before service scale the tickets on the
    books n days ahead. Each range of leads adds its tickets to the days it
    bears on, so past and coming services meet in one aggregate. Only items
    with tickets live at service in the past get rows.
    """
    day = F.lit(as_date(snapshot))
    first, last = live_leads(horizon, min_lead=0)
    ahead = F.greatest(F.datediff(F.to_date("service_ts"), day), F.lit(0))
    live = bookings.select("item_id", ahead.alias("_ahead"), first.alias("_lo"), last.alias("_hi"), F.coalesce("qty", F.lit(0)).alias("qty"))
    ranges = live.where("_lo <= _hi").groupBy("item_id", "_ahead", "_lo", "_hi").agg(F.sum("qty").alias("_q"))
    none, past, at_service = F.lit(0).cast("long"), F.col("_ahead") == 0, F.when(F.col("_lo") == 0, F.col("_q"))

    def tickets(n: Column) -> Column:
        here = F.when(n.between(F.col("_lo"), F.col("_hi")), F.col("_q")).otherwise(none)
        return F.struct(
            n.alias("days_before"), F.when(past, at_service).alias("final"), F.when(past, here).otherwise(none).alias("built"),
            F.when(past, none).otherwise(here).alias("on_books"), F.when(past, none).otherwise(F.coalesce(at_service, none)).alias("actual"))

    days = F.when(past, F.sequence(F.lit(1), F.lit(horizon))).otherwise(F.array("_ahead"))
    rows = ranges.select("item_id", F.explode(F.transform(days, tickets)).alias("_t")).select("item_id", "_t.*")
    sums = rows.groupBy("item_id", "days_before").agg(*[F.sum(c).alias(c) for c in ("final", "built", "on_books", "actual")])
    return sums.where("final IS NOT NULL").select(
        "item_id", F.date_add(day, F.col("days_before")).alias("service_date"), "days_before", "on_books",
        ratio(F.col("on_books") * F.col("final"), F.col("built")).alias("forecast"), "actual")


def earliest_request(requests: DataFrame) -> DataFrame:
    """The earliest cancellation request time per booking."""
    return requests.groupBy("booking_id").agg(F.min("cancelled_ts").alias("request_cancelled_ts"))


def with_items(rows: DataFrame, options: DataFrame) -> DataFrame:
    """Attach the option's item (NULL when unknown); meant for rows that are already reduced."""
    return rows.join(options.select("option_id", "item_id"), "option_id", "left")


def cdc_state_as_of(events: DataFrame, as_of_end: dt.datetime | DateLike, drop_deletes_first: bool = False) -> DataFrame:
    """The latest version of each booking captured before ``as_of_end``.

    Versions are ranked over each booking's whole history by capture time,
    then log position; a booking whose latest version is a delete is
    dropped. ``drop_deletes_first=True`` reproduces the older behaviour of
    discarding delete events before ranking, which revives deleted bookings.
    The latest version is found with ``max_by`` in one grouped aggregate
    (partial per task), not a window sort; repeated events don't change it.
    """
    end = ts_lit(as_of_end)
    e = events.where(F.col("change_ts") < end)
    if drop_deletes_first:
        e = e.where(F.col("operation") != "d")
    cols = ["option_id", "service_ts", "status", "cancelled_ts", "qty", "price", "is_fraud",
            "operation", "change_ts"]
    latest = e.groupBy("booking_id").agg(
        F.max_by(F.struct(*cols), F.struct("change_ts", "change_seq")).alias("_v"))
    out = latest.select("booking_id", "_v.*").withColumnRenamed("change_ts", "last_change_ts")
    return out.where(F.col("operation") != "d")


def version_days(events: DataFrame, event_time: Column) -> DataFrame:
    """Each log version with the snapshot days for which it is the booking's state.

    Versions are ordered by event time, then log position. Version i is the
    state on days ``[date(t_i), date(t_next) - 1]``; the last version stays
    the state from its day on (``to_day`` NULL). Of a repeated event only the
    last copy holds for any day.
    """
    w = Window.partitionBy("booking_id").orderBy("_t", "change_seq")
    e = events.withColumn("_t", event_time)
    e = e.withColumn("from_day", F.to_date("_t")).withColumn(
        "to_day", F.date_sub(F.to_date(F.lead("_t").over(w)), 1))
    return e.where(F.col("to_day").isNull() | (F.col("to_day") >= F.col("from_day")))


def booking_curve_from_cdc(events: DataFrame, options: DataFrame, service_start: DateLike, service_end: DateLike,
                           max_lead: int = 180) -> DataFrame:
    """Active tickets per (item, service date, days before) rebuilt from the change log.

    For each booking and snapshot day s the state is its latest event dated
    on or before s (event time = log time, else creation time). It counts
    when active, not a delete, with service date d in the range and
    ``1 <= d - s <= max_lead``. Each counted version adds its quantity on a
    range of snapshot days; ranges are turned into +/- changes, summed per
    (item, service date, day) and integrated by a running window, and only
    days with a live booking are expanded into output rows.
    """
    lo, hi = as_date(service_start), as_date(service_end)
    v = version_days(events, F.coalesce(F.col("log_ts"), F.col("created_ts")))
    d = F.to_date("service_ts")
    counted = v.where((F.col("operation") != "d") & (F.col("status") == "active")
                      & (d >= F.lit(lo)) & (d < F.lit(hi)))
    first = F.greatest(F.col("from_day"), F.date_sub(d, max_lead))
    last = F.least(F.coalesce(F.col("to_day"), F.date_sub(d, 1)), F.date_sub(d, 1))
    ranges = counted.select("option_id", d.alias("service_date"), first.alias("_a"), last.alias("_b"), "qty").where(
        F.col("_a") <= F.col("_b"))
    ranges = with_items(ranges.groupBy("option_id", "service_date", "_a", "_b").agg(
        F.sum("qty").alias("_q"), F.count(F.lit(1)).alias("_n")), options)
    steps = ranges.select(
        "item_id", "service_date",
        F.explode(F.array(
            F.struct(F.col("_a").alias("day"), F.col("_q").alias("dq"), F.col("_n").alias("dn")),
            F.struct(F.date_add("_b", 1).alias("day"), (-F.col("_q")).alias("dq"), (-F.col("_n")).alias("dn")),
        )).alias("s")).select("item_id", "service_date", "s.*")
    steps = steps.groupBy("item_id", "service_date", "day").agg(F.sum("dq").alias("dq"), F.sum("dn").alias("dn"))
    w = Window.partitionBy("item_id", "service_date").orderBy("day")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    level = steps.select(
        "item_id", "service_date", "day",
        F.sum("dq").over(run).alias("qty"), F.sum("dn").over(run).alias("live"),
        F.lead("day").over(w).alias("_next"))
    live = level.where(F.col("live") > 0)
    days = live.select("item_id", "service_date", "qty",
                       F.explode(F.sequence(F.col("day"), F.date_sub("_next", 1))).alias("snapshot_date"))
    return days.select(
        "item_id", "service_date", F.datediff("service_date", "snapshot_date").alias("days_before"),
        "snapshot_date", F.col("qty").cast("long").alias("active_qty"))


def audit_counts(rows: DataFrame, side: str, date_col: str = "service_ts") -> DataFrame:
    """Total, active, cancelled and fraud bookings per item and service date for one side."""
    active = F.col("cancelled_ts").isNull() & ~F.col("is_fraud")
    return rows.select(
        "item_id", F.to_date(date_col).alias("service_date"),
        F.lit(1).alias(f"{side}_total"),
        active.cast("int").alias(f"{side}_active"),
        F.col("cancelled_ts").isNotNull().cast("int").alias(f"{side}_cancelled"),
        F.col("is_fraud").cast("int").alias(f"{side}_fraud"),
    )


def as_of_audit(past: DataFrame, now: DataFrame) -> DataFrame:
    """Counts then and now per (item, service date), with two consistency checks.

    Both sides are stacked and counted in one aggregation (NULL items group
    together), so no outer join is needed.
    """
    names = ["total", "active", "cancelled", "fraud"]
    p = audit_counts(past, "past")
    n = audit_counts(now, "now")
    for c in names:
        p = p.withColumn(f"now_{c}", F.lit(0))
        n = n.withColumn(f"past_{c}", F.lit(0))
    both = p.unionByName(n)
    cols = [f"past_{c}" for c in names] + [f"now_{c}" for c in names]
    agg = both.groupBy("item_id", "service_date").agg(*[F.sum(c).cast("long").alias(c) for c in cols])
    return agg.withColumn("total_ok", F.col("past_total") <= F.col("now_total")).withColumn(
        "active_ok", F.col("past_active") >= F.col("now_active"))


def bookings_served_in(bookings: DataFrame, start: DateLike, end: DateLike) -> DataFrame:
    """Bookings (each once) whose service time falls in ``[start, end)``."""
    return distinct_bookings(bookings.where(day_range("service_ts", start, end)))
