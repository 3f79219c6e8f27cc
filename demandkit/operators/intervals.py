"""Point-in-time joins: many moments against versions that are each valid for a time.

Spark joins on a condition like ``valid_from <= t AND t < valid_to`` by comparing every moment of a key with every
version of it. Here versions are dealt into time buckets first, so the join has one more equality and compares only
what lies close together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bucket widths in hours, from one hour to 30 years. A version uses the narrowest width that it does not exceed, so it
#: lies in at most two buckets; longer and open-ended versions share one bucket for all time.
WIDTHS = tuple(8**k for k in range(7))
ALL_TIME = len(WIDTHS)

_HOUR = 3_600_000_000


def _micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), ts)


def _bucket(micros: Column, width: int) -> Column:
    """The start of the bucket that holds the moment."""
    return micros - F.pmod(micros, F.lit(width * _HOUR))


def join_valid_at(moments: DataFrame, versions: DataFrame, on: list[str], at: str, valid_from: str = "valid_from",
                  valid_to: str = "valid_to") -> DataFrame:
    """Each row of ``moments`` with every version of its key that was valid at its time ``at``.

    A version is valid from ``valid_from`` until just before ``valid_to``; a NULL end is open. Rows without a valid
    version are absent, as are those with a NULL key or time; repeated rows each find their versions. The result has
    the columns of ``moments``, then those of ``versions`` that aren't in ``on``; other columns must differ by name.

    The work grows with the moments, the versions and the matches, not with moments times versions of a key. A hot key
    is spread over its buckets, and adaptive execution splits a bucket that is still too large.
    """
    start, end = _micros(F.col(valid_from)), _micros(F.col(valid_to))
    width = F.when(end.isNull(), F.lit(ALL_TIME))
    for level, hours in enumerate(WIDTHS):
        width = width.when(end - start <= hours * _HOUR, F.lit(level))
    sides = F.lit(None).cast("array<long>")
    for level, hours in reversed(list(enumerate(WIDTHS))):
        touched = F.array_distinct(F.array(_bucket(start, hours), _bucket(end - 1, hours)))
        sides = F.when(F.col("_width") == level, touched).otherwise(sides)
    dealt = (
        versions.where(F.col(valid_to).isNull() | (F.col(valid_from) < F.col(valid_to)))
        .withColumn("_width", width.otherwise(F.lit(ALL_TIME)))
        .withColumn("_bucket", F.explode(F.coalesce(sides, F.array(F.lit(0).cast("long")))))
    )
    t = _micros(F.col(at))
    places = [F.struct(F.lit(level).alias("_width"), _bucket(t, hours).alias("_bucket")) for level, hours in enumerate(WIDTHS)]
    places.append(F.struct(F.lit(ALL_TIME).alias("_width"), F.lit(0).cast("long").alias("_bucket")))
    placed = moments.where(F.col(at).isNotNull()).select("*", F.inline(F.array(*places)))
    valid = (F.col(valid_from) <= F.col(at)) & (F.col(valid_to).isNull() | (F.col(at) < F.col(valid_to)))
    return placed.join(dealt, [*on, "_width", "_bucket"]).where(valid).select(
        *moments.columns, *[c for c in versions.columns if c not in on])
