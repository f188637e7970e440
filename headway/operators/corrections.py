"""Correct predicted delays by how the feed's predictions for other trips have turned out.

The feed predicts that a vehicle's delay changes on its way: a late one catches up, an early one
waits. What comes true of that is learned as one number, the share of the gap between a vehicle's
delay at its next stop and the delay predicted further on that is still there in the end.

What was learned is kept as evidence: small daily totals by minute and group of trips, which add up.
A prediction is corrected by the evidence that was known in its own minute, from trips of other groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway import schemas
from headway.operators.predictions import TRIP_AND_STOP, TRIP_IN_SNAPSHOT, served_predictions, timed

TRIP_GROUPS = 10
STEP_SEC = 60
# Shares are told apart in tenths. The evidence for each is the sum of the gaps that it explains.
SHARES = [name for name in schemas.EVIDENCE.fieldNames() if name.startswith("gap_sec_")]


def trip_group(trip_id: str = "trip_id") -> Column:
    return F.pmod(F.xxhash64(trip_id), F.lit(TRIP_GROUPS)).cast("int")


def with_gap(silver: DataFrame) -> DataFrame:
    """Add ``gap_sec``: the delay predicted for the trip's next stop in the same snapshot, less the row's own."""
    place = F.struct(F.col("stop_sequence").isNull(), "stop_sequence", "stop_id")
    next_delay = F.min_by("delay_sec", place).over(Window.partitionBy(*TRIP_IN_SNAPSHOT))
    return timed(silver, "trip_id", "stop_id").withColumn("gap_sec", next_delay.cast("bigint") - F.col("delay_sec"))


def outcomes(silver: DataFrame) -> DataFrame:
    """Predictions with the delay that came true (``outcome_sec``) and when that was known (``known_at``).

    A stop counts as served once the next snapshot no longer has it, so nothing here depends on what came later.
    """
    rows = with_gap(silver)
    snapshots = rows.select("service_date", "feed_timestamp").distinct().withColumn(
        "next_snapshot", F.lead("feed_timestamp").over(Window.partitionBy("service_date").orderBy("feed_timestamp")))
    stop = Window.partitionBy(*TRIP_AND_STOP).orderBy("feed_timestamp")
    gone = F.coalesce(F.lead("feed_timestamp").over(stop) > F.col("next_snapshot"), F.col("next_snapshot").isNotNull())
    served = F.when(F.col("gone"), F.struct(F.col("next_snapshot").alias("known_at"),
                                            F.col("delay_sec").alias("outcome_sec")))
    onward = stop.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return (rows.join(snapshots, ["service_date", "feed_timestamp"]).withColumn("gone", gone)
            .withColumn("served", F.first(served, ignorenulls=True).over(onward))
            .where(~F.col("gone") & F.col("served").isNotNull())
            .select("service_date", "trip_id", "feed_timestamp", "delay_sec", "gap_sec", "served.*"))


def evidence(silver: DataFrame) -> DataFrame:
    """What silver teaches: per date, minute and group of trips, the gaps by the share of them that stayed."""
    known_from = F.ceil(F.col("known_at") / STEP_SEC) * STEP_SEC
    stayed = (F.col("outcome_sec").cast("bigint") - F.col("delay_sec")) / F.col("gap_sec")
    tenth = F.round(10 * F.greatest(F.lit(0.0), F.least(F.lit(1.0), stayed)))
    return (outcomes(silver).where("gap_sec <> 0").withColumn("tenth", tenth)
            .groupBy("service_date", known_from.cast("bigint").alias("known_from"), trip_group().alias("trip_group"))
            .agg(*[F.sum(F.when(F.col("tenth") == k, F.abs("gap_sec")).otherwise(0)).alias(name)
                   for k, name in enumerate(SHARES)]))


def shares(known: DataFrame) -> DataFrame:
    """The share to expect from each minute of the evidence on, for each group of trips from all others.

    It is the median by size of gap, which keeps the sum of the errors smallest.
    """
    others = F.array_remove(F.sequence(F.lit(0), F.lit(TRIP_GROUPS - 1)), F.col("trip_group"))
    so_far = Window.partitionBy("trip_group").orderBy("known_from")
    sums = (known.withColumn("trip_group", F.explode(others)).groupBy("trip_group", "known_from")
            .agg(*[F.sum(name).alias(name) for name in SHARES])
            .select("trip_group", "known_from", *[F.sum(name).over(so_far).alias(name) for name in SHARES]))
    upto = [sum(map(F.col, SHARES[1:k + 1]), F.col(SHARES[0])) for k in range(len(SHARES))]
    median = F.coalesce(*[F.when(2 * total >= upto[-1], F.lit(k / 10)) for k, total in enumerate(upto)])
    return sums.select("trip_group", "known_from", median.alias("share"))


def corrected_delays(silver: DataFrame, known: DataFrame) -> DataFrame:
    """Each prediction for a stop that was served later, with the actual delay and the corrected one.

    ``known`` is stored ``evidence``, of any days. Without earlier evidence a prediction stays as it is.
    ``silver`` is read more than once and should be a stored table.
    """
    minute = (F.col("feed_timestamp") - F.pmod("feed_timestamp", F.lit(STEP_SEC))).alias("known_from")
    asked = timed(silver, "trip_id", "stop_id").select(trip_group().alias("trip_group"), minute).distinct()
    latest = F.last("share", ignorenulls=True).over(Window.partitionBy("trip_group").orderBy("known_from"))
    by_minute = (asked.join(shares(known), ["trip_group", "known_from"], "full")
                 .select("trip_group", "known_from", latest.alias("share")))
    rows = served_predictions(with_gap(silver)).select("*", trip_group().alias("trip_group"), minute)
    corrected = F.col("delay_sec") + F.coalesce("share", F.lit(0.0)) * F.col("gap_sec")
    return rows.join(by_minute, ["trip_group", "known_from"], "left").select(
        *TRIP_AND_STOP, "feed_timestamp", "route_id", "delay_sec", F.col("final_delay").alias("actual_delay_sec"),
        corrected.alias("corrected_delay_sec"))
