"""Driver shifts: how busy each one was, and how many drivers each city and hour had."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions import city_key
from dabba.plans.landed import ORDER_STEPS_SQL, PLACEMENTS_SQL, placed, steps
from dabba.session import use_utc
from dabba.sources.tables import read_table

HOUR = 3_600_000_000
MINUTE = 60_000_000


def shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shifts that end after they start, one row per shift id, with their bounds in microseconds."""
    use_utc(spark)
    rows = read_table(spark, base_dir, "driver_shifts").where("ends_at > starts_at").dropDuplicates(["shift_id"])
    return rows.withColumns({"on": F.unix_micros("starts_at"), "off": F.unix_micros("ends_at")})


def covered_time(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``spans`` (``start``, ``end``) with ``fresh``: the part of each that no
    earlier span of the same ``keys`` covers. Their sum is the time covered."""
    before = Window.partitionBy(*keys).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    since = F.greatest("start", F.max("end").over(before))
    return spans.withColumn("fresh", F.greatest(F.col("end") - since, F.lit(0)))


def driver_utilisation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each shift during which its driver carried at least one order.

    An order is carried from its assignment to its delivery. Shifts and orders
    meet by driver and day, so a driver's whole history is never paired with
    itself; a pair that shares several days counts on the first.
    """
    on_shift = shifts(spark, base_dir)
    carried = steps(spark, base_dir, which=("assigned", "delivered"), fields=("driver_id",)).select(
        F.col("assigned.driver_id").alias("driver_id"),
        F.col("assigned.timestamp").alias("from"), F.col("delivered.timestamp").alias("to"),
    ).where(F.col("driver_id").isNotNull() & (F.col("to") > F.col("from")))

    def by_day(rows: DataFrame, start: str, end: str) -> DataFrame:
        return rows.withColumn("day", F.explode(F.sequence(F.to_date(start), F.to_date(end))))

    pairs = by_day(on_shift, "starts_at", "ends_at").join(by_day(carried, "from", "to"), ["driver_id", "day"]).where(
        (F.col("from") < F.col("ends_at")) & (F.col("to") > F.col("starts_at"))
        & (F.col("day") == F.to_date(F.greatest("from", "starts_at")))
    )
    spans = pairs.select(
        "shift_id", F.greatest("on", F.unix_micros("from")).alias("start"), F.least("off", F.unix_micros("to")).alias("end")
    )
    busy = covered_time(spans, ["shift_id"]).groupBy("shift_id").agg(F.count(F.lit(1)).alias("orders"), F.sum("fresh").alias("busy"))
    length, carrying = F.col("off") - F.col("on"), F.coalesce("busy", F.lit(0))
    return on_shift.join(busy, "shift_id", "left").select(
        "shift_id", "driver_id", "starts_at", "ends_at", (length / MINUTE).alias("shift_minutes"),
        F.coalesce("orders", F.lit(0)).alias("orders"), (carrying / MINUTE).alias("busy_minutes"),
        (carrying / length).alias("utilisation"),
    )


def driver_coverage_by_city_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders placed and drivers on shift in each city and clock hour.

    Time that several shifts of a driver cover in one city counts once.
    """
    orders = placed(spark, base_dir, ("city",)).groupBy("city_key", F.date_trunc("hour", "timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    last = F.timestamp_micros(F.col("off") - 1)
    hours = F.sequence(F.date_trunc("hour", "starts_at"), F.date_trunc("hour", last), F.expr("INTERVAL 1 HOUR"))
    spans = shifts(spark, base_dir).select(
        city_key(F.col("city")).alias("city_key"), "driver_id", "on", "off", F.explode(hours).alias("hour_start")
    ).withColumns({
        "start": F.greatest("on", F.unix_micros("hour_start")), "end": F.least("off", F.unix_micros("hour_start") + HOUR),
    })
    keys = ["city_key", "hour_start"]
    per_driver = covered_time(spans, [*keys, "driver_id"]).groupBy(*keys, "driver_id").agg(F.sum("fresh").alias("time"))
    drivers = per_driver.groupBy(*keys).agg(F.count(F.lit(1)).alias("drivers"), F.sum("time").alias("time"))
    # A union instead of a join: rows without a city meet in one group too.
    both = orders.unionByName(drivers, allowMissingColumns=True).groupBy(*keys).agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("orders", "drivers", "time"))
    )
    driver_hours = F.col("time") / HOUR
    return both.select(
        *keys, "orders", "drivers", driver_hours.alias("driver_hours"),
        F.when(F.col("time") > 0, F.col("orders") / driver_hours).alias("orders_per_driver_hour"),
    )


# --------------------------------------------------------------------------- DuckDB SQL of the same reports

SHIFTS_SQL = "SELECT DISTINCT ON (shift_id) * FROM driver_shifts WHERE ends_at > starts_at"

# Busy time: of each order's stretch, what no earlier one of the shift covers.
DRIVER_UTILISATION_SQL = f"""
WITH shifts AS ({SHIFTS_SQL}),
spans AS (
  SELECT s.shift_id, greatest(s.starts_at, o.assigned_at) AS a, least(s.ends_at, o.delivered_at) AS b
  FROM shifts s JOIN ({ORDER_STEPS_SQL}) o ON o.assigned_driver = s.driver_id
  WHERE o.delivered_at > o.assigned_at AND o.assigned_at < s.ends_at AND o.delivered_at > s.starts_at),
fresh AS (
  SELECT shift_id, greatest(0, epoch_us(b) - greatest(epoch_us(a), coalesce(max(epoch_us(b)) OVER (
    PARTITION BY shift_id ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS us FROM spans),
busy AS (SELECT shift_id, count(*) AS orders, sum(us) AS us FROM fresh GROUP BY shift_id)
SELECT shift_id, driver_id, starts_at, ends_at, (epoch_us(ends_at) - epoch_us(starts_at)) / 6e7 AS shift_minutes,
  coalesce(orders, 0) AS orders, coalesce(us, 0) / 6e7 AS busy_minutes,
  coalesce(us, 0) / (epoch_us(ends_at) - epoch_us(starts_at)) AS utilisation
FROM shifts LEFT JOIN busy USING (shift_id)
"""

# Driver time: of each shift's part of an hour, what no earlier shift of the driver there covers.
DRIVER_COVERAGE_BY_CITY_HOUR_SQL = f"""
WITH hours AS (
  SELECT nullif(lower(trim(city)), '') AS city_key, driver_id, epoch_us(starts_at) AS a, epoch_us(ends_at) AS b,
    unnest(range(epoch_us(starts_at) // {HOUR}, (epoch_us(ends_at) - 1) // {HOUR} + 1)) AS h
  FROM ({SHIFTS_SQL})),
spans AS (SELECT city_key, driver_id, h, greatest(a, h * {HOUR}) AS a, least(b, (h + 1) * {HOUR}) AS b FROM hours),
fresh AS (
  SELECT city_key, driver_id, h, greatest(0, b - greatest(a, coalesce(max(b) OVER (
    PARTITION BY city_key, driver_id, h ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))) AS us FROM spans),
parts AS (
  SELECT city_key, h, 0 AS orders, count(DISTINCT driver_id) AS drivers, sum(us) AS us FROM fresh GROUP BY ALL
  UNION ALL
  SELECT city_key, epoch_us("timestamp") // {HOUR}, count(*), 0, 0 FROM ({PLACEMENTS_SQL}) GROUP BY ALL)
SELECT city_key, make_timestamptz(h * {HOUR}) AS hour_start, sum(orders) AS orders, sum(drivers) AS drivers,
  sum(us) / {HOUR}.0 AS driver_hours, CASE WHEN sum(us) > 0 THEN sum(orders) / (sum(us) / {HOUR}.0) END AS orders_per_driver_hour
FROM parts GROUP BY city_key, h
"""
