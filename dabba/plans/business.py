"""Business reports over the landed event table: revenue, restaurants,
payments, dishes, funnel, delivery times, drivers, ratings and customers.

Every report starts from the deduplicated events and, where it needs an
order's steps, from one aggregation per order that picks the earliest event
of each type (``order_steps``). Group-level results then come from ordinary
aggregations; windows only run over already-aggregated rows (restaurants of a
city, days of a city), never over raw events.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.functions import city_key, is_blank, upper_trim
from dabba.operators.dedupe import PLACEMENT_KEYS, placements
from dabba.operators.quantiles import exact_quantiles
from dabba.plans.landed import (
    EVENTS_SQL,
    ORDER_STEPS_SQL,
    PLACEMENTS_SQL,
    events,
    minutes_between,
    placed,
    quantile_sql,
    steps,
    valid_rating,
)


def _decimal(x):
    return x.cast("decimal(38,9)")


# --------------------------------------------------------------------------- revenue


def revenue_by_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily orders, order value and paid value per city."""
    st = steps(spark, base_dir, which=("placed", "paid"), fields=("city", "price", "amount")).where(F.col("placed").isNotNull())
    return (
        st.select(
            city_key(F.col("placed.city")).alias("city_key"),
            F.to_date("placed.timestamp").alias("day"),
            F.col("placed.price").alias("price"),
            F.col("paid.amount").alias("amount"),
        )
        .groupBy("city_key", "day")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price").alias("gross"),
            F.sum("amount").alias("paid"),
            F.avg("price").alias("avg_price"),
        )
    )


def revenue_by_restaurant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per restaurant: orders, order value, paid orders and average valid rating."""
    st = steps(spark, base_dir, which=("placed", "paid", "rated"), fields=("restaurant_id", "price", "rating")).where(F.col("placed").isNotNull())
    rating = F.when(valid_rating(F.col("rated.rating")), F.col("rated.rating"))
    return st.groupBy(F.col("placed.restaurant_id").alias("restaurant_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("placed.price").alias("gross"),
        F.count("paid").alias("paid_orders"),
        F.avg(rating).alias("avg_rating"),
        F.count(rating).alias("rated_orders"),
    )


def top_restaurants_by_city(spark: SparkSession, base_dir: str, top: int = 5) -> DataFrame:
    """The ``top`` restaurants by orders in each city, with their order value."""
    per = (
        placed(spark, base_dir, ("city", "restaurant_id", "price"))
        .where(F.col("restaurant_id").isNotNull())
        .groupBy("city_key", "restaurant_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("price").alias("gross"))
    )
    w = Window.partitionBy("city_key").orderBy(F.desc("orders"), F.desc_nulls_last("gross"), F.asc("restaurant_id"))
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("city_key", "rank", "restaurant_id", "orders", "gross")
    )


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's payment against its placed price: matched, mismatched,
    missing, orphan, repeated or unverifiable."""
    st = steps(spark, base_dir, counts=True, which=("placed", "paid"), fields=("price", "amount")).where(
        F.col("placed").isNotNull() | F.col("paid").isNotNull()
    )
    price, paid = F.col("placed.price"), F.col("paid.amount")
    payments = F.col("paid_events")
    status = (
        F.when(F.col("placed").isNull(), "orphan_payment")
        .when(payments == 0, "missing_payment")
        .when(payments > 1, "repeated_payment")
        .when(price.isNull() | paid.isNull(), "unverifiable")
        .when(F.abs(_decimal(paid) - _decimal(price)) >= F.lit(0.005), "amount_mismatch")
        .otherwise("matched")
    )
    return st.select(
        "order_id",
        price.alias("price"),
        paid.alias("paid_amount"),
        payments.alias("payments"),
        (paid - price).alias("difference"),
        status.alias("status"),
    )


def payment_method_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of payments and paid value by payment method within each city."""
    ev = events(spark, base_dir, ["event_type", "order_id", "payment_method", "amount", "city", *PLACEMENT_KEYS])
    pays = ev.where(F.col("event_type") == "payment_done").select("order_id", "payment_method", "amount")
    cities = placements(ev, ["city"]).select("order_id", city_key(F.col("city")).alias("city_key"))
    per = (
        pays.join(cities, "order_id", "left")
        .groupBy("city_key", upper_trim(F.col("payment_method")).alias("method"))
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").alias("amount"))
    )
    # The window runs over (city, method) rows: a handful per city.
    w = Window.partitionBy("city_key")
    return per.withColumn("share", F.col("payments") / F.sum("payments").over(w))


# --------------------------------------------------------------------------- dishes


def _dish_entries(spark: SparkSession, base_dir: str, with_user: bool = False) -> DataFrame:
    """(order_id, dish) for every dish entry of every placement, trimmed;
    with ``with_user`` also the placement's user id."""
    p = placed(spark, base_dir, ("items", "user_id") if with_user else ("items",)).where(F.col("items").isNotNull())
    carried = ["order_id", "user_id"] if with_user else ["order_id"]
    return (
        p.select(*carried, F.explode("items").alias("dish"))
        .where(F.col("dish").isNotNull())
        .select(*carried, F.regexp_replace("dish", r"^\s+|\s+$", "").alias("dish"))
    )


def dish_popularity(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each dish is ordered, and in how many orders."""
    per_order = _dish_entries(spark, base_dir).groupBy("order_id", "dish").agg(F.count(F.lit(1)).alias("n"))
    return per_order.groupBy("dish").agg(F.sum("n").alias("quantity"), F.count(F.lit(1)).alias("orders"))


PAIR_BLOCK = 64


def _pairs_in_blocks(d, lo_i, hi_i, lo_j, hi_j):
    """Pairs (d[i], d[j]) with i < j, i in [lo_i, hi_i], j in [lo_j, hi_j] (1-based)."""
    rows = F.sequence(lo_i, F.greatest(hi_i, lo_i))
    return F.flatten(
        F.transform(
            rows,
            lambda i: F.transform(
                F.filter(F.sequence(lo_j, F.greatest(hi_j, lo_j)), lambda j: (j > i) & (j <= hi_j) & (i <= hi_i)),
                lambda j: F.struct(F.element_at(d, i).alias("dish_a"), F.element_at(d, j).alias("dish_b")),
            ),
        )
    )


def dish_pairs(spark: SparkSession, base_dir: str, block: int = PAIR_BLOCK) -> DataFrame:
    """Orders in which two different dishes are ordered together.

    Pairs are generated inside each order's own sorted distinct dish list (a
    row-level generator, no join), and counts are combined map-side before
    the shuffle. An order with more than ``block`` distinct dishes is cut into
    ``block`` x ``block`` tiles of its pair space, shuffled apart, so a huge
    order spreads over many tasks instead of generating all its pairs in one.
    """
    entries = _dish_entries(spark, base_dir)
    sets = entries.groupBy("order_id").agg(F.array_sort(F.collect_set("dish")).alias("d"))
    # Read twice (pairs and the order total): keep it on disk.
    with_dish = sets.where(F.size("d") >= 1).persist(StorageLevel.DISK_ONLY)
    n = F.size("d")
    small = with_dish.where((n >= 2) & (n <= block)).select(
        F.explode(_pairs_in_blocks(F.col("d"), F.lit(1), n, F.lit(1), n)).alias("p")
    )
    tiles = F.expr(f"sequence(0, cast(ceil(size(d) / {block}) as int) - 1)")
    big = (
        with_dish.where(n > block)
        .select("order_id", "d", F.explode(tiles).alias("bi"))
        .select("order_id", "d", "bi", F.explode(F.expr(f"sequence(bi, cast(ceil(size(d) / {block}) as int) - 1)")).alias("bj"))
        .repartition("order_id", "bi", "bj")
    )
    lo_i, lo_j = F.col("bi") * block + 1, F.col("bj") * block + 1
    big_pairs = big.select(
        F.explode(_pairs_in_blocks(F.col("d"), lo_i, F.least(lo_i + block - 1, n), lo_j, F.least(lo_j + block - 1, n))).alias("p")
    )
    total = with_dish.select(F.count(F.lit(1))).scalar()
    counted = (
        small.unionByName(big_pairs)
        .groupBy(F.col("p.dish_a").alias("dish_a"), F.col("p.dish_b").alias("dish_b"))
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return counted.select("dish_a", "dish_b", "orders", (F.col("orders") / total).alias("support"))


# --------------------------------------------------------------------------- funnel and latency


def funnel_by_city_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily order funnel per city: placed orders that were paid, assigned,
    delivered, rated or cancelled."""
    st = steps(spark, base_dir, fields=("city",)).where(F.col("placed").isNotNull())
    return st.groupBy(
        city_key(F.col("placed.city")).alias("city_key"), F.to_date("placed.timestamp").alias("day")
    ).agg(
        F.count(F.lit(1)).alias("placed"),
        F.count("paid").alias("paid"),
        F.count("assigned").alias("assigned"),
        F.count("delivered").alias("delivered"),
        F.count("rated").alias("rated"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
    )


TRANSITIONS = (
    ("placed_paid", "placed", "paid"),
    ("paid_assigned", "paid", "assigned"),
    ("assigned_delivered", "assigned", "delivered"),
    ("placed_delivered", "placed", "delivered"),
    ("delivered_rated", "delivered", "rated"),
)


def step_latency_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds between lifecycle steps per city: mean, median, 90th percentile, max."""
    st = steps(spark, base_dir, fields=("city",))
    gaps = F.array(
        *[
            F.struct(
                F.lit(name).alias("transition"),
                (F.unix_micros(F.col(f"{b}.timestamp")) - F.unix_micros(F.col(f"{a}.timestamp"))).alias("_us"),
            )
            for name, a, b in TRANSITIONS
        ]
    )
    vals = (
        st.select(city_key(F.col("placed.city")).alias("city_key"), F.inline(gaps))
        .where(F.col("_us").isNotNull())
        .select("city_key", "transition", (F.col("_us") / F.lit(1_000_000.0)).alias("seconds"))
    )
    q = exact_quantiles(
        vals,
        ["city_key", "transition"],
        "seconds",
        {"p50_seconds": 0.5, "p90_seconds": 0.9},
        aggregates={"mean_seconds": F.avg("seconds"), "max_seconds": F.max("seconds")},
    )
    return q.select(
        "city_key", "transition", F.col("n").alias("orders"), "mean_seconds", "p50_seconds", "p90_seconds", "max_seconds"
    )


def rolling_revenue_7d(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day trailing orders and order value per city, for each day with orders."""
    daily = placed(spark, base_dir, ("city", "price")).groupBy("city_key", "day").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("price").alias("gross")
    )
    # The window runs over one row per city and day.
    w = Window.partitionBy("city_key").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return daily.select(
        "city_key", "day", F.sum("orders").over(w).alias("orders_7d"), F.sum("gross").over(w).alias("gross_7d")
    )


def hourly_order_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, order value and customers per city in each clock hour."""
    return (
        placed(spark, base_dir, ("city", "price", "user_id"))
        .groupBy("city_key", F.date_trunc("hour", "timestamp").alias("hour_start"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("price").alias("gross"),
            F.count_distinct("user_id").alias("customers"),
        )
    )


# --------------------------------------------------------------------------- delivery and drivers


def _deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    st = steps(spark, base_dir, which=("placed", "delivered"), fields=("city", "restaurant_id", "driver_id")).where(
        F.col("placed").isNotNull() & F.col("delivered").isNotNull()
    )
    return st.select(
        "order_id",
        city_key(F.col("placed.city")).alias("city_key"),
        F.col("placed.restaurant_id").alias("restaurant_id"),
        F.col("delivered.driver_id").alias("driver_id"),
        F.col("placed.timestamp").alias("placed_at"),
        F.col("delivered.timestamp").alias("delivered_at"),
        minutes_between(F.col("delivered.timestamp"), F.col("placed.timestamp")).alias("minutes"),
    )


def delivery_duration_stats(spark: SparkSession, base_dir: str, sla_minutes: float = 45.0) -> DataFrame:
    """Placement-to-delivery minutes per city: count, mean, median, 90th and
    99th percentile and the share over the SLA."""
    d = _deliveries(spark, base_dir)
    q = exact_quantiles(
        d,
        ["city_key"],
        "minutes",
        {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99},
        aggregates={
            "mean_minutes": F.avg("minutes"),
            "over_45_share": F.avg((F.col("minutes") > F.lit(sla_minutes)).cast("double")),
        },
    )
    return q.select(
        "city_key", F.col("n").alias("orders"), "mean_minutes", "p50_minutes", "p90_minutes", "p99_minutes", "over_45_share"
    )


def delivery_sla_breaches(spark: SparkSession, base_dir: str, sla_minutes: float = 45.0) -> DataFrame:
    """Orders delivered more than ``sla_minutes`` after placement."""
    d = _deliveries(spark, base_dir)
    return d.where(F.col("minutes") > F.lit(sla_minutes)).select(
        "order_id", "city_key", "restaurant_id", "driver_id", "placed_at", "delivered_at", "minutes"
    )


def _driver_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    st = steps(spark, base_dir, which=("placed", "assigned", "delivered", "rated"), fields=("city", "driver_id", "rating")).where(
        F.col("delivered.driver_id").isNotNull()
    )
    return st.select(
        F.col("delivered.driver_id").alias("driver_id"),
        city_key(F.col("placed.city")).alias("city_key"),
        F.col("delivered.timestamp").alias("delivered_at"),
        minutes_between(F.col("delivered.timestamp"), F.col("assigned.timestamp")).alias("minutes"),
        F.when(valid_rating(F.col("rated.rating")), F.col("rated.rating")).alias("rating"),
    )


def driver_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per driver: deliveries, assignment-to-delivery minutes and ratings."""
    return _driver_deliveries(spark, base_dir).groupBy("driver_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.avg("minutes").alias("mean_minutes"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("avg_rating"),
        F.min("delivered_at").alias("first_delivery"),
        F.max("delivered_at").alias("last_delivery"),
    )


def driver_rank_by_city(spark: SparkSession, base_dir: str, min_rated: int = 5) -> DataFrame:
    """Drivers ranked within each city by the average rating of their
    deliveries, among drivers with at least ``min_rated`` rated deliveries."""
    per = (
        _driver_deliveries(spark, base_dir)
        .groupBy("city_key", "driver_id")
        .agg(F.count("rating").alias("rated"), F.avg("rating").alias("avg_rating"))
        .where(F.col("rated") >= min_rated)
    )
    w = Window.partitionBy("city_key").orderBy(F.desc("avg_rating"), F.desc("rated"), F.asc("driver_id"))
    return per.select("city_key", F.row_number().over(w).alias("rank"), "driver_id", "rated", "avg_rating")


def driver_peak_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most orders each driver carried at once, and when that first happened.

    An order is carried over ``[assigned, delivered)``. The sweep adds +1 at
    each start and -1 at each end (ends first at equal instants). To keep a
    busy driver from landing in one task, the sweep is split by UTC day: each
    day's starting level comes from the per-day totals of earlier days, and the
    running count within a day is computed per (driver, day).
    """
    st = steps(spark, base_dir, which=("assigned", "delivered"), fields=("driver_id",))
    iv = st.where(
        F.col("assigned.driver_id").isNotNull()
        & F.col("delivered").isNotNull()
        & (F.col("delivered.timestamp") > F.col("assigned.timestamp"))
    ).select(
        F.col("assigned.driver_id").alias("driver_id"),
        F.col("assigned.timestamp").alias("start"),
        F.col("delivered.timestamp").alias("end"),
    )
    points = iv.select(
        "driver_id",
        F.explode(F.array(F.struct(F.col("start").alias("t"), F.lit(1).alias("d")), F.struct(F.col("end").alias("t"), F.lit(-1).alias("d")))).alias("p"),
    ).select("driver_id", "p.t", "p.d")
    instants = points.groupBy("driver_id", "t").agg(
        F.sum("d").alias("net"), F.count_if(F.col("d") > 0).alias("starts")
    ).withColumn("day", F.to_date("t"))
    daily = instants.groupBy("driver_id", "day").agg(F.sum("net").alias("day_net"))
    before = Window.partitionBy("driver_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = daily.select("driver_id", "day", F.coalesce(F.sum("day_net").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("driver_id", "day").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = instants.join(offsets, ["driver_id", "day"]).select(
        "driver_id", "t", "starts", (F.col("offset") + F.sum("net").over(within)).alias("level")
    )
    return (
        levels.where(F.col("starts") > 0)
        .groupBy("driver_id")
        .agg(
            F.max("level").cast("int").alias("peak"),
            F.min_by("t", F.struct(-F.col("level"), F.col("t"))).alias("peak_at"),
        )
    )


# --------------------------------------------------------------------------- ratings


def restaurant_rating_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per restaurant: valid ratings, average, share of low ratings, invalid ratings."""
    st = steps(spark, base_dir, which=("placed", "rated"), fields=("restaurant_id", "rating")).where(
        F.col("placed.restaurant_id").isNotNull() & F.col("rated").isNotNull()
    )
    r = F.col("rated.rating")
    valid = F.when(valid_rating(r), r)
    rated = F.count(valid)
    return st.groupBy(F.col("placed.restaurant_id").alias("restaurant_id")).agg(
        rated.alias("rated"),
        F.avg(valid).alias("avg_rating"),
        (F.count_if(valid <= 2) / F.when(rated > 0, rated)).alias("low_share"),
        F.count_if(~F.coalesce(valid_rating(r), F.lit(False))).alias("invalid"),
    )


def rating_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How ratings are distributed per city, out-of-range values included."""
    ev = events(spark, base_dir, ["event_type", "order_id", "rating", "city", *PLACEMENT_KEYS])
    ratings = ev.where(F.col("event_type") == "rating_given").select("order_id", "rating")
    cities = placements(ev, ["city"]).select("order_id", city_key(F.col("city")).alias("city_key"))
    per = ratings.join(cities, "order_id", "left").groupBy("city_key", "rating").agg(F.count(F.lit(1)).alias("ratings"))
    w = Window.partitionBy("city_key")
    return per.withColumn("share", F.col("ratings") / F.sum("ratings").over(w))


# --------------------------------------------------------------------------- customers


def _customer_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    st = steps(spark, base_dir, which=("placed", "rated"), fields=("user_id", "restaurant_id", "price", "rating")).where(F.col("placed").isNotNull())
    return st.select(
        F.col("placed.user_id").alias("user_id"),
        F.col("placed.timestamp").alias("placed_at"),
        F.col("placed.restaurant_id").alias("restaurant_id"),
        F.col("placed.price").alias("price"),
        F.when(valid_rating(F.col("rated.rating")), F.col("rated.rating")).alias("rating"),
    )


def customer_lifetime_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: orders, spend, first and last order, restaurants used,
    average rating and days since their last order."""
    # Read twice (the latest day and the per-customer totals): keep it on disk.
    orders = _customer_orders(spark, base_dir).persist(StorageLevel.DISK_ONLY)
    latest_day = orders.select(F.max(F.to_date("placed_at"))).scalar()
    per = orders.where(~is_blank(F.col("user_id"))).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price").alias("gross"),
        F.min("placed_at").alias("first_order"),
        F.max("placed_at").alias("last_order"),
        F.count_distinct("restaurant_id").alias("restaurants"),
        F.avg("rating").alias("avg_rating"),
    )
    return per.withColumn("recency_days", F.date_diff(latest_day, F.to_date("last_order")).cast("int"))


def cohort_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly retention of customers grouped by the week of their first order."""
    orders = placed(spark, base_dir, ("user_id",)).where(~is_blank(F.col("user_id")))
    weeks = orders.select("user_id", F.to_date(F.date_trunc("week", "timestamp")).alias("week")).distinct()
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    active = (
        weeks.join(first, "user_id")
        .select("cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
        .groupBy("cohort_week", "week_offset")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    sizes = active.where(F.col("week_offset") == 0).select("cohort_week", F.col("active").alias("cohort_size"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "week_offset", "active", "cohort_size", (F.col("active") / F.col("cohort_size")).alias("retention")
    )


# --------------------------------------------------------------------------- DuckDB SQL of the same reports

REVENUE_BY_CITY_DAY_SQL = f"""
SELECT city_key, CAST(timezone('UTC', placed_at) AS DATE) AS day, count(*) AS orders, sum(price) AS gross,
  sum(amount) AS paid, avg(price) AS avg_price
FROM ({ORDER_STEPS_SQL}) WHERE has_placed = 1 GROUP BY ALL
"""

REVENUE_BY_RESTAURANT_SQL = f"""
SELECT restaurant_id, count(*) AS orders, sum(price) AS gross, count(has_paid) AS paid_orders,
  avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating,
  count(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS rated_orders
FROM ({ORDER_STEPS_SQL}) WHERE has_placed = 1 GROUP BY restaurant_id
"""

TOP_RESTAURANTS_BY_CITY_SQL = f"""
SELECT city_key, CAST(rank AS INTEGER) AS rank, restaurant_id, orders, gross FROM (
  SELECT *, row_number() OVER (PARTITION BY city_key ORDER BY orders DESC, gross DESC NULLS LAST, restaurant_id) AS rank
  FROM (SELECT city_key, restaurant_id, count(*) AS orders, sum(price) AS gross
        FROM ({PLACEMENTS_SQL}) WHERE restaurant_id IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

PAYMENT_RECONCILIATION_SQL = f"""
WITH o AS ({ORDER_STEPS_SQL}),
n AS (SELECT order_id, count(*) AS payments FROM ({EVENTS_SQL})
      WHERE event_type = 'payment_done' AND order_id IS NOT NULL GROUP BY order_id)
SELECT o.order_id, o.price, o.amount AS paid_amount, coalesce(n.payments, 0) AS payments,
  o.amount - o.price AS difference,
  CASE WHEN o.has_placed IS NULL THEN 'orphan_payment'
       WHEN coalesce(n.payments, 0) = 0 THEN 'missing_payment'
       WHEN n.payments > 1 THEN 'repeated_payment'
       WHEN o.price IS NULL OR o.amount IS NULL THEN 'unverifiable'
       WHEN abs(CAST(o.amount AS DECIMAL(38, 9)) - CAST(o.price AS DECIMAL(38, 9))) >= 0.005 THEN 'amount_mismatch'
       ELSE 'matched' END AS status
FROM o LEFT JOIN n USING (order_id)
WHERE o.has_placed = 1 OR o.has_paid = 1
"""

PAYMENT_METHOD_MIX_SQL = f"""
WITH p AS (SELECT order_id, city_key FROM ({PLACEMENTS_SQL})),
pay AS (SELECT e.order_id, upper(trim(e.payment_method)) AS method, e.amount, p.city_key
        FROM ({EVENTS_SQL}) e LEFT JOIN p ON e.order_id = p.order_id WHERE e.event_type = 'payment_done'),
per AS (SELECT city_key, method, count(*) AS payments, sum(amount) AS amount FROM pay GROUP BY ALL)
SELECT city_key, method, payments, amount, payments / sum(payments) OVER (PARTITION BY city_key) AS share FROM per
"""

_DISH_ENTRIES = f"""
SELECT order_id, regexp_replace(dish, '^\\s+|\\s+$', '', 'g') AS dish
FROM (SELECT order_id, unnest(items) AS dish FROM ({PLACEMENTS_SQL}) WHERE items IS NOT NULL)
WHERE dish IS NOT NULL
"""

DISH_POPULARITY_SQL = f"""
SELECT dish, count(*) AS quantity, count(DISTINCT order_id) AS orders FROM ({_DISH_ENTRIES}) GROUP BY dish
"""

DISH_PAIRS_SQL = f"""
WITH d AS (SELECT DISTINCT order_id, dish FROM ({_DISH_ENTRIES})),
total AS (SELECT count(DISTINCT order_id) AS n FROM d)
SELECT a.dish AS dish_a, b.dish AS dish_b, count(*) AS orders, count(*) / any_value(total.n) AS support
FROM d a JOIN d b ON a.order_id = b.order_id AND a.dish < b.dish, total
GROUP BY a.dish, b.dish
"""

FUNNEL_BY_CITY_DAY_SQL = f"""
WITH c AS (SELECT DISTINCT order_id FROM ({EVENTS_SQL}) WHERE event_type = 'order_cancelled')
SELECT city_key, CAST(timezone('UTC', placed_at) AS DATE) AS day, count(*) AS placed, count(has_paid) AS paid,
  count(has_assigned) AS assigned, count(has_delivered) AS delivered, count(has_rated) AS rated,
  count(c.order_id) AS cancelled
FROM ({ORDER_STEPS_SQL}) o LEFT JOIN c USING (order_id) WHERE has_placed = 1 GROUP BY ALL
"""

_TRANSITION_ROWS = f"""
SELECT city_key, t.transition, t.seconds FROM ({ORDER_STEPS_SQL}),
  (SELECT unnest([
    {{'transition': 'placed_paid', 'seconds': (epoch_us(paid_at) - epoch_us(placed_at)) / 1000000.0}},
    {{'transition': 'paid_assigned', 'seconds': (epoch_us(assigned_at) - epoch_us(paid_at)) / 1000000.0}},
    {{'transition': 'assigned_delivered', 'seconds': (epoch_us(delivered_at) - epoch_us(assigned_at)) / 1000000.0}},
    {{'transition': 'placed_delivered', 'seconds': (epoch_us(delivered_at) - epoch_us(placed_at)) / 1000000.0}},
    {{'transition': 'delivered_rated', 'seconds': (epoch_us(rated_at) - epoch_us(delivered_at)) / 1000000.0}}
  ]) AS t)
WHERE t.seconds IS NOT NULL
"""

STEP_LATENCY_STATS_SQL = f"""
SELECT b.city_key, b.transition, b.orders, b.mean_seconds, q.p50_seconds, q.p90_seconds, b.max_seconds
FROM (SELECT city_key, transition, count(*) AS orders, avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
      FROM ({_TRANSITION_ROWS}) GROUP BY ALL) b
JOIN ({quantile_sql(_TRANSITION_ROWS, "city_key, transition", "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9})}) q
  ON b.city_key IS NOT DISTINCT FROM q.city_key AND b.transition = q.transition
"""

ROLLING_REVENUE_7D_SQL = f"""
WITH d AS (SELECT city_key, day, count(*) AS orders, sum(price) AS gross FROM ({PLACEMENTS_SQL}) GROUP BY ALL)
SELECT a.city_key, a.day, sum(b.orders) AS orders_7d, sum(b.gross) AS gross_7d
FROM d a JOIN d b ON a.city_key IS NOT DISTINCT FROM b.city_key AND b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.city_key, a.day
"""

HOURLY_ORDER_VOLUME_SQL = f"""
SELECT city_key, timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour_start,
  count(*) AS orders, sum(price) AS gross, count(DISTINCT user_id) AS customers
FROM ({PLACEMENTS_SQL}) GROUP BY ALL
"""

_DELIVERIES = f"""
SELECT order_id, city_key, restaurant_id, delivered_driver AS driver_id, placed_at, delivered_at,
  (epoch_us(delivered_at) - epoch_us(placed_at)) / 60000000.0 AS minutes
FROM ({ORDER_STEPS_SQL}) WHERE has_placed = 1 AND has_delivered = 1
"""

DELIVERY_DURATION_STATS_SQL = f"""
SELECT b.city_key, b.orders, b.mean_minutes, q.p50_minutes, q.p90_minutes, q.p99_minutes, b.over_45_share
FROM (SELECT city_key, count(*) AS orders, avg(minutes) AS mean_minutes,
        avg(CASE WHEN minutes > 45 THEN 1.0 ELSE 0.0 END) AS over_45_share
      FROM ({_DELIVERIES}) GROUP BY city_key) b
JOIN ({quantile_sql(_DELIVERIES, "city_key", "minutes", {"p50_minutes": 0.5, "p90_minutes": 0.9, "p99_minutes": 0.99})}) q
  ON b.city_key IS NOT DISTINCT FROM q.city_key
"""

DELIVERY_SLA_BREACHES_SQL = f"""
SELECT order_id, city_key, restaurant_id, driver_id, placed_at, delivered_at, minutes
FROM ({_DELIVERIES}) WHERE minutes > 45
"""

_DRIVER_DELIVERIES = f"""
SELECT delivered_driver AS driver_id, city_key, delivered_at,
  (epoch_us(delivered_at) - epoch_us(assigned_at)) / 60000000.0 AS minutes,
  CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating
FROM ({ORDER_STEPS_SQL}) WHERE delivered_driver IS NOT NULL
"""

DRIVER_PERFORMANCE_SQL = f"""
SELECT driver_id, count(*) AS deliveries, avg(minutes) AS mean_minutes, count(rating) AS rated,
  avg(rating) AS avg_rating, min(delivered_at) AS first_delivery, max(delivered_at) AS last_delivery
FROM ({_DRIVER_DELIVERIES}) GROUP BY driver_id
"""

DRIVER_RANK_BY_CITY_SQL = f"""
SELECT city_key, CAST(row_number() OVER (PARTITION BY city_key ORDER BY avg_rating DESC, rated DESC, driver_id) AS INTEGER) AS rank,
  driver_id, rated, avg_rating
FROM (SELECT city_key, driver_id, count(rating) AS rated, avg(rating) AS avg_rating
      FROM ({_DRIVER_DELIVERIES}) GROUP BY ALL HAVING count(rating) >= 5)
"""

DRIVER_PEAK_CONCURRENCY_SQL = f"""
WITH iv AS (SELECT assigned_driver AS driver_id, assigned_at AS s, delivered_at AS e FROM ({ORDER_STEPS_SQL})
            WHERE assigned_driver IS NOT NULL AND has_delivered = 1 AND delivered_at > assigned_at),
lv AS (SELECT a.driver_id, a.s AS t, count(*) AS level FROM iv a JOIN iv b
       ON a.driver_id = b.driver_id AND b.s <= a.s AND a.s < b.e GROUP BY a.driver_id, a.s)
SELECT driver_id, CAST(max(level) AS INTEGER) AS peak, arg_min(t, (-level, t)) AS peak_at FROM lv GROUP BY driver_id
"""

RESTAURANT_RATING_STATS_SQL = f"""
SELECT restaurant_id, count(CASE WHEN rating BETWEEN 1 AND 5 THEN 1 END) AS rated,
  avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating,
  count(CASE WHEN rating BETWEEN 1 AND 2 THEN 1 END) / nullif(count(CASE WHEN rating BETWEEN 1 AND 5 THEN 1 END), 0) AS low_share,
  count(CASE WHEN rating IS NULL OR rating NOT BETWEEN 1 AND 5 THEN 1 END) AS invalid
FROM ({ORDER_STEPS_SQL}) WHERE has_placed = 1 AND restaurant_id IS NOT NULL AND has_rated = 1
GROUP BY restaurant_id
"""

RATING_DISTRIBUTION_SQL = f"""
WITH p AS (SELECT order_id, city_key FROM ({PLACEMENTS_SQL})),
r AS (SELECT p.city_key, e.rating FROM ({EVENTS_SQL}) e LEFT JOIN p ON e.order_id = p.order_id
      WHERE e.event_type = 'rating_given'),
per AS (SELECT city_key, rating, count(*) AS ratings FROM r GROUP BY ALL)
SELECT city_key, rating, ratings, ratings / sum(ratings) OVER (PARTITION BY city_key) AS share FROM per
"""

_CUSTOMER_ORDERS = f"""
SELECT user_id, placed_at, restaurant_id, price, CASE WHEN rating BETWEEN 1 AND 5 THEN rating END AS rating
FROM ({ORDER_STEPS_SQL}) WHERE has_placed = 1
"""

CUSTOMER_LIFETIME_STATS_SQL = f"""
WITH o AS ({_CUSTOMER_ORDERS}),
latest AS (SELECT max(CAST(timezone('UTC', placed_at) AS DATE)) AS d FROM o)
SELECT user_id, count(*) AS orders, sum(price) AS gross, min(placed_at) AS first_order, max(placed_at) AS last_order,
  count(DISTINCT restaurant_id) AS restaurants, avg(rating) AS avg_rating,
  CAST(any_value(latest.d) - max(CAST(timezone('UTC', placed_at) AS DATE)) AS INTEGER) AS recency_days
FROM o, latest WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '^\\s*$')
GROUP BY user_id
"""

COHORT_RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', placed_at)) AS DATE) AS week
           FROM ({_CUSTOMER_ORDERS}) WHERE user_id IS NOT NULL AND NOT regexp_matches(user_id, '^\\s*$')),
f AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
a AS (SELECT f.cohort_week, CAST((w.week - f.cohort_week) / 7 AS INTEGER) AS week_offset, count(*) AS active
      FROM w JOIN f USING (user_id) GROUP BY ALL)
SELECT a.cohort_week, a.week_offset, a.active, s.active AS cohort_size, a.active / s.active AS retention
FROM a JOIN a s ON s.cohort_week = a.cohort_week AND s.week_offset = 0
"""


# --------------------------------------------------------------------------- restaurant operations


def restaurant_dispatch_wait(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes from payment to driver assignment per restaurant: orders,
    mean, median, 90th percentile and maximum. A long wait points at slow
    kitchens or too few drivers near the restaurant."""
    st = steps(spark, base_dir, which=("placed", "paid", "assigned"), fields=("restaurant_id",)).where(
        F.col("placed").isNotNull() & F.col("paid").isNotNull() & F.col("assigned").isNotNull()
    )
    waits = st.select(
        F.col("placed.restaurant_id").alias("restaurant_id"),
        minutes_between(F.col("assigned.timestamp"), F.col("paid.timestamp")).alias("minutes"),
    )
    q = exact_quantiles(
        waits,
        ["restaurant_id"],
        "minutes",
        {"p50_minutes": 0.5, "p90_minutes": 0.9},
        aggregates={"mean_minutes": F.avg("minutes"), "max_minutes": F.max("minutes")},
    )
    return q.select("restaurant_id", F.col("n").alias("orders"), "mean_minutes", "p50_minutes", "p90_minutes", "max_minutes")


def restaurant_cancellation_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per restaurant: placed orders, cancelled orders and the cancelled
    share, and how many cancelled orders had already been assigned a driver."""
    st = steps(spark, base_dir, which=("placed", "assigned"), fields=("restaurant_id",)).where(F.col("placed").isNotNull())
    return st.groupBy(F.col("placed.restaurant_id").alias("restaurant_id")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("cancelled")).alias("cancelled"),
        (F.count_if(F.col("cancelled")) / F.count(F.lit(1))).alias("cancel_share"),
        F.count_if(F.col("cancelled") & F.col("assigned").isNotNull()).alias("cancelled_after_assignment"),
    )


_DISPATCH_WAITS = f"""
SELECT restaurant_id, (epoch_us(assigned_at) - epoch_us(paid_at)) / 60000000.0 AS minutes
FROM ({ORDER_STEPS_SQL}) WHERE has_placed = 1 AND has_paid = 1 AND has_assigned = 1
"""

RESTAURANT_DISPATCH_WAIT_SQL = f"""
SELECT b.restaurant_id, b.orders, b.mean_minutes, q.p50_minutes, q.p90_minutes, b.max_minutes
FROM (SELECT restaurant_id, count(*) AS orders, avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
      FROM ({_DISPATCH_WAITS}) GROUP BY restaurant_id) b
JOIN ({quantile_sql(_DISPATCH_WAITS, "restaurant_id", "minutes", {"p50_minutes": 0.5, "p90_minutes": 0.9})}) q
  ON b.restaurant_id IS NOT DISTINCT FROM q.restaurant_id
"""

RESTAURANT_CANCELLATION_RATE_SQL = f"""
WITH c AS (SELECT DISTINCT order_id FROM ({EVENTS_SQL}) WHERE event_type = 'order_cancelled' AND order_id IS NOT NULL)
SELECT o.restaurant_id, count(*) AS orders, count(c.order_id) AS cancelled,
  count(c.order_id) / count(*) AS cancel_share,
  count(CASE WHEN c.order_id IS NOT NULL AND o.has_assigned = 1 THEN 1 END) AS cancelled_after_assignment
FROM ({ORDER_STEPS_SQL}) o LEFT JOIN c USING (order_id) WHERE o.has_placed = 1 GROUP BY o.restaurant_id
"""
