"""The order feed: current orders, their history, and row validation."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.operators.dedupe import first_per_key
from dabba.schema import EVENT_TYPES, ORDER_FEED_COLUMNS, STEP_TIME_COLUMNS
from dabba.session import job_dir, run_dir, use_utc
from dabba.sources.tables import read_table
from dabba.streaming.runner import write_batch
from dabba.streaming.state import compact_grown, merged_log, next_batch

STEP_TIMES = tuple(STEP_TIME_COLUMNS[t] for t in EVENT_TYPES)


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "placed_orders")


def steps_set():
    """How many step times a feed row has."""
    return sum((F.col(c).isNotNull().cast("int") for c in STEP_TIMES), F.lit(0))


def version_rank():
    """Which version of an order is current: the latest ``updated_at``; ties
    go to more step times set, then the larger price, then the larger rating
    (nulls lowest)."""
    return [F.col("updated_at"), steps_set(), F.col("price"), F.col("rating")]


def current_orders(feed: DataFrame) -> DataFrame:
    """One row per order id: its current version, all columns unchanged."""
    return first_per_key(
        feed.where(F.col("order_id").isNotNull()), ["order_id"], version_rank(), columns=list(ORDER_FEED_COLUMNS), latest=True
    )


def merge_orders(table: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Merge feed rows into a current-orders table by order id. Merging the
    same rows again leaves it unchanged; a newer version replaces the row."""
    rows = feed if table is None else table.select(*ORDER_FEED_COLUMNS).unionByName(feed.select(*ORDER_FEED_COLUMNS))
    return current_orders(rows)


def merge_feed(feed: DataFrame, root: str, merge: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Merge feed rows into the table below ``root`` and return it. Rows without
    an order id go to a quarantine.

    A run adds its merged rows to the table's log. The whole table is written
    anew only once those added have become as large as the rest, so a small feed
    leaves a large table's files alone. Readers of older files are not disturbed."""
    spark, log = feed.sparkSession, f"{root}/current"
    batch = next_batch(spark, log)
    unnamed = feed.where(F.col("order_id").isNull()).withColumn("error", F.lit("no_order_id"))
    unnamed.write.mode("overwrite").parquet(f"{root}/quarantine/version={batch}")
    write_batch(merge(None, feed), log, batch)

    def table() -> DataFrame:
        return merged_log(spark, log, lambda rows: merge(None, rows)).select(*ORDER_FEED_COLUMNS)

    compact_grown(spark, log, table)
    return table()


def upsert_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the order feed into the current-orders table and return the table."""
    return merge_feed(_feed(spark, base_dir), job_dir(spark, "upsert_order_feed"), merge_orders)


#: What a version says of its order.
FACTS = [c for c in ORDER_FEED_COLUMNS if c not in ("order_id", "updated_at")]


def merge_versions(table: DataFrame | None, feed: DataFrame) -> DataFrame:
    """Merge feed rows into a table of all versions: one row per order id and
    update time, the one with most step times, of those the greatest."""
    rows = feed if table is None else table.select(*ORDER_FEED_COLUMNS).unionByName(feed.select(*ORDER_FEED_COLUMNS))
    fullest = F.max(F.struct(steps_set().alias("steps"), *FACTS)).alias("v")
    versions = rows.where(F.col("order_id").isNotNull()).groupBy("order_id", "updated_at").agg(fullest)
    return versions.select("order_id", *(f"v.{c}" for c in FACTS), "updated_at")


def order_history(versions: DataFrame) -> DataFrame:
    """The periods of each order: a version that changes nothing opens none."""
    in_time = Window.partitionBy("order_id").orderBy("updated_at")
    facts = F.struct(*FACTS)
    opening = versions.withColumn("same", facts.eqNullSafe(F.lag(facts).over(in_time))).where(~F.col("same"))
    until = F.lead("updated_at").over(in_time)
    return opening.select(
        "order_id", F.row_number().over(in_time).alias("version"), F.col("updated_at").alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"), *FACTS,
    )


def order_feed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order's versions with the period in which each was valid.

    The table kept holds all versions, also those that changed nothing: a late
    version between two equal ones makes the second count.
    """
    return order_history(merge_feed(_feed(spark, base_dir), job_dir(spark, "order_feed_history"), merge_versions))


def feed_errors():
    """Sorted names of the lifecycle rules a feed row breaks."""
    times = [F.col(c) for c in STEP_TIMES]
    set_times = F.filter(F.array(*times), lambda t: t.isNotNull())
    decreasing = F.exists(
        F.sequence(F.lit(1), F.greatest(F.size(set_times) - 1, F.lit(1))),
        lambda i: F.element_at(set_times, i + 1) < F.element_at(set_times, i),
    )
    gap = F.lit(False)
    for i in range(1, len(times)):
        earlier_missing = F.lit(False)
        for j in range(i):
            earlier_missing = earlier_missing | times[j].isNull()
        gap = gap | (times[i].isNotNull() & earlier_missing)
    price, rating = F.col("price"), F.col("rating")
    cents = price * F.lit(100)
    rules = [
        ("bad_price", price.isNull() | (price <= 0) | (F.abs(cents - F.round(cents)) > F.lit(1e-6))),
        ("bad_rating", rating.isNotNull() & ~rating.between(1, 5)),
        ("driver_without_time", F.col("driver_id").isNull() & F.col("assigned_at").isNotNull()),
        ("no_items", F.col("items").isNull() | (F.size("items") == 0)),
        ("no_order_id", F.col("order_id").isNull()),
        ("no_user", F.col("user_id").isNull() | (F.trim(F.col("user_id")) == "")),
        ("rating_without_time", rating.isNull() != F.col("rated_at").isNull()),
        ("step_gap", gap),
        ("time_order", (F.size(set_times) > 1) & decreasing),
    ]
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in sorted(rules)])
    return F.filter(names, lambda n: n.isNotNull())


def validate(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into (valid rows, failing rows with their ``errors``)."""
    checked = feed.withColumn("errors", feed_errors())
    return checked.where(F.size("errors") == 0).drop("errors"), checked.where(F.size("errors") > 0)


def validate_order_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check every feed row against the lifecycle rules; write valid rows
    onward and failing rows to a quarantine; return the failing rows with
    the rules each breaks."""
    good, bad = validate(_feed(spark, base_dir))
    root = run_dir(spark, "validate_order_feed")
    good.write.parquet(f"{root}/valid")
    bad.write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine").select("order_id", "updated_at", "user_id", "price", "rating", "errors")


# --------------------------------------------------------------------------- DuckDB SQL of the same jobs

_FEED_COLUMNS = (
    "order_id, user_id, restaurant_id, city, items, price, payment_id, payment_method, driver_id, rating, "
    "placed_at, paid_at, assigned_at, delivered_at, rated_at, updated_at"
)

UPSERT_ORDER_FEED_SQL = f"""
SELECT {_FEED_COLUMNS} FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC,
    (placed_at IS NOT NULL)::INT + (paid_at IS NOT NULL)::INT + (assigned_at IS NOT NULL)::INT
      + (delivered_at IS NOT NULL)::INT + (rated_at IS NOT NULL)::INT DESC,
    price DESC NULLS LAST, rating DESC NULLS LAST) AS _rn
  FROM placed_orders WHERE order_id IS NOT NULL)
WHERE _rn = 1
"""

_FACTS = ", ".join(FACTS)

ORDER_FEED_HISTORY_SQL = f"""
WITH versions AS (
  SELECT * FROM placed_orders WHERE order_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, updated_at ORDER BY
    (placed_at IS NOT NULL)::INT + (paid_at IS NOT NULL)::INT + (assigned_at IS NOT NULL)::INT
      + (delivered_at IS NOT NULL)::INT + (rated_at IS NOT NULL)::INT DESC,
    {", ".join(f"{c} DESC NULLS LAST" for c in FACTS)}) = 1),
opening AS (
  SELECT * FROM versions
  QUALIFY row({_FACTS}) IS DISTINCT FROM lag(row({_FACTS})) OVER (PARTITION BY order_id ORDER BY updated_at))
SELECT order_id, row_number() OVER w AS version, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
  lead(updated_at) OVER w IS NULL AS is_current, {_FACTS}
FROM opening WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
"""

VALIDATE_ORDER_FEED_SQL = """
SELECT order_id, updated_at, user_id, price, rating, errors FROM (
  SELECT *, list_filter([
    CASE WHEN price IS NULL OR price <= 0 OR abs(price * 100 - round(price * 100)) > 1e-6 THEN 'bad_price' END,
    CASE WHEN rating IS NOT NULL AND (rating < 1 OR rating > 5) THEN 'bad_rating' END,
    CASE WHEN driver_id IS NULL AND assigned_at IS NOT NULL THEN 'driver_without_time' END,
    CASE WHEN items IS NULL OR len(items) = 0 THEN 'no_items' END,
    CASE WHEN order_id IS NULL THEN 'no_order_id' END,
    CASE WHEN user_id IS NULL OR trim(user_id) = '' THEN 'no_user' END,
    CASE WHEN (rating IS NULL) <> (rated_at IS NULL) THEN 'rating_without_time' END,
    CASE WHEN (paid_at IS NOT NULL AND placed_at IS NULL)
           OR (assigned_at IS NOT NULL AND (placed_at IS NULL OR paid_at IS NULL))
           OR (delivered_at IS NOT NULL AND (placed_at IS NULL OR paid_at IS NULL OR assigned_at IS NULL))
           OR (rated_at IS NOT NULL AND (placed_at IS NULL OR paid_at IS NULL OR assigned_at IS NULL
                                         OR delivered_at IS NULL)) THEN 'step_gap' END,
    CASE WHEN list_filter([placed_at, paid_at, assigned_at, delivered_at, rated_at], lambda t: t IS NOT NULL)
           <> list_sort(list_filter([placed_at, paid_at, assigned_at, delivered_at, rated_at],
                                    lambda t: t IS NOT NULL)) THEN 'time_order' END
  ], lambda x: x IS NOT NULL) AS errors
  FROM placed_orders)
WHERE len(errors) > 0
"""
