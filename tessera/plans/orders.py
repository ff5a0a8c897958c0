"""Order jobs over ``orders``, ``lineitem`` and the customers' tables. Dates compare by calendar day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.relational import broadcast_if_small
from tessera.operators.timejoins import intervals_around, latest_before
from tessera.plans.tables import table_path


def _order_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = spark.read.parquet(table_path(tables_dir, "orders"))
    return orders.select(F.col("o_orderkey").alias("order_key"), F.col("o_custkey").alias("customer_key"), F.to_date("o_orderdate").alias("ordered"))


def last_price_before_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_key, part_key, unit_price, last_shipped, last_price``: each order line with the last price of its part.

    That is the unit price at which the part last shipped, in any order, on a day before this order's; of several
    on that day, the highest. Both columns are null without such a shipment.
    """
    lines = spark.read.parquet(table_path(tables_dir, "lineitem"))
    price = F.try_divide("l_extendedprice", "l_quantity")
    known = F.when(~F.isnan(price) & (F.abs(price) < float("inf")) & (F.abs("l_quantity") < float("inf")), price)
    lines = lines.select(F.col("l_orderkey").alias("order_key"), F.col("l_partkey").alias("part_key"), known.alias("unit_price"),
                         F.to_date("l_shipdate").alias("shipped"))
    dated = lines.join(_order_days(spark, tables_dir).select("order_key", "ordered"), "order_key", "left")
    moments = dated.select(F.col("part_key").alias("key"), F.col("ordered").alias("at"), F.struct("order_key", "part_key", "unit_price").alias("row"))
    facts = lines.select(F.col("part_key").alias("key"), F.col("shipped").alias("at"), F.col("unit_price").alias("value"))
    return latest_before(moments, facts).select("row.*", F.col("fact_at").alias("last_shipped"), F.col("value").alias("last_price"))


def orders_to_ship_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``order_key, open_order_key, customer_key, days_left``: orders with the same customer's earlier ones still being shipped.

    An order is open from its day up to, but not on, the last day on which a line of it ships. Of two orders of one
    day, the one with the smaller key is the earlier.
    """
    orders = _order_days(spark, tables_dir).select("order_key", "customer_key", F.unix_date("ordered").alias("day"))
    lines = spark.read.parquet(table_path(tables_dir, "lineitem"))
    ends = lines.groupBy(F.col("l_orderkey").alias("order_key")).agg(F.unix_date(F.to_date(F.max("l_shipdate"))).alias("last_day"))
    open_orders = orders.join(ends, "order_key").select(
        F.col("customer_key").alias("key"), F.col("day").alias("first"), F.col("last_day").alias("end"),
        F.struct("order_key", "day", "last_day").alias("interval"))
    points = orders.select(F.col("customer_key").alias("key"), F.col("day").alias("at"), F.struct("order_key", "customer_key", "day").alias("point"))
    pairs = intervals_around(points, open_orders)
    earlier = (F.col("interval.day") < F.col("point.day")) | (F.col("interval.order_key") < F.col("point.order_key"))
    return pairs.where(earlier).select(
        "point.order_key", F.col("interval.order_key").alias("open_order_key"), "point.customer_key",
        (F.col("interval.last_day") - F.col("point.day")).alias("days_left"))


def revenue_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``level, year, region, segment, lines, revenue, customers``: totals for every way to combine the three dimensions.

    ``level`` adds 4 if years are combined, 2 if regions are and 1 if segments are; a combined dimension is null. Lines whose
    order, customer or region is unknown form groups of their own. ``customers`` is estimated to about one percent.
    The rows are read once: each finest group keeps a sketch of its customers, and subtotals merge the sketches.
    """
    def table(name: str) -> DataFrame:
        return spark.read.parquet(table_path(tables_dir, name))

    amount = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    counted = F.when(~F.isnan(amount) & (F.abs(amount) < float("inf")), amount).otherwise(0.0)
    # Grouped by the key that the orders are joined on: one shuffle serves both.
    lines = table("lineitem").groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(F.count(F.lit(1)).alias("lines"), F.sum(counted).alias("revenue"))
    regions = table("nation").join(table("region"), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    places = broadcast_if_small(regions.select(F.col("n_nationkey").alias("c_nationkey"), F.col("r_name").alias("region")))
    customers = table("customer").join(places, "c_nationkey", "left").select(
        F.col("c_custkey").alias("o_custkey"), "region", F.col("c_mktsegment").alias("segment"))
    orders = table("orders").select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("year"))
    placed = lines.join(orders, "o_orderkey", "left").join(customers, "o_custkey", "left")
    finest = placed.groupBy("year", "region", "segment").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.hll_sketch_agg("o_custkey", 14).alias("sketch"))
    return finest.cube("year", "region", "segment").agg(
        F.grouping_id().cast("int").alias("level"), F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers")).select(
            "level", "year", "region", "segment", "lines", "revenue", "customers")
