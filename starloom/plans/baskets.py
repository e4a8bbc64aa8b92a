"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 256  # products of an order that one task pairs with as many others


def baskets(fact: DataFrame) -> DataFrame:
    """The distinct products of every numbered order, ascending."""
    return (fact.where(F.col("OrderNumber").isNotNull()).groupBy("OrderNumber")
            .agg(F.sort_array(F.collect_set("ProductKey")).alias("products")))


def product_pairs(orders: DataFrame, block: int = BLOCK) -> DataFrame:
    """Each pair of products (product_a < product_b) with the number of orders that hold both.

    An order's pairs are made where its products lie. An order of more than ``block``
    products is cut into blocks first, and every two blocks are paired by a task of their own,
    so one huge order doesn't keep a single task busy.
    """
    def paired(rows: DataFrame) -> DataFrame:
        return (rows.select(F.explode("left").alias("product_a"), "right")
                .select("product_a", F.explode("right").alias("product_b")).where("product_a < product_b"))

    size = F.size("products")
    usual = orders.where(size <= block).select(F.col("products").alias("left"), F.col("products").alias("right"))
    cut = orders.where(size > block).select(F.transform(
        F.sequence(F.lit(0), F.floor((size - 1) / block).cast("int")),
        lambda k: F.slice("products", k * block + 1, block)).alias("blocks"))
    huge = (cut.select("blocks", F.posexplode("blocks").alias("k", "left"))
            .select("left", F.explode(F.slice("blocks", F.col("k") + 1, F.size("blocks"))).alias("right")))
    huge = huge.repartition(F.xxhash64("left", "right"))
    return paired(usual).unionAll(paired(huge)).groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_both"))


def bought_together(fact: DataFrame, block: int = BLOCK) -> DataFrame:
    """All pairs of products with a common order, and their lift.

    The lift is how many times more often both are in one order than if orders chose them
    independently. Facts without an order number are left out; quantities don't matter.
    """
    orders = baskets(fact)
    single = orders.select(F.explode("products").alias("product")).groupBy("product").agg(
        F.count(F.lit(1)).alias("orders"))
    every = orders.agg(F.count(F.lit(1))).scalar()
    return (product_pairs(orders, block)
            .join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both") * every / (F.col("orders_a") * F.col("orders_b").cast("double"))).alias("lift")))
