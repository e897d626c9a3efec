"""Queries over relational tables: events, orders, customers, line items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.parse import first_digit_run
from linecraft.operators.aggregate import count_by, distinct_rows
from linecraft.operators.order import global_row_number
from linecraft.sources.tables import load


def event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per user and event type: ``user_id, event_type, n``."""
    return count_by(load(spark, tables_dir, "events"), ["user_id", "event_type"])


def distinct_event_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (calendar day of ts as stored, user, event type)."""
    events = load(spark, tables_dir, "events").select(
        F.to_date("ts").alias("event_day"), "user_id", "event_type")
    return distinct_rows(events)


def number_orders_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders numbered 1..N by customer key (nulls first), then order key:
    ``pos, o_custkey, o_orderkey``."""
    orders = load(spark, tables_dir, "orders").select("o_custkey", "o_orderkey")
    numbered = global_row_number(orders, [F.col("o_custkey").asc_nulls_first(),
                                          F.col("o_orderkey")])
    return numbered.select("pos", "o_custkey", "o_orderkey")


def union_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys of every order and of every customer, repeats and
    nulls kept: ``value``."""
    orders = load(spark, tables_dir, "orders").select(F.col("o_custkey").alias("value"))
    customers = load(spark, tables_dir, "customer").select(F.col("c_custkey").alias("value"))
    return orders.unionByName(customers)


def parse_customer_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number embedded in each customer name: ``c_custkey, value``."""
    customers = load(spark, tables_dir, "customer")
    return customers.select("c_custkey", first_digit_run(F.col("c_name")).alias("value"))


def sort_rank_partkeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All non-null line-item part keys ascending, numbered 1..N: ``pos, value``."""
    keys = load(spark, tables_dir, "lineitem").where(F.col("l_partkey").isNotNull()).select(
        F.col("l_partkey").alias("value"))
    return global_row_number(keys, [F.col("value")]).select("pos", "value")
