"""Price lists carried on: one aligned price history, and the list price of every sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwarden.operators.asof import with_latest
from feedwarden.operators.validation import Validation
from feedwarden.plans.records import current_values, validation

PRICES, SALES = "price_list", "till_lines"


def _history(v: Validation) -> DataFrame:
    names = ["sku", "currency", "valid_from", "list_price", "discount_pct"]
    latest = F.max_by(F.struct("list_price", "discount_pct", "upload_id", "line_no"),
                      F.struct("landed_at", "upload_id", "line_no"))
    prices = current_values(v, PRICES, names).groupBy("sku", "currency", "valid_from").agg(latest.alias("p"))
    after = Window.partitionBy("sku", "currency").orderBy("valid_from")
    return prices.select("sku", "currency", "valid_from", F.lead("valid_from").over(after).alias("valid_to"), "p.*")


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every article's list prices per currency, with the period in which each holds.

    Where deliveries state a price for the same moment, the file that landed last holds.
    """
    return _history(validation(spark, folder))


def price_till_lines(spark: SparkSession, folder: str, currency: str = "EUR") -> DataFrame:
    """Every sold till line with the list price in force when it was sold, if any."""
    v = validation(spark, folder)
    prices = _history(v).where(F.col("currency") == currency)
    sold = current_values(v, SALES, ["store_id", "sku", "sold_at", "unit_price"]).drop("landed_at")
    price = with_latest(sold, prices, ["sku"], F.col("sold_at"), F.col("valid_from"),
                        F.struct("valid_from", "list_price"), "price")
    return price.select("upload_id", "line_no", "store_id", "sku", "sold_at", "unit_price",
                        "price.list_price", F.col("price.valid_from").alias("price_from"))
