"""Business checks on prices that rules can name once they are registered.

``no_valid_price`` (on products): an active product without a price in force on
parameter ``on_date``.  ``far_above_usual`` (on prices): an amount of more than
``times`` times the median of its product's amounts above zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlint.catalog import Catalog
from ledgerlint.operators.checks import Compiled, SetCheck, null_text, record_id, register_named_check, value_text
from ledgerlint.operators.joins import deal, skew_join
from ledgerlint.operators.rules import Rule


def _reported(rows: DataFrame, rule: Rule, catalog: Catalog, column: str) -> DataFrame:
    return rows.select(
        record_id(catalog.spec(rule.table_name)).alias("record_id"),
        F.lit(column).alias("column_name"),
        value_text(rows, column).alias("current_value"),
        null_text().alias("suggested_fix"),
    )


def no_valid_price(rule: Rule, products: DataFrame) -> Compiled:
    on_date = F.lit(rule.params["on_date"])

    def build(products: DataFrame, catalog: Catalog) -> DataFrame:
        end = F.col("end_date")
        valid = (F.col("status") == "Active") & (F.col("eff_date") <= on_date) & (end.isNull() | (end == "") | (end >= on_date))
        priced = catalog.table("prices").where(valid).select("product_id").distinct()
        return _reported(products.where("status = 'Active'").join(priced, "product_id", "left_anti"), rule, catalog, "status")

    return SetCheck(rule, build, reads={"products": ("product_id", "status"), "prices": ("product_id", "status", "eff_date", "end_date")})


def product_medians(prices: DataFrame, rows: int = 0) -> DataFrame:
    """Exact median of each product's amounts above zero.

    Equal amounts are counted first, so that a product with very many price
    lines is one row per amount when its amounts are put in order.  ``rows`` is
    the number of price lines; it decides how many tasks share that work.
    """
    amounts = prices.where("product_id is not null and price_amount > 0 and not isnan(price_amount)")
    counted = amounts.groupBy("product_id", "price_amount").agg(F.count("*").alias("n"))
    counted = deal(counted, rows, "product_id")
    product = Window.partitionBy("product_id")
    placed = counted.withColumns(
        {"last": F.sum("n").over(product.orderBy("price_amount")), "total": F.sum("n").over(product)}
    )
    # The middle places of an odd number are one and the same.
    middle = lambda place: F.max(F.when((F.col("last") - F.col("n") < place) & (F.col("last") >= place), F.col("price_amount")))
    low, high = middle(F.expr("(total + 1) div 2")), middle(F.expr("total div 2 + 1"))
    return placed.groupBy("product_id").agg(((low + high) / 2).alias("median"))


def far_above_usual(rule: Rule, prices: DataFrame) -> Compiled:
    times = F.lit(float(rule.params["times"]))

    def build(prices: DataFrame, catalog: Catalog) -> DataFrame:
        rows = catalog.row_count(rule.table_name)
        medians = product_medians(prices, rows)
        hot = catalog.heavy(rule.table_name, "product_id")
        known = skew_join(prices.where("not isnan(price_amount)"), medians, "product_id", "product_id", "inner", hot=hot, sizes=(rows, rows))
        return _reported(known.where(F.col("price_amount") > times * F.col("median")), rule, catalog, "price_amount")

    return SetCheck(rule, build, ("product_id",), {rule.table_name: ("product_id", "price_amount")})


def register() -> None:
    """Make the checks of this module known to detection."""
    register_named_check("no_valid_price", no_valid_price)
    register_named_check("far_above_usual", far_above_usual)
