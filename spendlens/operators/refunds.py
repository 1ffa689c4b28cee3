"""Match refunds to their original purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.grouping import salted_join
from spendlens.sources.storage import materialize
from spendlens.vocabulary import PER_LEDGER, Keys


def match_refunds(transactions: DataFrame, keys: Keys = PER_LEDGER) -> DataFrame:
    """Match each negative amount to the latest purchase with the same description and opposite amount.

    The purchase must be dated on or before the refund; same-day ties go to the lowest ``txn_id``.
    Unmatched refunds are kept with null ``purchase_txn_id``, ``purchase_date`` and
    ``days_between``.

    This as-of join avoids a many-to-many join of refunds and purchases. Both are aggregated to one
    row per item and day, and the latest purchase is forward-filled across those days.
    """
    item_keys = [*keys, "description", "price"]
    amount = F.col("amount")
    refunds_df = materialize(
        transactions.filter(amount < 0).withColumn("price", -amount)
    )
    refund_dates_df = refunds_df.filter(F.isnotnull("description")).select(
        *item_keys, "txn_date"
    )
    purchases_df = salted_join(
        transactions.select(
            *keys, "description", amount.alias("price"), "txn_date", "txn_id"
        ),
        refund_dates_df.select(*item_keys).distinct(),
        item_keys,
        "txn_id",
    )
    purchase = F.struct(
        F.col("txn_id").alias("purchase_txn_id"),
        F.col("txn_date").alias("purchase_date"),
    )
    latest_purchase = F.last(F.when(F.isnotnull("txn_id"), purchase), ignorenulls=True)
    as_of_df = (
        purchases_df.unionByName(refund_dates_df, allowMissingColumns=True)
        .groupBy(*item_keys, "txn_date")
        .agg(F.min("txn_id").alias("txn_id"))
        .withColumn(
            "latest",
            latest_purchase.over(Window.partitionBy(*item_keys).orderBy("txn_date")),
        )
        .select(*item_keys, "txn_date", "latest.*")
    )
    return (
        salted_join(refunds_df, as_of_df, [*item_keys, "txn_date"], "txn_id", "left")
        .withColumn("days_between", F.datediff("txn_date", "purchase_date"))
        .drop("price")
    )
