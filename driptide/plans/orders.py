"""Order-level analyses: titration steps, infusion chains, carrier fluids and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    lit,
    size,
    try_divide,
    when,
)

from driptide.functions.clock import minutes_between
from driptide.functions.numeric import is_finite
from driptide.operators.components import connected_components
from driptide.operators.itemsets import find_frequent_itemsets
from driptide.operators.joins import lookup_join, semi_join, union_by_name
from driptide.plans.records import DRUG_UNITS, get_doses, delivered_volume
from driptide.workspace import checkpoint, stage_to_parquet


def titration_steps(events: DataFrame) -> DataFrame:
    """Join each infusion order to its predecessor to get the rate change and pause between them."""
    item_keys = ["itemid", "rateuom"]
    infusions = checkpoint(
        events.filter(is_finite("rate"))
        .dropna(subset=["orderid", *item_keys])
        .select(
            "stay_id",
            "orderid",
            "prev_orderid",
            *item_keys,
            "rate",
            "starttime",
            "endtime",
        )
        .distinct()
    )
    successors = infusions.filter("prev_orderid != orderid")
    predecessors = infusions.selectExpr(
        "orderid AS prev_orderid", *item_keys, "rate AS old_rate", "endtime AS old_end"
    )
    old, new = col("old_rate"), col("rate")
    return lookup_join(successors, predecessors, ["prev_orderid", *item_keys]).select(
        "stay_id",
        "orderid",
        "prev_orderid",
        *item_keys,
        "starttime",
        old,
        new.alias("new_rate"),
        when(new > old, "up")
        .when(new < old, "down")
        .otherwise("same")
        .alias("direction"),
        minutes_between("old_end", "starttime").alias("pause_minutes"),
    )


def infusion_chains(events: DataFrame) -> DataFrame:
    """Assign each order to an infusion chain, a connected component of linked orders.

    The chain ID is the smallest order ID in the chain. Links to missing orders are ignored.
    """
    bounds = [
        F.min("chain_start").alias("chain_start"),
        F.max("chain_end").alias("chain_end"),
    ]
    order_links = checkpoint(
        events.filter("orderid IS NOT NULL")
        .withColumnsRenamed({"starttime": "chain_start", "endtime": "chain_end"})
        .groupBy("orderid", "prev_orderid")
        .agg(*bounds)
    )
    edges = order_links.selectExpr("orderid AS a", "prev_orderid AS b").filter("a != b")
    edges = semi_join(edges, order_links.selectExpr("orderid AS b"), ["b"])
    orders = stage_to_parquet(
        order_links.groupBy("orderid")
        .agg(*bounds)
        .join(
            connected_components(edges).toDF("orderid", "chain_id"), "orderid", "left"
        )
        .withColumn("chain_id", coalesce("chain_id", "orderid"))
    )
    chains = orders.groupBy("chain_id").agg(count("*").alias("n_orders"), *bounds)
    return lookup_join(orders.select("orderid", "chain_id"), chains, "chain_id").select(
        "orderid", *chains.columns
    )


def carrier_fluid_by_drug(events: DataFrame, items: DataFrame) -> DataFrame:
    """Compute fluid creep: the carrier volume in ml administered with each drug.

    An order's fluid volume is allocated equally among its drugs. The result shows which drugs
    would be worth concentrating.
    """
    order_events = events.filter("orderid IS NOT NULL")
    drugs = checkpoint(
        order_events.filter(col("amountuom").isin(*DRUG_UNITS) & isnotnull("itemid"))
        .select("orderid", "itemid")
        .distinct()
    )
    volume_per_drug = (
        union_by_name(
            get_doses(order_events).select("orderid", delivered_volume().alias("ml")),
            drugs,
        )
        .groupBy("orderid")
        .agg(expr("try_divide(sum(ml), count(itemid)) AS ml"))
        .filter("ml IS NOT NULL")
    )
    return (
        drugs.join(volume_per_drug, "orderid")
        .groupBy("itemid")
        .agg(count("*").alias("n_orders"), F.sum("ml").alias("carrier_ml"))
        .join(items, "itemid", "left")
        .selectExpr(
            "itemid",
            "item_label",
            "item_group",
            "n_orders",
            "carrier_ml",
            "carrier_ml / n_orders AS ml_per_order",
        )
    )


def frequent_item_sets(
    events: DataFrame, min_support: float = 0.02, min_baskets: int = 10
) -> DataFrame:
    """Find frequent itemsets of two or more items started on the same day of the same stay."""
    # Items are deduplicated per basket, so basket size is bounded by the number of distinct items.
    baskets = checkpoint(
        events.dropna(subset=["stay_id", "starttime", "itemid"])
        .groupBy("stay_id", col("starttime").cast("date"))
        .agg(collect_set("itemid").alias("items"))
        .select("items")
    )
    total_baskets = baskets.count()
    min_count = max(
        min_baskets, math.ceil(Fraction(str(min_support)) * total_baskets), 1
    )
    itemsets = find_frequent_itemsets(baskets, min_count).filter(size("items") >= 2)
    return itemsets.select(
        col("items").alias("itemids"),
        size("items").alias("set_size"),
        col("freq").alias("n_baskets"),
        try_divide("freq", lit(total_baskets)).alias("basket_share"),
    )
