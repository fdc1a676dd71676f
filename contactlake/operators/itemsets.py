"""Frequent itemset mining with a size limit, using level-wise Apriori search (Agrawal and Srikant, 1994).

MLlib's FP-growth cannot limit itemset size, so one frequent basket of 40 items would make it enumerate 2^40 sets.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    explode,
    posexplode,
    product,
    size,
    sort_array,
)

from contactlake.operators.grouping import count_rows
from contactlake.operators.joins import join_lookup, union_all
from contactlake.sources.scratch import materialize


def frequent_itemsets(
    df: DataFrame,
    basket_column: str,
    item_column: str,
    min_support: float,
    min_count: int,
    max_size: int,
) -> DataFrame:
    """Return the frequent itemsets of size 2 to `max_size` as sorted `items`, with their `support` count and `lift`.

    `df` has one row per basket and item. An itemset must occur in at least `min_count` baskets and a `min_support`
    fraction of all baskets. Lift is its relative support divided by the product of its items' relative supports.
    """
    basket_items = materialize(
        df.select(basket_column, item_column).toDF("basket", "item"), "items"
    )
    basket_count = basket_items.select("basket").distinct().count()
    is_frequent = col("support") >= max(
        min_count, math.ceil(Fraction(str(min_support)) * basket_count)
    )
    frequent_items = count_rows(basket_items, ["item"], "support").filter(is_frequent)

    # Collect only frequent items. There are at most (mean basket size / min_support) of them, regardless of data size.
    grouped = join_lookup(
        basket_items, frequent_items.select("item"), "item", "semi"
    ).groupBy("basket")
    baskets = count_rows(
        grouped.agg(sort_array(collect_list("item")).alias("rest")), ["rest"], "copies"
    )
    occurrences = _extend_itemsets(
        materialize(baskets, "baskets").withColumn("items", F.slice("rest", 1, 0))
    )
    levels = []
    for _ in range(2, max_size + 1):
        candidates = _extend_itemsets(occurrences)
        frequent_sets = (
            candidates.groupBy("items")
            .agg(F.sum("copies").alias("support"))
            .filter(is_frequent)
        )
        levels.append(materialize(frequent_sets, "itemsets"))
        occurrences = join_lookup(
            candidates, levels[-1].select("items"), "items", "semi"
        )

    exploded = union_all(levels).withColumn("item", explode("items"))
    item_supports = frequent_items.select(
        "item", (col("support") / basket_count).alias("share")
    )
    lift = col("support") / basket_count / product("share")
    return (
        join_lookup(exploded, item_supports, "item")
        .groupBy("items", "support")
        .agg(lift.alias("lift"))
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Generate candidates by extending each itemset with each subsequent item in its basket."""
    return occurrences.select("*", posexplode("rest").alias("index", "item")).select(
        array_append("items", col("item")).alias("items"),
        F.slice("rest", col("index") + 2, size("rest")).alias("rest"),
        "copies",
    )
