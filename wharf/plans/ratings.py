"""Items with the mean of their ratings; unrated items drop out.

Ratings are averaged per item before the join (a partial aggregate on every task, so a
heavily rated item costs one row per task in the shuffle), then joined to the items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.operators.relational import group_mean, inner_join
from wharf.plans.common import warehouse_for
from wharf.sinks.warehouse import Warehouse


def mean_ratings(items: DataFrame, ratings: DataFrame) -> DataFrame:
    """``items`` (``id``, ``title``) and ``ratings`` (``item_id``, ``rating``) to
    ``id``, ``title``, ``avg_rating`` for every item with at least one rating row."""
    means = group_mean(ratings, "item_id", "rating", "avg_rating").withColumnRenamed("item_id", "id")
    return inner_join(items, means, ["id"]).select("id", "title", F.col("avg_rating").cast("double"))


def average_rating_load(spark: SparkSession, items: DataFrame, ratings: DataFrame,
                        warehouse: Warehouse | None = None) -> DataFrame:
    """Replace the rated-items table (rows and schema) and return it."""
    wh = warehouse_for(spark, warehouse)
    wh.replace("item_ratings", mean_ratings(items, ratings))
    return wh.read("item_ratings")
