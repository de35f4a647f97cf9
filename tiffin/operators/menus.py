"""Dishes that a restaurant's peers sell well and it doesn't sell at all."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiffin.operators.ranking import top_k_per_group


def menu_gaps(lines: DataFrame, restaurants: DataFrame, k: int = 5) -> DataFrame:
    """The k best-selling dishes of each restaurant's peers that it has never sold.

    ``lines`` are distinct stored lines with ``restaurant_id``, ``item_name`` and
    ``veg_flag``. Peers are the other restaurants of the same primary cuisine. A
    restaurant that only ever sold vegetarian dishes is shown only such dishes.
    ``units`` and ``peers`` tell how many were sold and by how many restaurants;
    ties go to the smaller dish id. Restaurants without orders get the best
    sellers of their cuisine.

    A restaurant that sold n dishes finds k others among the first n + k of its
    cuisine, so only these places are compared with its own dishes.
    """
    is_veg = F.coalesce(F.col("veg_flag") == "Veg", F.lit(False))
    sold = (lines.join(restaurants.select("restaurant_id", "primary_cuisine"), "restaurant_id")
            .groupBy("primary_cuisine", "restaurant_id", "item_id", "item_name",
                     is_veg.alias("veg")).agg(F.sum("quantity").alias("units")))
    best = Window.partitionBy("primary_cuisine", "only_veg").orderBy(F.desc("units"), "item_id")
    ranked = (sold.groupBy("primary_cuisine", "item_id", "item_name", "veg")
              .agg(F.sum("units").alias("units"), F.count("*").alias("peers"))
              .withColumn("only_veg", F.explode(F.when(F.col("veg"), F.array(
                  F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))))
              .withColumn("place", F.row_number().over(best)).drop("veg"))
    own = sold.groupBy("restaurant_id").agg(F.count("*").alias("dishes"),
                                            F.bool_and("veg").alias("only_veg"))
    places = F.sequence(F.lit(1), (F.coalesce("dishes", F.lit(0)) + k).cast("int"))
    gaps = (restaurants.select("restaurant_id", "primary_cuisine").join(own, "restaurant_id", "left")
            .select("restaurant_id", "primary_cuisine", F.explode(places).alias("place"),
                    F.coalesce("only_veg", F.lit(False)).alias("only_veg"))
            .join(ranked, ["primary_cuisine", "only_veg", "place"])
            .join(sold.select("restaurant_id", "item_id"), ["restaurant_id", "item_id"],
                  "left_anti"))
    return top_k_per_group(gaps, ["restaurant_id"], [F.asc("place")], k).select(
        "restaurant_id", "rank", "item_id", "item_name", F.col("units").cast("bigint"), "peers")
