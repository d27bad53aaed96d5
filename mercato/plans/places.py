"""Corrections for misspelt place names, found without comparing every name with every other."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mercato.session import cut_lineage


def neighbour_pairs(names: DataFrame) -> DataFrame:
    """Ordered pairs (``name``, ``other``) of distinct names that one edit of one character turns into each other.

    Every name is listed without each of its characters. Names that differ in one character agree once it is
    left out at its place; a name with one character more becomes the shorter name. Both are equality joins,
    and as many names meet in one key as there are characters to put there.
    """
    places = names.where(F.length("name") > 0).select("name", F.explode(F.expr("sequence(1, length(name))")).alias("at"))
    without = places.withColumn("rest", F.expr("concat(substring(name, 1, at - 1), substring(name, at + 1))"))
    other = without.select("at", "rest", F.col("name").alias("other"))
    replaced = without.join(other, ["at", "rest"]).where("name <> other").select("name", "other")
    longer = without.select("name", F.col("rest").alias("other")).distinct().join(names.select(F.col("name").alias("other")), "other").select("name", "other")
    return replaced.union(longer).union(longer.select("other", "name"))


def place_name_repair(city_variants: DataFrame) -> DataFrame:
    """For each city name with a commoner neighbour: that neighbour, as the likely right spelling.

    ``city_variants`` has one row per normalised name (``city_key``) with its ``customer_rows`` and ``seller_rows``.
    """
    names = cut_lineage(city_variants.select(F.col("city_key").alias("name"), (F.col("customer_rows") + F.col("seller_rows")).alias("rows")))
    found = neighbour_pairs(names).join(names.select(F.col("name").alias("other"), F.col("rows").alias("other_rows")), "other")
    best = found.groupBy("name").agg(F.min(F.struct((-F.col("other_rows")).alias("less"), "other")).alias("best"), F.count(F.lit(1)).alias("neighbours"))
    return (names.join(best, "name").where(-F.col("best.less") > F.col("rows"))
            .select(F.col("name").alias("city_key"), F.col("best.other").alias("suggested_city"), F.col("rows").alias("city_rows"),
                    (-F.col("best.less")).alias("suggested_rows"), "neighbours"))
