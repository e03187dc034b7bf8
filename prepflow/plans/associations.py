"""Ingredient keywords that occur together in recipes."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepflow.functions.text import lower_characters
from prepflow.plans.export_reports import texts_holding
from prepflow.plans.tables import recipe_exports, search_terms


def frequent_keyword_sets(recipes: DataFrame, keywords: DataFrame, percent: int = 5) -> DataFrame:
    """Sets of two or more ``keywords`` (wanted) that at least ``percent`` of the ``recipes`` (url, ingredients) hold together.

    Several rows of a url are one recipe.  Returns items (sorted), recipes, and lift: how many
    times more often the set occurs than it would if its keywords were spread independently.
    """
    texts = recipes.where("url IS NOT NULL").select("url", lower_characters(F.col("ingredients")).alias("text"))
    baskets = texts_holding(texts.where("text IS NOT NULL").distinct(), keywords).groupBy("url").agg(F.collect_set("wanted").alias("items")).select("items").checkpoint()
    total, filled = texts.select("url").distinct().count(), baskets.count()
    least = -(-total * percent // 100)
    # The share that FPGrowth takes is turned into a count again; half a recipe less keeps rounding from raising it.
    found = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0) / max(filled, 1)).fit(baskets).freqItemsets
    sets = found.select(F.array_sort("items").alias("items"), F.col("freq").alias("recipes")).checkpoint()
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("recipes") / total).alias("share"))
    chance = sets.where(F.size("items") > 1).select("items", "recipes", F.explode("items").alias("item")).join(single, "item")
    return chance.groupBy("items", "recipes").agg(F.product("share").alias("chance")).select("items", "recipes", (F.col("recipes") / total / F.col("chance")).alias("lift"))


def ingredient_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored search terms go together in the exported recipes."""
    terms = search_terms(spark, data_dir).select(lower_characters(F.btrim("term", F.lit(" \t\n\r\f\v"))).alias("wanted"))
    return frequent_keyword_sets(recipe_exports(spark, data_dir), terms.where("wanted <> ''"))


#: Reference SQL (DuckDB) that grows the sets keyword by keyword.
INGREDIENT_ASSOCIATIONS_REFERENCE_SQL = """
WITH RECURSIVE terms AS (
  SELECT DISTINCT lower(trim(term, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS item FROM search_terms
),
total AS (SELECT count(DISTINCT url) AS n FROM recipe_exports),
single AS (
  SELECT item, list(DISTINCT url) AS urls FROM terms JOIN recipe_exports ON contains(lower(ingredients), item)
  WHERE item <> '' AND url IS NOT NULL GROUP BY item
),
often AS (SELECT item, urls, len(urls) / n::DOUBLE AS share, n FROM single, total WHERE len(urls) * 20 >= n),
sets AS (
  SELECT [item] AS items, urls, share AS chance, n FROM often
  UNION ALL
  SELECT list_append(items, o.item), list_intersect(s.urls, o.urls), chance * share, s.n
  FROM sets s JOIN often o ON o.item > s.items[-1] AND len(list_intersect(s.urls, o.urls)) * 20 >= s.n
)
SELECT items, len(urls) AS recipes, len(urls) / n / chance AS lift FROM sets WHERE len(items) > 1"""
