"""Keyword, category and entity functions callable from Spark SQL.

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``), so
SQL callers get the same JVM expressions as the DataFrame helpers, with
no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from presswire.functions import rules as R
from presswire.functions.text import frequent_keywords_sql


def register_sql_functions(spark: SparkSession, k: int = 5) -> list[str]:
    """Register ``extract_keywords``, ``classify_article`` and ``identify_entities``.

    * ``extract_keywords(text)``: the ``k`` most frequent word tokens, ', '-joined.
    * ``classify_article(text)``: Launch / Rocket / Space / General.
    * ``identify_entities(text)``: map with keys ``companies`` and ``places``,
      each the ', '-joined dictionary matches.
    """
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION extract_keywords(text STRING) RETURNS STRING "
        f"RETURN {frequent_keywords_sql('text', k)}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION classify_article(text STRING) RETURNS STRING "
        f"RETURN {R.rules_sql('text', R.CATEGORY_RULES, R.CATEGORY_DEFAULT)}"
    )
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION identify_entities(text STRING) "
        "RETURNS MAP<STRING, STRING> RETURN map("
        f"'companies', {R.dictionary_sql('text', R.COMPANIES)}, "
        f"'places', {R.dictionary_sql('text', R.PLACES)})"
    )
    return ["extract_keywords", "classify_article", "identify_entities"]
