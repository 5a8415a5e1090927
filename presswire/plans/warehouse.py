"""Warehouse loads, dimension upkeep, partitioned layout, exports and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from presswire import schemas
from presswire.operators import reports
from presswire.operators import warehouse as W
from presswire.plans.common import table
from presswire.session import new_run_dir, use_utc
from presswire.sources import feeds
from presswire.sources.tables import Warehouse, has_files

STAR_TABLES = ("dim_source", "dim_topic", "fact_article")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return feeds.read_feed_items(spark, f"{data_dir.rstrip('/')}/feed_items.parquet")


def create_star_schema(wh: Warehouse) -> None:
    """Create empty dimension and fact tables unless they exist."""
    wh.create_if_missing("dim_source", schemas.DIM_SOURCE)
    wh.create_if_missing("dim_topic", schemas.DIM_TOPIC)
    fact = StructType(schemas.FACT_ARTICLE.fields + [StructField("published_date", DateType(), True)])
    wh.create_if_missing("fact_article", fact, ["published_date"])


def seed_warehouse(spark: SparkSession, data_dir: str, wh: Warehouse) -> None:
    """Load the current star schema export into a writable warehouse."""
    wh.overwrite(table(spark, data_dir, "news_sources"), "dim_source")
    wh.overwrite(table(spark, data_dir, "news_topics"), "dim_topic")
    fact = table(spark, data_dir, "article_facts").select(*W.FACT_COLUMNS)
    wh.overwrite(W.clustered(fact), "fact_article", ["published_date"])


def add_dimension_members(spark: SparkSession, wh: Warehouse, items: DataFrame, run_dir: str) -> DataFrame:
    """Append unseen outlet names and theme labels to the two dimensions."""
    src, top = W.new_dimension_rows(items, wh.table("dim_source"), wh.table("dim_topic"))
    src.write.mode("overwrite").parquet(f"{run_dir}/new_sources")
    top.write.mode("overwrite").parquet(f"{run_dir}/new_topics")
    src = spark.read.parquet(f"{run_dir}/new_sources")
    top = spark.read.parquet(f"{run_dir}/new_topics")
    wh.append(src, "dim_source")
    wh.append(top, "dim_topic")
    return src.select(F.lit("source").alias("dimension"), "name", F.col("source_id").alias("id")).unionByName(
        top.select(F.lit("topic").alias("dimension"), "name", F.col("topic_id").alias("id"))
    )


def build_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """New outlet and theme names appended to the dimensions with dense ids."""
    run_dir = new_run_dir(spark, "build_dimensions")
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    wh.overwrite(table(spark, data_dir, "news_sources"), "dim_source")
    wh.overwrite(table(spark, data_dir, "news_topics"), "dim_topic")
    return add_dimension_members(spark, wh, _items(spark, data_dir), run_dir)


def merge_into(spark: SparkSession, wh: Warehouse, target: str, items: DataFrame, run_dir: str) -> DataFrame:
    """Insert-only merge of unseen urls into ``target``; returns the new rows."""
    new = W.merge_new_articles(wh.table(target), items)
    new.write.mode("overwrite").parquet(f"{run_dir}/merge_batch")
    batch = spark.read.parquet(f"{run_dir}/merge_batch")
    wh.append(batch, target)
    return batch


def merge_new_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed article table after an insert-only merge of raw items."""
    run_dir = new_run_dir(spark, "merge_new_articles")
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    wh.overwrite(table(spark, data_dir, "article_facts").select(*W.FACT_COLUMNS), "articles_processed")
    merge_into(spark, wh, "articles_processed", _items(spark, data_dir), run_dir)
    return wh.table("articles_processed").select(
        "article_id", "url", "published_at", "title", "summary", "source_id", "topic_id",
        "visits", "shares", "front_page_duration",
    )


def daily_load(spark: SparkSession, wh: Warehouse, items: DataFrame, run_dir: str) -> DataFrame:
    """One daily load: new sources, new fact rows by day, refreshed reports.

    Returns the fact rows this run appended.  A rerun over the same items
    finds every url loaded and appends nothing.
    """
    create_star_schema(wh)
    fact = wh.table("fact_article")
    W.new_fact_rows(items, fact).write.parquet(f"{run_dir}/new_items")
    new_items = spark.read.parquet(f"{run_dir}/new_items")
    sources = wh.table("dim_source")
    seen = new_items.select(F.lower("news_site").alias("name")).filter(F.col("name").isNotNull()).distinct()
    new_src = W.missing_names(seen, sources, "source_id")
    new_src.write.mode("overwrite").parquet(f"{run_dir}/new_sources")
    wh.append(
        spark.read.parquet(f"{run_dir}/new_sources").select(
            "source_id", "name", F.lit(None).cast("string").alias("url"),
            F.lit(None).cast("double").alias("reliability_score"),
        ),
        "dim_source",
    )
    rows = W.load_rows(new_items, fact, wh.table("dim_source"), wh.table("dim_topic"))
    rows.select(*W.FACT_COLUMNS).write.mode("overwrite").parquet(f"{run_dir}/fact_batch")
    batch = spark.read.parquet(f"{run_dir}/fact_batch")
    wh.append(W.clustered(batch), "fact_article", ["published_date"])
    fact = wh.table("fact_article")
    wh.overwrite(reports.monthly_topic_trends(fact, wh.table("dim_topic")), "monthly_topic_trends")
    wh.overwrite(reports.influential_sources(fact, wh.table("dim_source")), "influential_sources")
    return batch.select(
        "article_id", "source_id", "topic_id", "published_at", "title", "summary", "url", "visits", "shares"
    )


def daily_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows appended by a daily load of newly seen feed items."""
    run_dir = new_run_dir(spark, "daily_warehouse_load")
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    seed_warehouse(spark, data_dir, wh)
    return daily_load(spark, wh, _items(spark, data_dir), run_dir)


def write_partitioned_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact stored by publication day, clustered by source and topic."""
    run_dir = new_run_dir(spark, "write_partitioned_fact")
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    fact = table(spark, data_dir, "article_facts").select(*W.FACT_COLUMNS)
    create_star_schema(wh)
    return wh.overwrite_partitions(W.clustered(fact), "fact_article").select(*W.FACT_COLUMNS, "published_date")


CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def export_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, fields quoted where needed and inner quotes doubled."""
    (df.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP).csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("quote", '"').option("escape", '"').option("timestampFormat", CSV_TIMESTAMP)
            .option("mode", "FAILFAST").csv(path))


def export_training_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the fact as headed CSV and read it back with the fact schema."""
    path = f"{new_run_dir(spark, 'export_training_csv')}/training_csv"
    export_csv(table(spark, data_dir, "article_facts").select(*W.FACT_COLUMNS), path)
    return read_csv_export(spark, path, schemas.FACT_ARTICLE)


def export_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fact as ORC and read it back."""
    path = f"{new_run_dir(spark, 'export_orc')}/fact_orc"
    table(spark, data_dir, "article_facts").select(*W.FACT_COLUMNS).write.mode("overwrite").orc(path)
    return spark.read.schema(schemas.FACT_ARTICLE).orc(path)


def table_report(spark: SparkSession, database: str, required, must_have_rows=("article_facts",)) -> DataFrame:
    """Existence and row count of required catalog tables, as rows.

    Counts are Spark aggregates over each present table, unioned into one
    report; a missing table gives ``present = false`` and no count.
    """
    parts = []
    for name in required:
        full = f"{database}.{name}"
        if spark.catalog.tableExists(full):
            n = spark.table(full).agg(F.count(F.lit(1)).alias("row_count"))
            parts.append(n.select(F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count"))
        else:
            parts.append(spark.range(1).select(
                F.lit(name).alias("table_name"), F.lit(False).alias("present"),
                F.lit(None).cast("bigint").alias("row_count"),
            ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    needs_rows = F.col("table_name").isin(*must_have_rows)
    ok = F.col("present") & (~needs_rows | (F.coalesce(F.col("row_count"), F.lit(0)) > 0))
    return out.withColumn("ok", ok)


def check_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the star schema tables exist and the fact has rows."""
    use_utc(spark)
    run_dir = new_run_dir(spark, "check_tables")
    wh = Warehouse(spark, f"{run_dir}/warehouse")
    for name in ("news_sources", "news_topics", "article_facts"):
        path = f"{data_dir.rstrip('/')}/{name}.parquet"
        if has_files(spark, path):
            wh.register(name, path)
    return table_report(spark, wh.database, ("news_sources", "news_topics", "article_facts"))
