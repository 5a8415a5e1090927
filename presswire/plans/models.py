"""Training and scoring jobs for popularity and topic models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.operators import models as M
from presswire.operators import reports
from presswire.operators.warehouse import first_copy_per_url
from presswire.plans.common import table
from presswire.session import new_run_dir, use_utc
from presswire.sources import feeds


def train_popularity_model(spark: SparkSession, data_dir: str, model_dir: str) -> PipelineModel:
    """Fit impact ~ source + title + visits + shares and save the pipeline."""
    rows = M.popularity_rows(table(spark, data_dir, "article_facts"), table(spark, data_dir, "news_sources"))
    model = M.fit_popularity(rows)
    model.write().overwrite().save(model_dir)
    return model


def train_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted weights of visits and shares in the impact regression."""
    model_dir = f"{new_run_dir(spark, 'train_popularity')}/model"
    model = train_popularity_model(spark, data_dir, model_dir)
    return spark.createDataFrame(M.numeric_weights(model, ["visits", "shares"]), "feature string, coefficient double")


def predict_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores from the saved popularity model: title, source, predicted impact."""
    model_dir = f"{new_run_dir(spark, 'predict_popularity')}/model"
    train_popularity_model(spark, data_dir, model_dir)
    model = PipelineModel.load(model_dir)
    rows = M.popularity_rows(
        table(spark, data_dir, "article_facts"), table(spark, data_dir, "news_sources"), how="left"
    )
    return model.transform(rows).select(
        "article_id", "title", F.col("source_name").alias("source"),
        F.col("prediction").alias("predicted_impact"),
    )


def train_weighted_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """0.7·visits + 0.3·shares regressed on z-scores, source, title, time, category.

    The z-score statistics (over all fact rows) are saved next to the model,
    since scoring new rows must standardise with the training statistics.
    """
    run = new_run_dir(spark, "train_weighted_popularity")
    fact = table(spark, data_dir, "article_facts")
    stats = reports.engagement_stats(fact)
    stats.write.mode("overwrite").parquet(f"{run}/model_stats")
    stats = spark.read.parquet(f"{run}/model_stats")
    z = reports.engagement_zscores(fact)
    rows = (
        fact.join(z, "article_id")
        .join(table(spark, data_dir, "news_sources").select("source_id", F.col("name").alias("source")), "source_id")
        .join(table(spark, data_dir, "news_topics").select("topic_id", "category"), "topic_id", "left")
        .filter(F.col("visits").isNotNull() & F.col("shares").isNotNull())
        .select(
            "article_id", "source",
            F.coalesce(F.col("title"), F.lit("")).alias("title_text"),
            F.coalesce(F.col("category"), F.lit("(none)")).alias("category"),
            F.coalesce(F.col("visits_z"), F.lit(0.0)).alias("visits_z"),
            F.coalesce(F.col("shares_z"), F.lit(0.0)).alias("shares_z"),
            F.coalesce(F.col("front_page_duration"), F.lit(0)).cast("double").alias("front_page_minutes"),
            F.col("front_page_duration").isNull().cast("double").alias("front_page_missing"),
            (F.lit(0.7) * F.col("visits") + F.lit(0.3) * F.col("shares")).cast("double").alias("label"),
        )
    )
    pipeline = M.regression_pipeline(
        ["visits_z", "shares_z", "front_page_minutes", "front_page_missing"], ["source", "category"], "label"
    )
    model = pipeline.fit(rows)
    model.write().overwrite().save(f"{run}/model")
    return model.transform(rows).select("article_id", "label", "prediction")


def labelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = table(spark, data_dir, "labeled_titles").filter(
        F.col("topic").isNotNull() & F.col("title").isNotNull()
    )
    return rows.select("label_id", "topic", "news_site", F.col("title").alias("title_text"))


def train_topic_model(spark: SparkSession, data_dir: str, model_dir: str):
    """Fit the topic classifier on rows with ``label_id % 5 != 0``; save it."""
    rows = labelled_titles(spark, data_dir)
    train = rows.filter(F.col("label_id") % 5 != 0)
    test = rows.filter(F.col("label_id") % 5 == 0)
    model = M.topic_pipeline().fit(train)
    model.write().overwrite().save(model_dir)
    return model, train, test


def train_topic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the topic classifier against the majority guess."""
    model, train, test = train_topic_model(spark, data_dir, f"{new_run_dir(spark, 'train_topic_classifier')}/model")
    top = train.groupBy("topic").count().orderBy(F.col("count").desc(), F.col("topic")).limit(1)
    majority = top.select(F.col("topic").alias("__major"))
    scored = M.decode_topics(model, model.transform(test)).crossJoin(F.broadcast(majority))
    test_stats = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg((F.col("topic") == F.col("__major")).cast("double")).alias("majority_accuracy"),
        F.avg((F.col("topic") == F.col("predicted_topic")).cast("double")).alias("accuracy"),
    )
    n_train = train.agg(F.count(F.lit(1)).alias("n_train"))
    return n_train.crossJoin(test_stats).select("n_train", "n_test", "majority_accuracy", "accuracy")


def predict_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """A topic for every distinct feed item url from the saved classifier."""
    use_utc(spark)
    model_dir = f"{new_run_dir(spark, 'predict_topic')}/model"
    train_topic_model(spark, data_dir, model_dir)
    model = PipelineModel.load(model_dir)
    items = feeds.read_feed_items(spark, f"{data_dir.rstrip('/')}/feed_items.parquet")
    first = first_copy_per_url(items, ["title", "news_site"])
    rows = first.select(
        "url", "title", "news_site", F.coalesce(F.col("title"), F.lit("")).alias("title_text"),
        F.lit("").alias("topic"),
    )
    scoring = model.copy()
    scoring.stages[0].setHandleInvalid("keep")
    scored = M.decode_topics(model, scoring.transform(rows))
    return scored.select("url", "title", "news_site", "predicted_topic")
