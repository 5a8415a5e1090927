"""MLlib pipelines for article popularity and title topics.

Feature preparation lives inside each saved ``PipelineModel`` (indexers,
encoders, tokenisers, hashing), so scoring applies exactly the training
transformation.  Training is distributed: MLlib's least squares and naive
Bayes aggregate sufficient statistics across partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IndexToString,
    OneHotEncoder,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TITLE_BUCKETS = 64


def title_term_stages(input_col: str = "title_text", prefix: str = "title",
                      buckets: int | None = TITLE_BUCKETS) -> list:
    """Lower-case ASCII word tokens, stop words removed, then hashed counts or
    (with ``buckets=None``) term presence over the fitted vocabulary."""
    stages = [
        RegexTokenizer(inputCol=input_col, outputCol=f"{prefix}_raw", pattern="\\W", toLowercase=True),
        StopWordsRemover(inputCol=f"{prefix}_raw", outputCol=f"{prefix}_terms"),
    ]
    if buckets:
        stages.append(HashingTF(inputCol=f"{prefix}_terms", outputCol=f"{prefix}_vec", numFeatures=buckets))
    else:
        stages.append(CountVectorizer(inputCol=f"{prefix}_terms", outputCol=f"{prefix}_vec", binary=True,
                                      vocabSize=(1 << 31) - 1))
    return stages


def category_stages(col: str) -> list:
    """Index a string column (unseen and NULL kept) and one-hot encode it."""
    return [
        StringIndexer(inputCol=col, outputCol=f"{col}_idx", handleInvalid="keep"),
        OneHotEncoder(inputCol=f"{col}_idx", outputCol=f"{col}_vec", handleInvalid="keep"),
    ]


def regression_pipeline(numeric: Sequence[str], categorical: Sequence[str], label: str) -> Pipeline:
    """Unregularised least squares on numeric, categorical and title features.

    Numeric features come first in the assembled vector, so their fitted
    weights are ``coefficients[0:len(numeric)]``.
    """
    stages: list = []
    for c in categorical:
        stages += category_stages(c)
    stages += title_term_stages()
    assembler = VectorAssembler(
        inputCols=[*numeric, *[f"{c}_vec" for c in categorical], "title_vec"],
        outputCol="features", handleInvalid="keep",
    )
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          regParam=0.0, elasticNetParam=0.0, solver="auto", standardization=False)
    return Pipeline(stages=[*stages, assembler, lr])


def popularity_rows(fact: DataFrame, sources: DataFrame, how: str = "inner") -> DataFrame:
    """Fact rows with source name, title text and the plain impact label."""
    named = fact.join(sources.select("source_id", F.col("name").alias("source")), "source_id", how)
    return named.filter(F.col("visits").isNotNull() & F.col("shares").isNotNull()).select(
        "article_id", "title",
        F.coalesce(F.col("source"), F.lit("(none)")).alias("source"),
        F.col("source").alias("source_name"),
        F.coalesce(F.col("title"), F.lit("")).alias("title_text"),
        F.col("visits").cast("double").alias("visits"),
        F.col("shares").cast("double").alias("shares"),
        (F.col("visits") + F.col("shares")).cast("double").alias("impact"),
    )


def fit_popularity(rows: DataFrame) -> PipelineModel:
    return regression_pipeline(["visits", "shares"], ["source"], "impact").fit(rows)


def numeric_weights(model: PipelineModel, names: Sequence[str]) -> list[tuple[str, float]]:
    """Fitted weights of the leading numeric features (a handful of scalars)."""
    coef = model.stages[-1].coefficients
    return [(n, float(coef[i])) for i, n in enumerate(names)]


def topic_pipeline() -> Pipeline:
    """Naive Bayes over title term counts and the outlet, topic labels decoded."""
    label = StringIndexer(inputCol="topic", outputCol="label")
    stages = [
        label,
        *title_term_stages(buckets=None),
        *category_stages("news_site"),
        VectorAssembler(inputCols=["title_vec", "news_site_vec"], outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ]
    return Pipeline(stages=stages)


def decode_topics(model: PipelineModel, scored: DataFrame) -> DataFrame:
    """Map predicted label indices back to topic names."""
    labels = model.stages[0].labels
    return IndexToString(inputCol="prediction", outputCol="predicted_topic", labels=labels).transform(scored)
