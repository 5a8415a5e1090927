"""Star-schema maintenance: new dimension members, insert-only loads.

Parquet tables have no MERGE, so an insert-only merge is an anti-join of
the incoming rows against the target's natural keys followed by an append.
Re-running with the same input finds every key present and appends
nothing.  New surrogate ids continue above the largest existing id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from presswire import schemas
from presswire.functions import rules as R
from presswire.functions.timecols import parse_timestamp
from presswire.operators.dedupe import first_landed
from presswire.operators.joins import bounded_broadcast, possible_matches, without_known
from presswire.operators.numbering import dense_numbers


def ids_above(df: DataFrame, existing: DataFrame, id_col: str, order_by: Sequence[Column],
              name: str) -> DataFrame:
    """Number ``df``'s rows densely from one above ``max(existing.id_col)``."""
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("__max"))
    numbered = dense_numbers(df, order_by, "__n")
    return numbered.crossJoin(F.broadcast(top)).withColumn(
        name, (F.col("__max") + F.col("__n")).cast("bigint")
    ).drop("__max", "__n")


def missing_names(seen: DataFrame, dim: DataFrame, id_col: str) -> DataFrame:
    """Names of ``seen`` absent from ``dim.name`` (exact match), with new ids."""
    new = seen.join(dim.select("name"), "name", "left_anti")
    return ids_above(new, dim, id_col, [F.col("name")], id_col)


def seen_source_names(items: DataFrame) -> DataFrame:
    """Distinct lower-cased outlet names (untrimmed), NULLs dropped."""
    return items.select(F.lower("news_site").alias("name")).filter(F.col("name").isNotNull()).distinct()


def seen_topic_names(items: DataFrame) -> DataFrame:
    """Distinct theme labels of item titles."""
    return items.select(R.theme(F.col("title")).alias("name")).distinct()


def new_dimension_rows(items: DataFrame, sources: DataFrame, topics: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New ``dim_source`` and ``dim_topic`` rows for names not yet present."""
    src = missing_names(seen_source_names(items), sources, "source_id").select(
        "source_id", "name", F.lit(None).cast("string").alias("url"),
        F.lit(None).cast("double").alias("reliability_score"),
    )
    top = missing_names(seen_topic_names(items), topics, "topic_id").select(
        "topic_id", "name", F.lit(None).cast("string").alias("category")
    )
    return src, top


def first_copy_per_url(items: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Earliest landed copy of each non-NULL url (then page, then position)."""
    return first_landed(items.filter(F.col("url").isNotNull()), ("url",), columns)


def new_fact_rows(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Incoming items whose url the fact does not hold, one per url.

    Items are first reduced to one copy per url (combined map-side), so a
    url landed very many times reaches the anti-join as a single row.  The
    fact's urls are narrowed to possible matches before they are shuffled.
    """
    firsts = first_copy_per_url(items, ["title", "summary", "published_at", "news_site"])
    return without_known(firsts, fact, ["url"])


def merge_new_articles(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Rows to append: unseen urls with parsed times and NULL metrics."""
    new = new_fact_rows(items, fact)
    keyed = ids_above(new, fact, "article_id", [F.col("url")], "article_id")
    return keyed.select(
        "article_id",
        F.lit(None).cast("bigint").alias("source_id"),
        F.lit(None).cast("bigint").alias("topic_id"),
        parse_timestamp(F.col("published_at")).alias("published_at"),
        "title", "summary", "url",
        F.lit(None).cast("bigint").alias("visits"),
        F.lit(None).cast("bigint").alias("shares"),
        F.lit(None).cast("bigint").alias("front_page_duration"),
    )


def ids_by_name(dim: DataFrame, id_col: str) -> DataFrame:
    """(name, id): the smallest id of each name in a dimension."""
    return bounded_broadcast(dim.groupBy("name").agg(F.min(id_col).alias(id_col)))


def resolve_keys(new: DataFrame, sources: DataFrame, topics: DataFrame) -> DataFrame:
    """Source id by lower-cased outlet name, topic id by title theme."""
    src = ids_by_name(sources, "source_id").withColumnRenamed("name", "__site")
    top = ids_by_name(topics, "topic_id").withColumnRenamed("name", "__theme")
    return (
        new.withColumn("__site", F.lower("news_site"))
        .withColumn("__theme", R.theme(F.col("title")))
        .join(src, "__site", "left")
        .join(top, "__theme", "left")
        .drop("__site", "__theme")
    )


def key_repairs(fact: DataFrame, items: DataFrame, sources: DataFrame, topics: DataFrame) -> DataFrame:
    """(article_id, published_date, source_id, topic_id) of fact rows whose keys can be repaired.

    A key that is NULL or not in its dimension is looked up again: the source by
    the lower-cased outlet of the url's first landed item, the topic by a name
    that equals the title, else by the title's theme.  If the lookup finds
    nothing, the key stays.  Rows with sound keys take no part.
    """
    def known(dim: DataFrame, id_col: str) -> DataFrame:
        return bounded_broadcast(dim.select(id_col, F.lit(True).alias(f"__{id_col}")).distinct())

    checked = fact.join(known(sources, "source_id"), "source_id", "left").join(known(topics, "topic_id"), "topic_id", "left")
    broken = checked.filter("__source_id IS NULL OR __topic_id IS NULL")
    urls = broken.filter("__source_id IS NULL").select("url").distinct()
    sites = first_copy_per_url(possible_matches(items, urls, ["url"]), ["news_site"]).select("url", F.lower("news_site").alias("site"))
    source = ids_by_name(sources, "source_id").select(F.col("name").alias("site"), F.col("source_id").alias("found_source"))
    topic = ids_by_name(topics, "topic_id")
    by_title = topic.select(F.col("name").alias("title"), F.col("topic_id").alias("titled_topic"))
    by_theme = topic.select(F.col("name").alias("theme"), F.col("topic_id").alias("theme_topic"))
    looked_up = (broken.withColumn("theme", R.theme(F.col("title")))
                 .join(sites, "url", "left").join(source, "site", "left").join(by_title, "title", "left").join(by_theme, "theme", "left"))
    new_source = F.when(F.col("__source_id").isNull(), F.col("found_source"))
    new_topic = F.when(F.col("__topic_id").isNull(), F.coalesce("titled_topic", "theme_topic"))
    return looked_up.filter(new_source.isNotNull() | new_topic.isNotNull()).select(
        "article_id", "published_date", F.coalesce(new_source, "source_id").alias("source_id"),
        F.coalesce(new_topic, "topic_id").alias("topic_id"))


def repeated_articles(fact: DataFrame) -> DataFrame:
    """(article_id, published_date, replaced_by) of rows whose url a smaller article id has too.

    Only hashes of the urls are grouped for the whole fact; the urls themselves
    are compared where a hash is held twice.
    """
    hashed = fact.select(F.xxhash64("url").alias("hash"), "article_id", "published_date", "url")
    twice = hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("hash")
    held = hashed.join(twice, "hash", "left_semi")
    first = held.groupBy("url").agg(F.min("article_id").alias("replaced_by"))
    return held.join(first, "url").filter("article_id != replaced_by").select("article_id", "published_date", "replaced_by")


def corrected_texts(fact: DataFrame, items: DataFrame) -> DataFrame:
    """(article_id, published_date, title, summary) of fact rows whose feed texts have changed.

    Title and summary each come from the url's latest landing that has one.
    """
    def latest(text: str):
        return F.max(F.when(F.col(text) != "", F.struct("landed_at", "page", "pos", text)))[text].alias(f"new_{text}")

    texts = items.filter("url IS NOT NULL").groupBy("url").agg(latest("title"), latest("summary"))
    new = {text: F.coalesce(f"new_{text}", text) for text in ("title", "summary")}
    changed = ~new["title"].eqNullSafe(F.col("title")) | ~new["summary"].eqNullSafe(F.col("summary"))
    return fact.select("article_id", "published_date", "url", "title", "summary").join(texts, "url").filter(changed).select(
        "article_id", "published_date", *[c.alias(text) for text, c in new.items()])


def load_rows(new: DataFrame, fact: DataFrame, sources: DataFrame, topics: DataFrame) -> DataFrame:
    """Fact rows for ``new_fact_rows``, keys resolved against the given dimensions."""
    keyed = ids_above(new, fact, "article_id", [F.col("url")], "article_id")
    resolved = resolve_keys(keyed, sources, topics)
    return resolved.select(
        "article_id", "source_id", "topic_id",
        parse_timestamp(F.col("published_at")).alias("published_at"),
        "title", "summary", "url",
        F.lit(None).cast("bigint").alias("visits"),
        F.lit(None).cast("bigint").alias("shares"),
        F.lit(None).cast("bigint").alias("front_page_duration"),
    )


def with_publication_day(fact: DataFrame) -> DataFrame:
    """Add ``published_date``, the UTC day the fact is partitioned by."""
    return fact.withColumn("published_date", F.to_date("published_at"))


def interleaved(keys: Sequence[str], bits: int = 20) -> Column:
    """A number whose bits take turns between the keys' low ``bits``.

    Rows ordered by it are near each other in every key, not only in the
    first, so file statistics help to filter by any of them.  NULL counts as 0.
    """
    low = [F.coalesce(F.col(k), F.lit(0)) for k in keys]
    turns = [(key, bit, bit * len(keys) + place) for bit in range(bits) for place, key in enumerate(reversed(low))]
    return sum((F.shiftleft(F.getbit(key, F.lit(bit)).cast("bigint"), place) for key, bit, place in turns), F.lit(0))


def clustered(fact: DataFrame, cluster_by: Sequence[str] = ("source_id", "topic_id"),
              tiebreak: str = "article_id") -> DataFrame:
    """Rows range-partitioned by day and keys and sorted within each task.

    Range partitioning samples the keys, so a day holding a third of all
    rows is split over several tasks by source and topic instead of landing
    in one; the unique ``tiebreak`` column splits even a single hot
    (day, source, topic) group.  Each task still writes few day folders.
    Source and topic take turns in the order (``interleaved``), so that
    Parquet's min/max statistics serve filters on either.
    """
    dated = with_publication_day(fact).withColumn("__place", interleaved(cluster_by))
    keys = ["published_date", "__place", *cluster_by]
    split = keys + ([tiebreak] if tiebreak in fact.columns else [])
    return dated.repartitionByRange(*split).sortWithinPartitions(*keys).drop("__place")


FACT_COLUMNS = [f.name for f in schemas.FACT_ARTICLE.fields]
