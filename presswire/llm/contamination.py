"""Finding benchmark passages in a corpus with a positional inverted index.

Every run of ten benchmark words is a phrase.  A first pass over the corpus
counts the benchmark's words.  A second pass stores postings (word, document,
position) of each phrase's two rarest words only, so frequent words never
make postings.  The two lists, shifted by the words' places in the phrase,
are intersected.  Where both agree, the words around the posting, which it
carries, decide whether the whole phrase is there.

Everything is DataFrame operations.  The document side is never joined by a
frequent word, and no group is gathered whole except the words of a phrase
and the matches of one document.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table, staged
from presswire.operators.joins import bounded_broadcast

PHRASE_WORDS = 10
#: Stands after a document's last word; its position is the number of words.
END = ""


def words(text: str | Column) -> Column:
    """Words of a text: digits, ASCII letters in lower case, and all beyond ASCII."""
    low = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_phrases(benchmark: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(phrase, item): each run of ten words; a shorter item is one phrase."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), words(F.col(text_col)).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (PHRASE_WORDS - 1), F.lit(1)))
    return (items.filter(F.size("words") > 0).select("item", "words", F.explode(starts).alias("at"))
            .select(F.array_join(F.slice("words", F.col("at"), PHRASE_WORDS), " ").alias("phrase"), "item").distinct())


def rarest_words(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per phrase, its two rarest words in ``docs.words`` and their places.

    Phrases with a word that the corpus lacks can't occur and are left out.
    A phrase of one word has that word twice.
    """
    terms = phrases.select("phrase").distinct().select("phrase", F.posexplode(F.split("phrase", " ")).alias("place", "term"))
    wanted = bounded_broadcast(terms.select("term").distinct())
    counts = docs.select(F.explode("words").alias("term")).join(wanted, "term").groupBy("term").agg(
        F.count(F.lit(1)).alias("n"))
    ranked = (terms.join(counts, "term", "left").groupBy("phrase")
              .agg(F.sort_array(F.collect_list(F.struct("n", "term", "place"))).alias("by_count")))
    known = ranked.filter(F.col("by_count")[0]["n"].isNotNull())
    second = F.coalesce(F.get("by_count", F.lit(1)), F.col("by_count")[0])
    return known.select("phrase", F.col("by_count")[0].alias("first"), second.alias("second"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc, position, around, before) of ``terms`` in ``docs.words``.

    ``around`` holds the words near the posting, ``before`` of which come
    before it.  Each document also has one posting of ``END``.
    """
    reach = PHRASE_WORDS - 1
    wanted = bounded_broadcast(terms.select("term").union(terms.sparkSession.range(1).select(F.lit(END))))
    before = F.least(F.col("position"), F.lit(reach))
    return (docs.select("doc", "words", F.posexplode(F.concat("words", F.array(F.lit(END)))).alias("position", "term"))
            .join(wanted, "term")
            .select("term", "doc", "position", before.alias("before"), F.when(
                F.col("term") != END, F.slice("words", F.col("position") - before + 1, before + PHRASE_WORDS)).alias("around")))


def _placed(index: DataFrame, phrases: DataFrame, which: str) -> DataFrame:
    """Postings of the phrases' ``which`` word, with where the phrase would start."""
    keyed = bounded_broadcast(phrases.select("phrase", F.col(which)["term"].alias("term"), F.col(which)["place"].alias("place")))
    return index.join(keyed, "term").withColumn("start", F.col("position") - F.col("place")).filter("start >= 0")


def exact_matches(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """(doc, start, phrase) of every place where a phrase occurs word for word."""
    size = F.size(F.split("phrase", " "))
    first = F.col("before") - F.col("place") + 1
    there = F.when(first >= 1, F.array_join(F.slice("around", first, size), " ") == F.col("phrase"))
    both = _placed(index, phrases, "second").select("doc", "start", "phrase")
    return _placed(index, phrases, "first").join(both, ["doc", "start", "phrase"], "left_semi").filter(there).select(
        "doc", "start", "phrase")


def near_matches(index: DataFrame, phrases: DataFrame, distance: int) -> DataFrame:
    """(doc, phrase) where the phrase's two rarest words are at most ``distance`` apart.

    Finds reworded copies.  Positions meet by neighbouring buckets of
    ``distance`` words, so far-apart postings are never paired.
    """
    bucket = F.floor(F.col("position") / distance)
    a = _placed(index, phrases, "first").select("doc", "phrase", "position", F.explode(
        F.array(bucket - 1, bucket, bucket + 1)).alias("bucket"))
    b = _placed(index, phrases, "second").select("doc", "phrase", F.col("position").alias("other"), bucket.alias("bucket"))
    return a.join(b, ["doc", "phrase", "bucket"]).filter(
        F.abs(F.col("position") - F.col("other")) <= distance).select("doc", "phrase").distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Words of each document that lie in a benchmark phrase.

    Returns the id, ``n_words``, ``n_hit`` (words covered by any phrase) and
    ``items`` (sorted ids, as text, of the items whose phrases occur).  A null
    text, or one without words, has zeros and no items.  Repeated items count
    once.  Document ids must be unique.
    """
    split = docs.select(F.col(id_col).alias("doc"), words(F.col(text_col)).alias("words"))
    named = staged(benchmark_phrases(benchmark, item_col, item_text_col), "benchmark-phrases")
    phrases = staged(rarest_words(split, named), "rarest-words")
    terms = phrases.select(F.explode(F.array("first.term", "second.term")).alias("term")).distinct()
    index = staged(positional_index(split, terms), "positional-index")

    matches = exact_matches(index, phrases)
    spans = matches.select("doc", "start", (F.col("start") + F.size(F.split("phrase", " "))).alias("end"), "phrase")
    earlier = Window.partitionBy("doc").orderBy("start", "end", "phrase").rowsBetween(Window.unboundedPreceding, -1)
    new = F.greatest(F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0))), F.lit(0))
    hits = spans.withColumn("new", new).groupBy("doc").agg(F.sum("new").alias("n_hit"))
    items = (matches.select("doc", "phrase").distinct().join(bounded_broadcast(named), "phrase")
             .groupBy("doc").agg(F.sort_array(F.collect_set("item")).alias("items")))
    return (index.filter(F.col("term") == END).select("doc", F.col("position").cast("long").alias("n_words"))
            .join(hits, "doc", "left").join(items, "doc", "left")
            .select(F.col("doc").alias(id_col), "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = find_contamination(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
