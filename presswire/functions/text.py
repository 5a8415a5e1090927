"""Tokenisers and per-document text statistics as JVM column expressions.

Per-document work (token counts, top keywords) is done inside each row
with higher-order functions: the tokens are sorted once and the runs of
equal tokens measured, which is O(n log n) per document and needs no
shuffle.  Exploding every token and grouping would move the whole corpus
across the network instead.

The builders return SQL text so the same logic backs both the DataFrame
helpers and the SQL-callable functions of ``functions.sqlfuncs``.

Three tokenisers exist on purpose and disagree on accents and
punctuation: ``word_tokens`` (Unicode word runs), ``whitespace_terms``
(split at each white-space character) and MLlib's ``RegexTokenizer``
splitting at ``\\W`` (ASCII word characters only) for titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximal runs of Unicode letters, digits and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"

# A capitalised name span: words of an upper-case letter followed by letters
# or digits, separated by single spaces.  It doesn't start inside a word.
NAME_SPAN_PATTERN = r"(?<![\p{L}\p{N}])\p{Lu}[\p{L}\p{N}]*(?: \p{Lu}[\p{L}\p{N}]*)*"


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _let(value_sql: str, var: str, body_sql: str) -> str:
    """Bind ``value_sql`` to ``var`` once, then evaluate ``body_sql``.

    ``transform(array(v), x -> body)[1]`` evaluates ``v`` a single time even
    when ``body`` reads ``x`` once per element.
    """
    return f"element_at(transform(array({value_sql}), {var} -> {body_sql}), 1)"


def word_tokens_sql(text_sql: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text_sql}, '')), r'{WORD_PATTERN}', 0)"


def top_frequent_sql(tokens_sql: str, k: int) -> str:
    """SQL for the ``k`` commonest tokens; ties go to the earlier first use.

    Tokens are paired with their position and sorted, so equal tokens form
    runs ordered by position; a run's length is the token's count and its
    head the first occurrence.
    """
    runs = (
        "transform(st, (b, j) -> named_struct("
        "'nc', b - coalesce(try_element_at(st, j + 2), size(s) + 1), "
        "'p', try_element_at(s, b).p, 't', try_element_at(s, b).t))"
    )
    starts = (
        "filter(sequence(1, size(s)), i -> i = 1 OR "
        "try_element_at(s, i).t <> try_element_at(s, greatest(i - 1, 1)).t)"
    )
    body = (
        "CASE WHEN size(s) = 0 THEN cast(array() AS array<string>) ELSE "
        + _let(starts, "st", f"transform(slice(array_sort({runs}), 1, {int(k)}), r -> r.t)")
        + " END"
    )
    pairs = f"array_sort(transform({tokens_sql}, (t, i) -> named_struct('t', t, 'p', i)))"
    return _let(pairs, "s", body)


def frequent_keywords_sql(text_sql: str, k: int = 5) -> str:
    """Top-``k`` word tokens of a text joined with ', ' ('' when none)."""
    return f"array_join({top_frequent_sql(word_tokens_sql(text_sql), k)}, ', ')"


def term_runs_sql(terms_sql: str) -> str:
    """SQL for ``array<struct<term, n>>``: each distinct term and its count."""
    starts = (
        "filter(sequence(1, size(s)), i -> i = 1 OR "
        "try_element_at(s, i) <> try_element_at(s, greatest(i - 1, 1)))"
    )
    runs = (
        "transform(st, (b, j) -> named_struct('term', try_element_at(s, b), "
        "'n', cast(coalesce(try_element_at(st, j + 2), size(s) + 1) - b AS bigint)))"
    )
    body = (
        "CASE WHEN size(s) = 0 THEN cast(array() AS array<struct<term: string, n: bigint>>) "
        "ELSE " + _let(starts, "st", runs) + " END"
    )
    return _let(f"array_sort({terms_sql})", "s", body)


def word_tokens(text: Column) -> Column:
    """Unicode word tokens of the lower-cased text; NULL gives []."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def _run_starts(sorted_col: str, key: str = "") -> Column:
    """0-based positions where a sorted array starts a new run of equal values."""
    s = quote_ident(sorted_col)
    v = (lambda i: f"{s}[{i}]{key}")
    return F.expr(
        f"IF(size({s}) = 0, cast(array() AS array<int>), "
        f"filter(sequence(0, size({s}) - 1), i -> i = 0 OR {v('i')} <> {v('greatest(i - 1, 0)')}))"
    )


def with_term_runs(df: DataFrame, terms_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: ``array<struct<term, n>>`` of distinct terms and counts.

    The terms are sorted once and the runs of equal terms measured, in
    three projections that Catalyst keeps apart (each intermediate array is
    read several times), so no array is rebuilt per element.
    """
    s, st = f"__{out_col}_sorted", f"__{out_col}_starts"
    qs, qst = quote_ident(s), quote_ident(st)
    runs = F.expr(
        f"zip_with({qst}, slice(array_append({qst}, size({qs})), 2, size({qst})), "
        f"(b, e) -> named_struct('term', {qs}[b], 'n', cast(e - b AS bigint)))"
    )
    return (
        df.withColumn(s, F.sort_array(F.col(terms_col)))
        .withColumn(st, _run_starts(s))
        .withColumn(out_col, runs)
        .drop(s, st)
    )


def with_frequent_keywords(df: DataFrame, text_col: str, out_col: str = "keywords",
                           k: int = 5) -> DataFrame:
    """Add the ``k`` most frequent word tokens of ``text_col`` as ``"a, b, c"``.

    Ties go to the token seen first; stop words stay; NULL or token-less
    text gives ''.  Tokens are paired with their position and sorted, so a
    run's length is the count and its head the first occurrence.
    """
    s, st = f"__{out_col}_sorted", f"__{out_col}_starts"
    qs, qst = quote_ident(s), quote_ident(st)
    pairs = F.sort_array(F.transform(
        word_tokens(F.col(text_col)), lambda t, i: F.struct(t.alias("t"), i.alias("p"))
    ))
    ranked = F.expr(
        f"array_join(transform(slice(sort_array(zip_with({qst}, "
        f"slice(array_append({qst}, size({qs})), 2, size({qst})), "
        f"(b, e) -> named_struct('nc', b - e, 'p', {qs}[b].p, 't', {qs}[b].t))), 1, {int(k)}), "
        f"r -> r.t), ', ')"
    )
    return (
        df.withColumn(s, pairs)
        .withColumn(st, _run_starts(s, ".t"))
        .withColumn(out_col, ranked)
        .drop(s, st)
    )


def whitespace_terms(text: Column) -> Column:
    """Lower-cased text split at every white-space character, empties dropped.

    Punctuation stays attached (``misión,`` is one term).
    """
    pieces = F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s")
    return F.filter(pieces, lambda x: x != F.lit(""))


def name_spans(text: Column) -> Column:
    """Capitalised name spans in text order, with repeats; NULL gives []."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(NAME_SPAN_PATTERN), 0)
