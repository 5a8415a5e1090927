"""Column expressions shared by batch jobs, SQL functions and streams."""

from presswire.functions.rules import (
    CATEGORY_RULES,
    COMPANIES,
    PLACES,
    SECTION_RULES,
    THEME_RULES,
    classify,
    dictionary_matches,
)
from presswire.functions.timecols import (
    day_label,
    month_label,
    parse_timestamp,
    parse_timestamp_seconds,
    utc_date,
)
from presswire.functions.keys import placeholder_metric
from presswire.functions.text import (
    with_frequent_keywords,
    name_spans,
    with_term_runs,
    whitespace_terms,
    word_tokens,
)

__all__ = [
    "CATEGORY_RULES",
    "COMPANIES",
    "PLACES",
    "SECTION_RULES",
    "THEME_RULES",
    "classify",
    "day_label",
    "dictionary_matches",
    "with_frequent_keywords",
    "month_label",
    "name_spans",
    "parse_timestamp",
    "parse_timestamp_seconds",
    "placeholder_metric",
    "with_term_runs",
    "utc_date",
    "whitespace_terms",
    "word_tokens",
]
