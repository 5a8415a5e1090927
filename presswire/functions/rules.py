"""Keyword rules and dictionaries used to label articles.

Each rule set is an ordered list of ``(label, terms)``: the first label
with a term that occurs in the text wins.  Matching is a case-insensitive
*substring* test with accents kept, so ``aerospace`` matches ``space`` and
``Marshall`` matches ``Mars``.  Rules are plain data, so callers can pass
their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rules = Sequence[tuple[str, Sequence[str]]]

# Category of an article, tested on its summary; default "General".
CATEGORY_RULES: Rules = (
    ("Launch", ("launch",)),
    ("Rocket", ("rocket",)),
    ("Space", ("space",)),
)
CATEGORY_DEFAULT = "General"

# Theme of an article, tested on its title; default "Otro".
THEME_RULES: Rules = (
    ("Ciencia", ("nasa", "spacex", "ciencia", "investigación")),
    ("Economía", ("mercado", "acciones", "inversión")),
    ("Exploración", ("marte", "lanzamiento", "misión", "astronauta")),
)
THEME_DEFAULT = "Otro"

# Section of a streamed message, tested on its summary; default "general".
SECTION_RULES: Rules = (
    ("science", ("space", "nasa")),
    ("technology", ("technology",)),
    ("politics", ("government",)),
)
SECTION_DEFAULT = "general"

# Dictionary entities looked up in summaries, in reporting order and spelling.
COMPANIES: tuple[str, ...] = ("NASA", "SpaceX", "Boeing", "Blue Origin")
PLACES: tuple[str, ...] = ("Florida", "Texas", "California", "Mars")


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """True when the lower-cased text holds any lower-cased term."""
    low = F.lower(text)
    cond = None
    for term in terms:
        hit = low.contains(F.lit(term.lower()))
        cond = hit if cond is None else (cond | hit)
    return cond if cond is not None else F.lit(False)


def classify(text: Column, rules: Rules, default: str) -> Column:
    """First matching rule's label; NULL or unmatched text gets ``default``."""
    out = None
    for label, terms in rules:
        cond = contains_any(text, terms)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def category(text: Column) -> Column:
    return classify(text, CATEGORY_RULES, CATEGORY_DEFAULT)


def theme(text: Column) -> Column:
    return classify(text, THEME_RULES, THEME_DEFAULT)


def section(text: Column) -> Column:
    return classify(text, SECTION_RULES, SECTION_DEFAULT)


def dictionary_matches(text: Column, terms: Sequence[str]) -> Column:
    """Terms whose lower case occurs in the lower-cased text, in list order.

    Each term appears at most once, spelled as in the dictionary; a NULL
    text matches nothing.  Evaluated in the JVM with no shuffle.
    """
    low = F.lower(text)
    return F.filter(
        F.array(*[F.lit(t) for t in terms]),
        lambda t: F.coalesce(low.contains(F.lower(t)), F.lit(False)),
    )


def rules_sql(text_sql: str, rules: Rules, default: str) -> str:
    """The same rule chain as SQL text, for SQL-callable functions."""
    def q(s: str) -> str:
        return "'" + s.replace("'", "''") + "'"

    parts = []
    for label, terms in rules:
        cond = " OR ".join(f"contains(lower({text_sql}), {q(t.lower())})" for t in terms)
        parts.append(f"WHEN coalesce({cond}, false) THEN {q(label)}")
    return f"CASE {' '.join(parts)} ELSE {q(default)} END"


def dictionary_sql(text_sql: str, terms: Sequence[str]) -> str:
    """``dictionary_matches`` as SQL text, joined with ', '."""
    arr = ", ".join("'" + t.replace("'", "''") + "'" for t in terms)
    return (
        f"array_join(filter(array({arr}), "
        f"t -> coalesce(contains(lower({text_sql}), lower(t)), false)), ', ')"
    )
