"""Secret scanning behind a trigram inverted index.

From each rule's regular expression follows a Boolean query over trigrams
that every match must contain.  Each slice of documents gets an inverted
index (trigram to documents) of the trigrams that the rules ask for.  The
postings are intersected per rule, and only the documents that are left are
searched with the regular expression.  A rule without mandatory trigrams
searches every document.  An index covers its own slice, so the scan needs
no shuffle and its memory doesn't grow with the corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table, with_text_results
from presswire.llm.textbytes import slices

#: Sets of alternative literals above this size aren't multiplied out further.
MOST_ALTERNATIVES = 64


def _literals(items) -> set[str] | None:
    """All strings that a pattern can match, if they are few; else None."""
    found = {""}
    for op, value in items:
        if op is ops.LITERAL:
            more = {chr(value)}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in value):
            more = {chr(c) for _, c in value}
        elif op is ops.SUBPATTERN:
            more = _literals(value[3])
        elif op is ops.BRANCH:
            parts = [_literals(x) for x in value[1]]
            more = None if None in parts else set().union(*parts)
        elif op is ops.MAX_REPEAT and value[:2] == (0, 1):
            more = _literals(value[2])
            more = more and more | {""}
        else:
            return None
        if more is None or len(found) * len(more) > MOST_ALTERNATIVES:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[bytes]]]:
    """Conditions that every match meets: an AND of ORs of trigram sets.

    Trigrams are of lower-cased UTF-8 bytes, so the query also serves
    patterns that ignore case.  An empty list means that nothing is certain.
    """
    clauses: list[set[frozenset[bytes]]] = []
    run = {""}

    def close() -> None:
        nonlocal run
        texts = [s.encode("utf-8", "surrogatepass").lower() for s in run]
        if min(map(len, texts)) >= 3:
            clauses.append({frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in texts})
        run = {""}

    for item in _parser.parse(pattern):
        more = _literals([item])
        if more is not None and len(run) * len(more) <= MOST_ALTERNATIVES:
            run = {a + b for a in run for b in more}
        else:
            close()
            run = more or {""}
    close()
    return clauses


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    @cached_property
    def query(self) -> list[set[frozenset[bytes]]]:
        return trigram_query(self.pattern)

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        flags = re.ASCII | (re.IGNORECASE if self.any_case else 0)
        for match in re.finditer(self.pattern, text, flags):
            if match.end(self.group) - match.start(self.group) >= self.least:
                yield match.span()


#: Assignments, access keys and long hexadecimal runs.
BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
#: Private keys, and published token formats with a fixed prefix.
TOKEN_RULES = (
    # Through the closing line, or to the end of the text if that was cut off.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY[A-Z ]*-----[\s\S]*?(?:-----END [A-Z ]*PRIVATE KEY[A-Z ]*-----|\Z)"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + TOKEN_RULES


class TrigramIndex:
    """Postings, over one slice of documents, of the trigrams that rules ask for."""

    def __init__(self, rules: tuple[Rule, ...]):
        grams = sorted({g for r in rules for clause in r.query for option in clause for g in option})
        self.numbers = {g: i for i, g in enumerate(grams, 1)}
        self.table = np.zeros(1 << 24, np.uint16)
        self.table[[int.from_bytes(g, "big") for g in grams]] = list(self.numbers.values())
        self.lower = np.arange(256, dtype=np.uint32)
        self.lower[65:91] += 32

    def build(self, offsets: np.ndarray, data: np.ndarray) -> dict[int, np.ndarray]:
        """Trigram number to the sorted documents that hold it."""
        low = self.lower[data]
        number = self.table[(low[:-2] << 16) | (low[1:-1] << 8) | low[2:]]
        at = np.flatnonzero(number)
        pairs = np.unique(number[at].astype(np.int64) << 32 | np.searchsorted(offsets, at, "right") - 1)
        keys, starts = np.unique(pairs >> 32, return_index=True)
        return dict(zip(keys.tolist(), np.split(pairs & 0xFFFFFFFF, starts[1:])))

    def candidates(self, rule: Rule, postings: dict[int, np.ndarray], n: int) -> np.ndarray:
        """Documents of the slice that may hold a match of ``rule``."""
        none, left = np.zeros(0, np.int64), None
        for clause in rule.query:
            found = none
            for option in clause:
                lists = sorted((postings.get(self.numbers[g], none) for g in option), key=len)
                both = lists[0]
                for more in lists[1:]:
                    both = np.intersect1d(both, more, assume_unique=True)
                found = np.union1d(found, both)
            left = found if left is None else np.intersect1d(left, found, assume_unique=True)
        return np.arange(n) if left is None else left


def _scan(texts: pa.Array, rules: tuple[Rule, ...], index: TrigramIndex) -> list[list[tuple[int, int, int]]]:
    """Per text, its spans as (start, number of the rule, end), sorted."""
    spans: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    for first, offsets, data in slices(texts):
        if len(data) == 0:
            continue
        postings = index.build(offsets, data) if len(data) > 2 else {}
        whole: dict[int, str] = {}
        for number, rule in enumerate(rules):
            for row in index.candidates(rule, postings, len(offsets) - 1).tolist():
                if row not in whole:
                    whole[row] = texts[first + row].as_py() or ""
                spans[first + row] += ((a, number, b) for a, b in rule.find(whole[row]))
    for found in spans:
        found.sort()
    return spans


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with ``secrets``, an array of (kind, start, end).

    Positions count code points, ``end`` is exclusive.  Spans are ordered by
    start, then by rule.  Spans of different kinds may overlap; those of one
    kind never do.  A null or empty text has an empty array.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def start():
        index = TrigramIndex(rules)
        return lambda texts: [pa.array([[{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in spans]
                                        for spans in _scan(texts, rules, index)], span)]

    return with_text_results(
        docs, text_col, {"secrets": "array<struct<kind: string, start: long, end: long>>"}, start)


def _masked(text: str | None, spans: list[tuple[int, int, int]], mask: str) -> str | None:
    parts, done = [], 0
    for start, _, end in spans:
        if start > done or not parts:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:] if parts else text


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text",
                 mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mask``.

    Touching or overlapping secrets give one mask.  Null texts stay null.
    """
    names = docs.columns

    def start():
        index = TrigramIndex(rules)
        return lambda texts: [pa.array([_masked(text, spans, mask) for text, spans in zip(
            texts.to_pylist(), _scan(texts, rules, index))], pa.string())]

    return with_text_results(docs, text_col, {text_col: "string"}, start).select(names)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the base kinds and all spans."""
    found = find_secrets(corpus_table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    return found.select("doc_id", *map(count, kinds), F.sha2(written(base).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("secrets")).alias("spans"))
