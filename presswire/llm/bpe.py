"""Byte-level BPE encoding that shares the work of common word prefixes.

In BPE the last token of a word's encoding depends only on the word, and the
rest is the encoding of what comes before that token.  So one number per
prefix, its last token, holds the encodings of all prefixes.  Distinct words
form a trie.  It is walked depth-first, which is the words' sorted order: the
path from the root keeps the last token of each of its nodes, and a word adds
only the nodes that the word before it didn't have.

A candidate last token is right if it stays apart from the last token before
it, that is, if BPE leaves the two as they are.
"""

from __future__ import annotations

import json
import os
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from presswire.llm.inputs import corpus_table, with_text_results

#: How the vocabulary's texts are split into words.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Encodings kept per Python worker; the memory is then cleared and filled anew.
MOST_WORDS = 300_000
#: Words longer than this aren't kept from one text to the next.
LONGEST_KEPT = 64
#: The trie's paths down to this depth are kept from one batch to the next.
ROOT_BYTES = 7


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Encoder:
    """Encodes and decodes with a byte-level BPE vocabulary file (JSON)."""

    def __init__(self, spec: dict):
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        model = spec["model"]
        self.ids = {raw(token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, (a, b) in enumerate(merges):
            pair, joined = (self.ids[raw(a)], self.ids[raw(b)]), self.ids[raw(a + b)]
            self.ranks[pair] = rank
            self.parts.setdefault(joined, (rank, *pair))
        self.bytes = {i: token for token, i in self.ids.items()} | {
            i: content.encode() for content, i in self.special.items()}
        self.sizes = {i: len(token) for i, token in self.bytes.items()}
        ends = defaultdict(set)
        for token in self.ids:
            ends[token[-3:]].add(len(token))
        self.lengths = {end: (*sorted(found, reverse=True), 2, 1) for end, found in ends.items()}
        self.roots: dict[bytes, list[int | None]] = {}
        self.split = regex.compile(WORDS)
        self.stops = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")"
                                   ) if self.special else None
        self.known: dict[str, bytes] = {}
        self.apart = lru_cache(1 << 18)(self._apart)

    def _apart(self, left: int | None, right: int) -> bool:
        """Whether BPE leaves two neighbouring tokens as they are.

        Undoes the merges that made them, latest first, and looks at the two
        parts that touch at each of those moments.  If these have a merge of
        their own that was due earlier, BPE would have joined them instead.
        Of two equal merges the left one comes first.
        """
        if left is None:
            return True
        due = len(self.ranks)
        while True:
            if self.ranks.get((left, right), due) < due:
                return False
            made_left, _, inner_left = self.parts.get(left, (-1, 0, 0))
            made_right, inner_right, _ = self.parts.get(right, (-1, 0, 0))
            if made_left > made_right:
                due, left = made_left, inner_left
            elif made_right >= 0:
                due, right = made_right + 1, inner_right
            else:
                return True

    def encode_words(self, words: Iterable[bytes]) -> Iterator[tuple[bytes, list[int]]]:
        """Each distinct word with its tokens, in sorted order."""
        lengths, apart, roots, sizes = self.lengths, self.apart, self.roots, self.sizes
        find = self.ids.get
        last: list[int | None] = [None]
        previous = b""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            if shared < ROOT_BYTES <= len(word) and (path := roots.get(word[:ROOT_BYTES])):
                last, shared = path[:], ROOT_BYTES
            for end in range(shared + 1, len(word) + 1):
                for length in lengths.get(word[max(end - 3, 0):end], (2, 1)):
                    if length <= end and (token := find(word[end - length:end])) is not None and apart(
                            last[end - length], token):
                        last.append(token)
                        break
                if end == ROOT_BYTES:
                    if len(roots) >= MOST_WORDS:
                        roots.clear()
                    roots[word[:end]] = last[:]
            tokens, end = [], len(word)
            while end:
                token = last[end]
                tokens.append(token)
                end -= sizes[token]
            yield word, tokens[::-1]
            previous = word

    def encode_batch(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        split = [[piece if piece in self.special else self.split.findall(piece)
                  for piece in (self.stops.split(text) if self.stops else [text])] for text in texts]
        distinct = {w for pieces in split for words in pieces if isinstance(words, list) for w in words}
        if len(self.known) + len(distinct) > MOST_WORDS:
            self.known.clear()
        known = self.known
        for word, tokens in self.encode_words(w.encode() for w in distinct if w not in known):
            known[word.decode()] = struct.pack(f"<{len(tokens)}I", *tokens)
        for pieces in split:
            yield b"".join(self.special[words].to_bytes(4, "little") if isinstance(words, str)
                           else b"".join(map(known.__getitem__, words)) for words in pieces)
        for word in [w for w in distinct if len(w) > LONGEST_KEPT]:
            del known[word]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian 32-bit token ids; broken UTF-8 is replaced."""
        return b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(1)
def encoder(spec: str) -> Encoder:
    """The encoder of a vocabulary file's text, built once per Python process."""
    return Encoder(json.loads(spec))


def encode_texts(docs: DataFrame, vocabulary: str, text_col: str = "text") -> DataFrame:
    """``docs`` with its whole texts encoded, and decoded again.

    ``vocabulary`` is the path of a tokenizer file (JSON) on the machine that
    plans the job; executors get its content by broadcast.  Adds ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit integers, packed) and ``decoded``.
    A null text counts as an empty one: no tokens.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def start():
        own = encoder(shared.value)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = list(own.encode_batch([t or "" for t in texts.to_pylist()]))
            return [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                    pa.array([own.decode(i) for i in ids], pa.string())]

        return encode

    return with_text_results(docs, text_col, {"n_tokens": "long", "ids": "binary", "decoded": "string"}, start)


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and checksums of the ids and the decoded text, per document."""
    encoded = encode_texts(corpus_table(spark, data_dir, "documents").select("doc_id", "text"), default_vocabulary())
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
