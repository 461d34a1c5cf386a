"""Token counts of a byte-level byte-pair vocabulary, without producing tokens.

Every word starts as its bytes.  A heap holds the adjacent pairs that the
vocabulary can merge, lowest rank first, and the symbols form a linked list, so
each merge costs a heap operation and two new pairs.  A word's tokens are its
bytes minus its merges.  Counts of words are remembered between texts, since a
few words make up most of any text.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gavel.llm.textblocks import text_blocks

# How byte-level vocabularies cut a text into words, a leading space included.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_WORDS = 400_000
REMEMBERED_LETTERS = 48    # longer ones rarely come again, and would fill the memory


def _byte_letters() -> dict[int, str]:
    """The printable letter that vocabulary files write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


# White space next to a space: only there can a cut before a single space be wrong.
_WIDE_SPACE = regex.compile(r" \s|\s ")


class _Remembered(dict):
    """A function's results by short argument, forgotten together once there are too many."""

    def __init__(self, function):
        super().__init__()
        self.function = function

    def __missing__(self, key: str) -> int:
        value = self.function(key)
        if len(key) <= REMEMBERED_LETTERS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[key] = value
        return value


class TokenCounter:
    """Counts the tokens of texts under one vocabulary."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        ids = content["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        self.size = len(ids)
        # Pair of symbols -> rank and merged symbol in one number, ordered by rank.
        self.merges = {ids[a] * self.size + ids[b]: rank * self.size + ids[a + b]
                       for rank, (a, b) in enumerate(merges)}
        self.first = [ids[letter] for _, letter in sorted(_byte_letters().items())]
        self.find_words = regex.compile(WORD_PATTERN).findall
        special = [t["content"] for t in content.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) \
            if special else None
        self.words = _Remembered(self.word_tokens)
        self.spaced = _Remembered(lambda chunk: self.chunk_tokens(" " + chunk))

    def word_tokens(self, word: str) -> int:
        symbols = [self.first[b] for b in word.encode()]
        return len(symbols) - self.merged(symbols)

    def merged(self, symbols: list[int]) -> int:
        """How many merges the symbols go through: lowest rank first, leftmost of equals."""
        find, size, end = self.merges.get, self.size, len(symbols)
        heap = [(found, i) for i, pair in enumerate(zip(symbols, symbols[1:]))
                if (found := find(pair[0] * size + pair[1])) is not None]
        heapify(heap)
        before, after = list(range(-1, end)), list(range(1, end + 2))
        count = 0
        while heap:
            found, left = heappop(heap)
            right, symbol = after[left], symbols[left]
            if symbol < 0 or right >= end or find(symbol * size + symbols[right]) != found:
                continue  # one of the two symbols has changed since
            count += 1
            symbols[left] = new = found % size
            symbols[right] = -1
            after[left] = right = after[right]
            if right < end:
                before[right] = left
                if (found := find(new * size + symbols[right])) is not None:
                    heappush(heap, (found, left))
            left = before[left]
            if left >= 0 and (found := find(symbols[left] * size + new)) is not None:
                heappush(heap, (found, left))
        return count

    def chunk_tokens(self, text: str) -> int:
        return sum(map(self.words.__getitem__, self.find_words(text)))

    def plain_tokens(self, text: str) -> int:
        """Tokens of a text without special strings.

        A single space always starts a word, so the text is cut before each
        and the counts of the pieces, most of them seen before, are added.
        """
        if _WIDE_SPACE.search(text):
            return self.chunk_tokens(text)
        head, *rest = text.split(" ")
        if rest and not rest[-1]:
            return self.chunk_tokens(text)
        return self.chunk_tokens(head) + sum(map(self.spaced.__getitem__, rest))

    def count(self, text: str) -> int:
        """Tokens of a text; each special string in it is one token."""
        if self.special is None:
            return self.plain_tokens(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self.plain_tokens, parts))


_COUNTERS: dict[int, TokenCounter] = {}


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every text of ``docs``; a null text counts as empty.

    ``vocabulary_path`` names a byte-level BPE vocabulary (JSON) that the
    session's machine can read; its content is broadcast.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _COUNTERS:  # a Python worker serves many tasks
            _COUNTERS.clear()
            _COUNTERS[key] = TokenCounter(shared.value)
        counter = _COUNTERS[key]
        for batch in batches:
            texts = [t for _, _, block in text_blocks(batch.column(0)) for t in block]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(np.array([len(t.encode()) for t in texts], np.int64)),
                 pa.array(np.array([counter.count(t) for t in texts], np.int64))],
                ["doc_id", "n_bytes", "n_tokens"])

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("text", "doc_id").mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long")
