"""Count greedy longest-match word pieces in linear time.

A trie of the vocabulary carries failure links: where a byte has no child, the link
leads to the node for what stays unmatched after the longest pieces before it are
taken off, and a number says how many those are.  One pass over a word's bytes thus
counts its pieces without building them.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

VOCABULARY = "byte_bpe_50k.tiktoken"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words whose counts a task remembers before it starts afresh.
REMEMBERED = 200_000
COUNTS = "doc_id long, n_words long, n_pieces long"


class PieceAutomaton:
    """Greedy longest-match piece counts for a vocabulary of byte strings."""

    def __init__(self, vocabulary: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}]
        whole: set[int] = set()
        for piece in vocabulary:
            node = 0
            for byte in piece:
                if byte not in self.children[node]:
                    self.children[node][byte] = len(self.children)
                    self.children.append({})
                node = self.children[node][byte]
            whole.add(node)
        self.link: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        level = [0]
        while level:
            below = []
            for parent in level:
                for byte, node in self.children[parent].items():
                    below.append(node)
                    if node in whole:
                        self.link[node], self.popped[node] = 0, 1
                        continue
                    at, popped = self.link[parent], self.popped[parent]
                    while at is not None and byte not in self.children[at]:
                        popped += self.popped[at]
                        at = self.link[at]
                    if at is not None:
                        self.link[node], self.popped[node] = self.children[at][byte], popped
            level = below

    def count(self, word: bytes) -> int:
        """Number of pieces; a word that the greedy match can't cover is one unknown piece."""
        node, pieces = 0, 0
        for byte in word:
            while byte not in self.children[node]:
                pieces += self.popped[node]
                node = self.link[node]
                if node is None:
                    return 1
            node = self.children[node][byte]
        while node:
            pieces += self.popped[node]
            node = self.link[node]
            if node is None:
                return 1
        return pieces


@lru_cache(1)
def _automaton(path: str) -> PieceAutomaton:
    with open(path, "rb") as lines:
        return PieceAutomaton(base64.b64decode(line.split()[0]) for line in lines)


def count_pieces(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy pieces of each document's whole text.

    ``vocabulary`` is the path of a rank file on every machine.  Words carry
    their leading space, as the vocabulary's entries do.  NULL and empty texts
    count 0; repeated rows are counted each; an empty table gives no rows;
    extra columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, words_of, known = _automaton(vocabulary), regex.compile(SPLIT).findall, {}
        for batch in batches:
            n_words, n_pieces = [], []
            for text in batch.column(1):
                words = Counter(words_of(text.as_py() or ""))
                pieces = 0
                for word, times in words.items():
                    if (n := known.get(word)) is None:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        n = known[word] = automaton.count(word.encode())
                    pieces += n * times
                n_words.append(words.total())
                n_pieces.append(pieces)
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(n_words, pa.int64()), pa.array(n_pieces, pa.int64())],
                                             names=["doc_id", "n_words", "n_pieces"])

    return documents.select("doc_id", "text").mapInArrow(count, COUNTS)


def piece_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Count the pieces of all ``documents`` under ``root``; ``tokenizers`` defaults to the folder in ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_pieces(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, VOCABULARY))
