"""Pack tokenised documents into training sequences by first-fit decreasing.

Documents are cut into pieces of one full sequence each and a rest.  The pieces
are dealt into random groups of bounded size; within a group, each piece (longest
first) goes to the first sequence with room for it, which a tournament tree over
the free room finds in logarithmic time.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.wordpiece import SPLIT

SEQUENCE = 1024
END_ID = 0
#: Mean number of documents in a group that is packed by itself.
GROUP_DOCUMENTS = 4096
VOCABULARY = "byte_bpe_50k.json"
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PACKED = PIECES + ", sequence_id long, offset long"


class FreeRoom:
    """Tournament tree over the free room of sequences: each inner node holds the larger of its two."""

    def __init__(self, bins: int, room: int):
        self.leaves = 1 << max(0, bins - 1).bit_length()
        self.tree = [room] * (2 * self.leaves)

    def first_fit(self, length: int) -> int:
        """Take ``length`` from the first sequence with that much room; its number."""
        node = 1
        while node < self.leaves:
            node *= 2
            if self.tree[node] < length:
                node += 1
        self.tree[node] -= length
        bin_ = node - self.leaves
        while node > 1:
            node //= 2
            self.tree[node] = max(self.tree[2 * node], self.tree[2 * node + 1])
        return bin_


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of each piece; no piece is longer than ``room``."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int((lengths == room).sum())
    bins[order[:full]] = np.arange(full)
    tree, used = FreeRoom(len(lengths) - full, room), np.zeros(len(lengths) - full, np.int64)
    for i in order[full:]:
        b = tree.first_fit(int(lengths[i]))
        bins[i], offsets[i] = full + b, used[b]
        used[b] += lengths[i]
    return bins, offsets


@lru_cache(1)
def encoder(path: str) -> Callable[[str], np.ndarray]:
    """The ids of a text by the tokenizer stored at ``path``.

    A faster library gives the same ids from the tokenizer's rank file; very
    long runs of white space are beyond it and go to the tokenizer itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        special = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(os.path.splitext(path)[0] + ".tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> np.ndarray:
        try:
            return fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            return np.array(whole.encode(text, add_special_tokens=False).ids, np.uint32)

    return encode


def _cut(path: str, room: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path)
        for batch in batches:
            columns: list[list[int]] = [[] for _ in range(5)]
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encode(text.as_py() or ""), END_ID).astype("<u4")
                for start in range(0, len(ids), room):
                    piece = ids[start:start + room]
                    for column, value in zip(columns, (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)), strict=True):
                        column.append(value)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return cut


def pack(documents: DataFrame, vocabulary: str, room: int = SEQUENCE, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Pieces of all documents with their sequence and offset.

    ``vocabulary`` is the path, on every machine, of a stored tokenizer with a
    byte-level BPE, whose rank file lies beside it.  A document's ids end with id 0; NULL and empty texts are that id
    alone.  Strings of special tokens in a text are those tokens.  Rows that
    repeat a document are packed again; an empty table gives no pieces; extra
    columns are ignored.  Sequence numbers are unique, not consecutive.
    """
    groups = max(1, -(-documents.count() // group_documents))

    def pack_group(key: tuple, pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values(["doc_id", "start", "length"], kind="stable")
        bins, offsets = first_fit_decreasing(pieces["length"].to_numpy(), room)
        return pieces.drop(columns="part").assign(sequence_id=(int(key[0]) << 32) + bins, offset=offsets)

    return (documents.select("doc_id", "text").mapInArrow(_cut(vocabulary, room), PIECES)
            .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
            .groupBy("part").applyInPandas(pack_group, PACKED))


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all ``documents`` under ``root``; ``tokenizers`` is the vocabulary folder, by default ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, VOCABULARY))
