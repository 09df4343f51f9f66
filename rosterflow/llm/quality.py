"""Score the quality of texts with a factorisation machine.

A text's features are its hashed words, figures about its structure and its metadata.
Each feature has a weight and a short vector; the product of two features' vectors is
the weight of their meeting.  The sum over all meetings is half the square of the
vectors' sum less the sum of their squares, so a text is scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.words import hashed_words, slices, text_bytes

BUCKETS = 1 << 15
FACTORS = 8
#: Most labelled rows that the model is fitted on.
TRAINING_ROWS = 8192
ACCEPTED = 0.7
SCORES = "doc_id long, held_out boolean, score double, predicted int"

_BYTES = np.arange(256)
#: Kinds of bytes whose shares describe a text's structure.
_KINDS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "line ends": _BYTES == 10,
    "sentence marks": np.isin(_BYTES, list(b".,;:?!'\"()-")),
    "symbols": np.isin(_BYTES, list(b"#$%&*+/<=>@[\\]^_`{|}~")),
    "beyond ASCII": _BYTES >= 128,
}
STRUCTURE = [*_KINDS, "mean word length", "words", "repeated words", "stated length", "no stated length"]


def features(text: pa.Array, stated: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets of all rows, where each row's start (with the end), and the figures of each row."""
    data, rows = text_bytes(text)
    hashes, firsts = hashed_words(data, rows)
    n_bytes, n_words = np.maximum(np.diff(rows), 1), np.diff(firsts)
    figures = np.zeros((len(text), len(STRUCTURE)), np.float32)
    for i, kind in enumerate(_KINDS.values()):
        counted = np.concatenate([[0], np.cumsum(kind[data], dtype=np.int64)])
        figures[:, i] = np.diff(counted[rows]) / n_bytes
    i = len(_KINDS)
    figures[:, i] = np.minimum(n_bytes / np.maximum(n_words, 1), 40) / 10
    figures[:, i + 1] = np.log1p(n_words) / 10
    row = np.repeat(np.arange(len(text), dtype=np.uint64), n_words)
    known = np.sort((row << np.uint64(40)) | (hashes >> np.uint64(24)))
    again = row[1:][known[1:] == known[:-1]].astype(np.int64)
    figures[:, i + 2] = np.bincount(again, minlength=len(text)) / np.maximum(n_words, 1)
    given = stated.cast(pa.float64()).to_numpy(zero_copy_only=False)
    figures[:, i + 3] = np.log1p(np.maximum(np.nan_to_num(given), 0)) / 10
    figures[:, i + 4] = np.isnan(given)
    return (hashes >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int32), firsts, figures


def _row_sums(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Sums over each row's words; a row may have none."""
    sums = np.zeros((len(firsts) - 1, values.shape[1]), np.float32)
    full = np.flatnonzero(np.diff(firsts))
    if len(full):
        sums[full] = np.add.reduceat(values, firsts[full], axis=0)
    return sums


@dataclass
class FactorisationMachine:
    """``table`` has weight and vector of each word bucket, then of each figure; a word counts 1 / number of words."""

    table: np.ndarray
    bias: float = 0.0
    centre: np.ndarray | float = 0.0
    spread: np.ndarray | float = 1.0

    def _sums(self, words: np.ndarray, firsts: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        share = (1 / np.maximum(np.diff(firsts), 1))[:, None].astype(np.float32)
        scaled = np.clip((figures - self.centre) / self.spread, -5, 5).astype(np.float32)
        own, tail = self.table[words], self.table[BUCKETS:]
        once = _row_sums(own, firsts) * share + scaled @ tail
        squares = _row_sums(own[:, 1:] ** 2, firsts) * share ** 2 + scaled ** 2 @ tail[:, 1:] ** 2
        return once, squares, share, scaled

    def score(self, words: np.ndarray, firsts: np.ndarray, figures: np.ndarray) -> np.ndarray:
        once, squares, _, _ = self._sums(words, firsts, figures)
        return 1 / (1 + np.exp(-(self.bias + once[:, 0] + 0.5 * (once[:, 1:] ** 2 - squares).sum(1)).astype(float)))


def fit(words: list[np.ndarray], figures: np.ndarray, labels: np.ndarray, passes: int = 12, batch: int = 128, rate: float = 0.05,
        decay: float = 1e-4, seed: int = 1) -> FactorisationMachine:
    """Fit by adaptive gradient steps on the logistic loss; without rows, every score is 0.5."""
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.05, (BUCKETS + len(STRUCTURE), 1 + FACTORS)).astype(np.float32)
    table[:, 0] = 0
    if not len(labels):
        return FactorisationMachine(np.zeros_like(table))
    machine = FactorisationMachine(table, 0.0, figures.mean(0), figures.std(0) + 1e-3)
    seen, bias_seen = np.full_like(table, 1e-6), 1e-6
    for _ in range(passes):
        order = random.permutation(len(labels))
        for rows in np.split(order, range(batch, len(order), batch)):
            some = np.concatenate([words[r] for r in rows])
            lengths = np.array([len(words[r]) for r in rows])
            firsts = np.concatenate([[0], np.cumsum(lengths)])
            once, squares, share, scaled = machine._sums(some, firsts, figures[rows])
            scores = 1 / (1 + np.exp(-(machine.bias + once[:, 0] + 0.5 * (once[:, 1:] ** 2 - squares).sum(1))))
            error = ((scores - labels[rows]) / len(rows)).astype(np.float32)[:, None]
            pull = np.concatenate([np.ones_like(error), once[:, 1:]], 1) * error
            step = np.zeros_like(table)
            per_word, own = np.repeat(pull * share, lengths, 0), np.repeat((error * share ** 2)[:, 0], lengths)
            for k in range(1 + FACTORS):
                step[:BUCKETS, k] = np.bincount(some, per_word[:, k], BUCKETS)
            step[:BUCKETS, 1:] -= np.bincount(some, own, BUCKETS)[:, None].astype(np.float32) * table[:BUCKETS, 1:]
            step[BUCKETS:] = scaled.T @ pull
            step[BUCKETS:, 1:] -= (scaled ** 2).T @ error * table[BUCKETS:, 1:]
            step += decay * table * (step != 0)
            seen += step ** 2
            table -= rate * step / np.sqrt(seen)
            bias_seen += float(error.sum()) ** 2
            machine.bias -= rate * float(error.sum()) / bias_seen ** 0.5
    return machine


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learnt from: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents outside the held-out quarter, drawn by a hash of the id."""
    drawn = (labels.where(~held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    texts = documents.select("doc_id", "text", "n_chars").join(F.broadcast(drawn), "doc_id").select("text", "n_chars", "quality")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 0)):
            words, firsts, figures = features(batch.column(0), batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[a:b].astype(np.uint16).tobytes() for a, b in zip(firsts[:-1], firsts[1:], strict=True)], pa.binary()),
                 pa.array([f.tobytes() for f in figures], pa.binary()), batch.column(2).cast(pa.int32())], names=["words", "figures", "quality"])

    table = texts.mapInArrow(read, "words binary, figures binary, quality int").toArrow().to_pylist()
    table.sort(key=lambda r: (r["words"], r["figures"], r["quality"]))
    return fit([np.frombuffer(r["words"], np.uint16).astype(np.int32) for r in table],
               np.array([np.frombuffer(r["figures"], np.float32) for r in table]).reshape(-1, len(STRUCTURE)),
               np.array([r["quality"] for r in table]))


def score(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """Quality of every whole text, from 0 to 1.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from 0.7).
    NULL and empty texts are scored by their figures; a NULL ``n_chars`` is a
    figure of its own; repeated rows are scored each; an empty table gives no
    rows.  Other columns, such as language and source, have no say.
    """
    def assess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            scores = machine.score(*features(batch.column(1), batch.column(2)))
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), batch.column(3), pa.array(scores), pa.array((scores >= ACCEPTED).astype(np.int32))],
                                             names=["doc_id", "held_out", "score", "predicted"])

    return documents.select("doc_id", "text", "n_chars", held_out().alias("held_out")).mapInArrow(assess, SCORES)


def accepted(documents: DataFrame, machine: FactorisationMachine) -> DataFrame:
    """The rows of ``documents``, with all their columns, whose text scores 0.7 or more."""
    text, stated = documents.columns.index("text"), documents.columns.index("n_chars")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, text)):
            yield batch.filter(pa.array(machine.score(*features(batch.column(text), batch.column(stated))) >= ACCEPTED))

    return documents.mapInArrow(keep, documents.schema)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents`` under ``root`` with a model learnt from ``labels``."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return score(documents, train(documents, spark.read.parquet(f"{root}/labels.parquet")))
