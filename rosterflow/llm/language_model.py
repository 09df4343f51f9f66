"""Score texts with a smoothed n-gram model that is spread over the cluster.

Documents are gathered into blocks of some millions of words.  A block asks only once
for each word and each pair of neighbours that occurs in it, and says how often its
training documents have them.  The requests are dealt out by hash; each part of the
model sums up the counts, lays them out as a compact trie, and answers the requests
from it.  With the answers, the blocks score their documents.  So no task holds the
model, which grows with the corpus, and a very common word costs a row per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.elias_fano import SuccessorTrie
from rosterflow.llm.scratch import Scratch
from rosterflow.llm.words import hashed_words, mix, slices, text_bytes

#: Stands for the end of a text, and as context for its start.
END = np.uint64(1)
TOKENS_IN_BLOCK = 4_000_000
#: Weight of the pair model; the rest is the single words'.
PAIR_WEIGHT = 0.2
#: What is added to each word's count.
ADDED = 0.1
BLOCK = "block long, doc_id array<long>, held_out array<boolean>, n_tokens array<long>, words binary, tokens binary"
REQUEST = "part long, block long, words binary, counts binary, contexts binary, fan binary, successors binary, pair_counts binary"
ANSWER = "part long, block long, counts binary, codes binary, tokens long, different long"
SCORE = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _planes(values: np.ndarray) -> bytes:
    """Bytes of 32-bit numbers, all lowest ones first, since those above are mostly equal."""
    return np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def gather_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of whole documents: their distinct word hashes and, in order, the number of each token's word."""
    waiting: list[tuple[pa.Array, pa.Array, np.ndarray, np.ndarray]] = []
    names, made, task = ["block", "doc_id", "held_out", "n_tokens", "words", "tokens"], 0, TaskContext.get().partitionId()

    def block() -> pa.RecordBatch:
        words, tokens = np.unique(np.concatenate([w[3] for w in waiting]), return_inverse=True)
        lists = [[x for w in waiting for x in w[i].to_pylist()] for i in (0, 1)]
        lengths = np.concatenate([w[2] for w in waiting])
        return pa.RecordBatch.from_arrays(
            [pa.array([task << 24 | made]), pa.array([lists[0]], pa.list_(pa.int64())), pa.array([lists[1]], pa.list_(pa.bool_())),
             pa.array([lengths], pa.list_(pa.int64())), pa.array([words.tobytes()], pa.binary()), pa.array([_planes(tokens)], pa.binary())], names=names)

    for batch in (part for whole in batches for part in slices(whole, 1)):
        hashes, firsts = hashed_words(*text_bytes(batch.column(1)))
        waiting.append((batch.column(0), batch.column(2), np.diff(firsts) + 1, np.insert(hashes, firsts[1:], END)))
        if sum(len(w[3]) for w in waiting) >= TOKENS_IN_BLOCK:
            yield block()
            waiting, made = [], made + 1
    if waiting:
        yield block()


def pairs(words: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (context, successor) pairs in the order of the model, and each token's pair.

    A context is a word together with three bits of its successor, so that the
    many successors of a very common word are dealt out to eight parts.
    """
    before = np.concatenate([[np.searchsorted(words, END)], tokens[:-1]])
    both, each = np.unique(before * len(words) + tokens, return_inverse=True)
    successor = words[both % len(words)]
    context = mix(words[both // len(words)] + (successor >> np.uint64(61)) + np.uint64(1))
    successor &= np.uint64(0xFFFFFFFF)
    order = np.lexsort((successor, context))
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    return context[order], successor[order], place[each]


def _requests(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in REQUEST.split(", ")]
        for row in (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            words, tokens = np.frombuffer(row["words"], np.uint64), _from_planes(row["tokens"])
            learnt = np.repeat(~np.array(row["held_out"], bool), row["n_tokens"])
            context, successor, pair = pairs(words, tokens)
            counts, pair_counts = (np.bincount(x[learnt], minlength=n).astype(np.uint32) for x, n in ((tokens, len(words)), (pair, len(context))))
            borders = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits) if bits else np.zeros(0, np.uint64)
            word_cuts, pair_cuts = ([0, *np.searchsorted(x, borders), len(x)] for x in (words, context))
            for part in range(1 << bits):
                w, p = slice(word_cuts[part], word_cuts[part + 1]), slice(pair_cuts[part], pair_cuts[part + 1])
                contexts, fan = np.unique(context[p], return_counts=True)
                values = (words[w], counts[w], contexts, fan.astype(np.uint32), successor[p].astype(np.uint32), pair_counts[p])
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([row["block"]]), *(pa.array([v.tobytes()], pa.binary()) for v in values)], names=names)

    return ask


def answer(requests: pd.DataFrame) -> pd.DataFrame:
    """Build one part of the model from all blocks' counts and look up what each block asks for."""
    def read(column: str, kind: type) -> list[np.ndarray]:
        return [np.frombuffer(x, kind) for x in requests[column]]

    asked = read("words", np.uint64)
    words, at = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(at, np.concatenate(read("counts", np.uint32)), len(words)).astype(np.int64)
    contexts, fans, successors = read("contexts", np.uint64), read("fan", np.uint32), read("successors", np.uint32)
    all_contexts, context = np.unique(np.concatenate(contexts), return_inverse=True)
    keys, pair = np.unique(np.repeat(context.astype(np.uint64), np.concatenate(fans)) << np.uint64(32) | np.concatenate(successors), return_inverse=True)
    pair_counts = np.bincount(pair, np.concatenate(read("pair_counts", np.uint32)), len(keys))
    # code 0 is for pairs that no training document has
    trie = SuccessorTrie(all_contexts, np.bincount((keys >> np.uint64(32)).astype(np.int64), minlength=len(all_contexts)),
                         keys & np.uint64(0xFFFFFFFF), np.where(pair_counts > 0, 2 * pair_counts, 1))
    ends = np.cumsum([len(a) for a in asked])
    found = [counts[at[end - len(a):end]].tobytes() for a, end in zip(asked, ends, strict=True)]
    codes = [trie.find(c, f.astype(np.int64), s.astype(np.uint64)).tobytes() if len(c) else b"" for c, f, s in zip(contexts, fans, successors, strict=True)]
    first = np.arange(len(asked)) == 0
    return pd.DataFrame({"part": requests["part"], "block": requests["block"], "counts": found, "codes": codes,
                         "tokens": first * counts.sum(), "different": first * int((counts > 0).sum())})


def _scores(total: int, different: int, weight: float):
    def score(blocks: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, answers = blocks.iloc[0], answers.sort_values("part")
        words, tokens = np.frombuffer(row["words"], np.uint64), _from_planes(row["tokens"])
        counts = np.frombuffer(b"".join(answers["counts"]), np.int64)
        codes = np.frombuffer(b"".join(answers["codes"]), np.uint16)
        pair = pairs(words, tokens)[2]
        single = (counts + ADDED) / (total + ADDED * (different + 1))
        context = np.concatenate([[np.searchsorted(words, END)], tokens[:-1]])
        seen = np.where(codes > 0, SuccessorTrie.frequency(codes) / 2, 0)[pair]
        # a context that training documents don't have leaves all weight to the single words
        own = np.where(counts > 0, weight, 0)[context]
        smoothed = own * seen / np.maximum(counts, 1)[context] + (1 - own) * single[tokens]
        lengths = np.asarray(row["n_tokens"], np.int64)
        starts = np.cumsum(lengths) - lengths
        sums = [np.add.reduceat(x, starts) for x in ((counts > 0)[tokens].astype(np.int64), np.log10(single)[tokens], np.log10(smoothed))]
        return pd.DataFrame({"doc_id": row["doc_id"], "held_out": row["held_out"], "n_tokens": lengths, "n_known": sums[0],
                             "train_tokens": total, "base_score": sums[1], "score": sums[2]})

    return score


def score_texts(documents: DataFrame, scratch: Scratch, weight: float = PAIR_WEIGHT) -> DataFrame:
    """Log10 probability of every whole text under a model of words and pairs of neighbours.

    The model learns from all documents but a tenth, which ``held_out`` marks (by
    the checksum of the id).  Returns ``doc_id``, ``held_out``, ``n_tokens`` (words
    and one end), ``n_known`` (those that training documents have),
    ``train_tokens``, ``base_score`` (single words only) and ``score``.  NULL and
    empty texts are an end alone; repeated rows count and are scored each; an
    empty table gives no rows; extra columns are ignored.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    texts = documents.select(F.col("doc_id").cast("long"), "text", held_out.alias("held_out"))
    blocks = scratch.save(texts.mapInArrow(gather_blocks, BLOCK), "blocks", "zstd")
    tokens = blocks.agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    bits = max(0, tokens // TOKENS_IN_BLOCK).bit_length()
    answers = scratch.save(blocks.mapInArrow(_requests(bits), REQUEST).groupBy("part").applyInPandas(answer, ANSWER), "answers", "zstd")
    total, different = answers.agg(F.sum("tokens"), F.sum("different")).first()
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_scores(total or 0, different or 0, weight), SCORE)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score all ``documents`` under ``root``."""
    return score_texts(spark.read.parquet(f"{root}/documents.parquet"), Scratch(spark))
