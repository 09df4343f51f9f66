"""Decide which web addresses a crawl keeps: by listed rules, and by boosted trees where no rule fits.

The trees learn from addresses that are labelled.  They see how an address is
written (its length, depth, digits, parameters and the entropy of its bytes) and
statistics of the addresses that share its host suffix or first folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterflow.llm.scratch import Scratch
from rosterflow.llm.words import text_bytes

#: Most labelled addresses that the trees are fitted on.
TRAINING_ROWS = 16_384
TREES, DEPTH = 20, 4
LEXICAL = ["length", "depth", "digits", "entropy", "parameters", "host_length", "host_labels"]
#: What an address shares with others: each group's size and its share of blocked addresses are features.
GROUPS = {"tld": ["tld"], "domain": ["domain"], "folder": ["folder"], "section": ["domain", "folder"]}
STATISTICS = [f"{group}_{figure}" for group in GROUPS for figure in ("size", "blocked")]


@dataclass(frozen=True)
class Rule:
    """``where`` is a host and the beginning of a path, as in ``example.com/shop/``; the host's subdomains count too."""

    where: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        own, slash, rest = self.where.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(slash + rest)


RULES = (Rule("com/", "allow"), Rule("example.com/en/", "block"), Rule("www.example.com/en/", "allow"),
         Rule("net/es/", "block"), Rule("net/fr/", "block"))

_ADDRESS = r"://([^/?#]*)([^?#]*)"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``, up to a slash, and from there to a query or fragment; empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, _ADDRESS, part), F.lit("")) for part in (1, 2))
    return F.translate(host, _CAPITALS, _SMALL), path


def by_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and ``rule`` and ``ruling`` of the longest rule that fits (else NULL).

    Rules are tried one by one, so this suits some hundred of them.
    """
    urls = urls.withColumns(dict(zip(("host", "path"), host_and_path(F.col("url")), strict=True)))
    rule = ruling = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.where)):
        fits = r.fits(F.col("host"), F.col("path"))
        rule, ruling = F.when(fits, r.where).otherwise(rule), F.when(fits, r.verdict).otherwise(ruling)
    return urls.withColumns({"rule": rule, "ruling": ruling})


@F.pandas_udf(T.StructType([T.StructField(name, T.DoubleType()) for name in LEXICAL]))
def _lexical(url: pd.Series, host: pd.Series) -> pd.DataFrame:
    """Figures about how addresses are written, counted over the bytes of a whole batch."""
    data, rows = text_bytes(pa.array(url, pa.large_string()))
    lengths, row = np.diff(rows), np.repeat(np.arange(len(url)), np.diff(rows))

    def count(which: np.ndarray) -> np.ndarray:
        return np.bincount(row, which, len(url))

    pairs, often = np.unique(row * 256 + data, return_counts=True)
    share = often / lengths[pairs // 256]
    host = host.str
    return pd.DataFrame({
        "length": lengths, "depth": count(data == ord("/")), "digits": count((data >= 48) & (data <= 57)) / np.maximum(lengths, 1),
        "entropy": np.bincount(pairs // 256, -share * np.log2(share), len(url)), "parameters": count((data == ord("=")) | (data == ord("&"))),
        "host_length": host.len(), "host_labels": host.count(r"\.") + 1}).astype(float)


def _described(urls: DataFrame) -> DataFrame:
    """``row`` holds what the table brings, so that its names can't meet those of features."""
    labels, folder = F.split("host", r"\."), F.split_part("path", F.lit("/"), F.lit(2))
    domain = F.array_join(F.slice(labels, -F.least(F.size(labels), F.lit(2)), 2), ".")
    return urls.select(F.struct("*").alias("row"), "blocked", F.element_at(labels, -1).alias("tld"), domain.alias("domain"), folder.alias("folder"),
                       _lexical(F.coalesce("url", F.lit("")), "host").alias("lexical"), F.coalesce(F.crc32("url") % 2 == 0, F.lit(False)).alias("fitted"))


def _statistics(urls: DataFrame) -> DataFrame:
    """Per ``domain`` and ``folder``: size and blocked share of each of ``GROUPS``.

    Sizes count all addresses.  Shares come from the labelled ones that the
    trees are not fitted on, so no address helps to describe itself.
    """
    told = F.when(~F.col("fitted"), F.col("blocked"))
    sections = urls.groupBy("tld", "domain", "folder").agg(F.count("*").alias("n"), F.count(told).alias("told"), F.sum(told).alias("bad"))
    found = sections
    for group, keys in GROUPS.items():
        told, bad = F.sum("told"), F.coalesce(F.sum("bad"), F.lit(0))
        totals = sections.groupBy(*keys).agg(F.log1p(F.sum("n")).alias(f"{group}_size"), ((bad + 0.5) / (told + 1)).alias(f"{group}_blocked"))
        found = found.join(totals, keys)
    return found.select("domain", "folder", *STATISTICS)


def judge(urls: DataFrame, scratch: Scratch, rows: int = TRAINING_ROWS) -> DataFrame:
    """Add ``block_score`` (0 to 1) to addresses of which some are labelled.

    ``urls`` has ``url``, ``host``, ``path`` and ``blocked`` (1, 0 or NULL: not
    known).  The trees are fitted on at most ``rows`` labelled addresses, drawn by a
    checksum from half of them.  Without labels of both kinds there, every score is
    the one label's value, or 0 without any.  NULL and empty addresses are scored like others, repeated
    ones alike, and an empty table gives no rows.
    """
    described = _described(urls)
    statistics = scratch.save(_statistics(described), "url-statistics")
    described = described.join(statistics, ["domain", "folder"]).select("row", "blocked", "fitted", "lexical.*", *STATISTICS)
    known = described.where("fitted and blocked is not null").select("row.url", F.col("blocked").cast("double").alias("label"), *LEXICAL, *STATISTICS)
    known = scratch.save(known.orderBy(F.xxhash64("url"), "url", "label").limit(rows).drop("url"), "labelled-urls")
    kinds = [r.label for r in known.select("label").distinct().collect()]
    if len(kinds) < 2:
        scored = described.withColumn("block_score", F.lit(kinds[0] if kinds else 0.0))
    else:
        vector = VectorAssembler(inputCols=[*LEXICAL, *STATISTICS], outputCol="features")
        trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1).fit(vector.transform(known))
        scored = trees.transform(vector.transform(described)).withColumn("block_score", vector_to_array("probability")[1])
    return scored.select(*(F.col("row")[name].alias(name) for name in urls.columns if name != "block_score"), "block_score")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every page under ``root``; the addresses on which a rule decides teach the trees."""
    urls = by_rules(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url"), RULES)
    urls = urls.withColumn("blocked", (F.col("ruling") == "block").cast("int"))
    verdict = F.coalesce("ruling", F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return judge(urls, Scratch(spark)).select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
