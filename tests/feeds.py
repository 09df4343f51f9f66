"""Read a small written feed back as one string, for byte-level checks."""

from __future__ import annotations


def read_feed_text(spark, version: str) -> str:
    rows = (spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(version)
            .select("path", "content").orderBy("path").collect())
    return b"".join(bytes(r.content) for r in rows).decode("utf-8")
