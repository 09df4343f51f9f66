"""Derive metadata and plain-text conversion records from WARC responses.

Both records name the response they come from (``WARC-Refers-To``), keep its target,
date and payload digest, and carry a digest of their own block.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS = ("page_id long, warc_type string, record_id string, refers_to string, target_uri string, payload_digest string, "
           "block_digest string, content_length long, record binary")
#: Elements without visible text; an unclosed one runs to the end of the page, like a comment.
HIDDEN = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "template", "noscript", "title")}
#: Elements at which a line of text ends.
BLOCKS = {"p", "div", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article", "section", "nav", "header", "footer", "blockquote", "pre"}
MARK = re.compile(r"<(?:!--|(/?[a-zA-Z!?][^\s/>]*))")
SPACES, LINES = re.compile(r"[^\S\n]+"), re.compile(r" ?\n[ \n]*")
LANGUAGE = re.compile(r"\blang\s*=\s*[\"']?([\w-]+)", re.I)
LINK = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def elements(page: str) -> Iterator[tuple[str, str, str, str | None]]:
    """Read a page from left to right: the text before each tag, the tag's name, its attributes and its hidden content.

    Names are in lower case, those of end tags begin with a slash; a comment is
    named ``!--``.  What follows the last tag comes with an empty name.  Nothing is
    read twice, however broken the page is: without a ``>`` ahead, the rest is text.
    """
    at = 0
    while mark := MARK.search(page, at):
        text, name = page[at:mark.start()], (mark[1] or "!--").lower()
        close = page.find("-->" if name == "!--" else ">", mark.end())
        if name == "!--":
            yield text, name, "", None
            at = close + 3 if close >= 0 else len(page)
            continue
        if close < 0 and name not in HIDDEN:
            break
        attributes, hidden = page[mark.end():close] if close >= 0 else "", None
        at = close + 1 if close >= 0 else len(page)
        if name in HIDDEN:
            end = HIDDEN[name].search(page, at)
            hidden, at = (page[at:end.start()], end.end()) if end else (None, len(page))
        yield text, name, attributes, hidden
    yield page[at:], "", "", None


def _line(value: str) -> str:
    return " ".join(value.split())


def read_page(page: str, target: str) -> tuple[str, str]:
    """A page's metadata as ``application/warc-fields`` (title, language, outgoing links) and its visible text.

    The text has a line for each block element.
    """
    title = language = None
    links, shown = [], []
    for text, name, attributes, hidden in elements(page):
        shown.append(text)
        if name == "!--" or name in HIDDEN:
            shown.append(" ")
        elif name in ("br", "hr") or name.removeprefix("/") in BLOCKS:
            shown.append("\n")
        if name == "title" and hidden is not None and title is None:
            title = _line(html.unescape(hidden))
        elif name == "html" and language is None:
            language = (found := LANGUAGE.search(attributes)) and found[1]
        elif name == "a" and (found := LINK.search(attributes)):
            link = _line(html.unescape(found[1] or found[2] or found[3] or ""))
            try:
                link = urljoin(target, link)
            except ValueError:  # not an address
                pass
            links.append(("outlink", link))
    fields = [(label, value) for label, value in (("title", title), ("language", language)) if value is not None]
    return ("".join(f"{label}: {value}\r\n" for label, value in fields + links),
            LINES.sub("\n", SPACES.sub(" ", html.unescape("".join(shown)))).strip())


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def derived_record(kind: str, response: dict[str, str], block: bytes) -> dict[str, object]:
    """A record of type ``kind`` made from a response; the same response gives the same record id."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, kind + ' ' + response['record_id'])}>"
    content = {"metadata": "application/warc-fields", "conversion": "text/plain; charset=utf-8"}[kind]
    headers = {"WARC-Type": kind, "WARC-Record-ID": record_id, "WARC-Refers-To": response["record_id"], "WARC-Target-URI": response["target_uri"],
               "WARC-Date": response["date"], "WARC-Payload-Digest": response["payload_digest"], "WARC-Block-Digest": digest(block),
               "Content-Type": content, "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return {"warc_type": kind, "record_id": record_id, "refers_to": response["record_id"], "target_uri": response["target_uri"],
            "payload_digest": response["payload_digest"], "block_digest": headers["WARC-Block-Digest"], "content_length": len(block),
            "record": head.encode() + b"\r\n" + block + b"\r\n\r\n"}


def _derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = pa.schema([("page_id", pa.int64()), *((n, pa.string()) for n in ("warc_type", "record_id", "refers_to", "target_uri", "payload_digest", "block_digest")),
                       ("content_length", pa.int64()), ("record", pa.binary())])
    for batch in batches:
        for start in range(0, len(batch), 256):
            rows = []
            for page in batch.slice(start, 256).to_pylist():
                body, target = page["html"] or "", _line(page["url"] or "")
                response = {"record_id": page["record_id"], "target_uri": target, "date": page["date"], "payload_digest": digest(body.encode())}
                rows += [{"page_id": page["page_id"], **derived_record(kind, response, block.encode())}
                         for kind, block in zip(("metadata", "conversion"), read_page(body, target), strict=True)]
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has ``page_id``, ``url``, ``html`` (the payload), ``record_id``
    and ``date`` of the response's own record.  A NULL address leaves the target
    out; NULL and empty pages give records with empty blocks; repeated rows give
    repeated records; an empty table gives none; extra columns are ignored.
    """
    return responses.select("page_id", "url", "html", "record_id", "date").mapInArrow(_derive, RECORDS)


def page_derivatives(spark: SparkSession, root: str, crawled: str = "2026-10-01T00:00:00Z") -> DataFrame:
    """Derive records from all ``pages`` under ``root``.

    The pages carry no record ids or times: the id is derived from the page's
    number and address, and ``crawled`` is the time of the whole crawl.
    """
    key = F.md5(F.concat_ws(" ", F.col("page_id").cast("string"), "url"))
    record_id = F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))
    pages = spark.read.parquet(f"{root}/pages.parquet")
    return derive_records(pages.select("page_id", "url", "html", record_id.alias("record_id"), F.lit(crawled).alias("date")))
