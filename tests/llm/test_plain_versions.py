"""Corpus operators against plain versions of their methods and on broken input; all texts, pages and vectors are made up."""

from __future__ import annotations

import math
import os
import random
import re
import time
import zlib
from html.parser import HTMLParser
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rosterflow.llm import mixing, packing, quality, vector_copies, warc
from rosterflow.llm.scratch import Scratch

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def test_ids_are_those_of_the_stored_tokenizer(spark):
    draw = random.Random(6)
    letters = [*range(32, 127), 9, 10, 0x85, 0xE9, 0x3000, 0x4E2D, 0x1F600, 0x301]
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", " " * 1_000_000, "\n" * 1_000_000 + "x", "", None,
             *("".join(map(chr, draw.choices(letters, k=draw.randint(1, 80)))) for _ in range(300))]
    whole = Tokenizer.from_file(VOCABULARY)
    want = {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 0], "<u4") for i, t in enumerate(texts)}
    pieces = packing.pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), VOCABULARY, group_documents=100).collect()
    assert sum(p.length for p in pieces) == sum(map(len, want.values()))
    for p in pieces:
        assert (p.doc_tokens, p.ids_crc32) == (len(want[p.doc_id]), zlib.crc32(want[p.doc_id][p.start:p.start + p.length].tobytes()))


def test_placement_is_that_of_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 101, 700)
    free, want = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
        if at == len(free):
            free.append(100)
        want[i] = (at, 100 - free[at])
        free[at] -= lengths[i]
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    assert {i: (bins[i], offsets[i]) for i in want} == want


def test_score_is_the_sum_over_all_pairs():
    draw = np.random.default_rng(5)
    machine = quality.FactorisationMachine(draw.normal(0, 0.3, (quality.BUCKETS + len(quality.STRUCTURE), 1 + quality.FACTORS)).astype(np.float32), 0.2)
    words, figures = draw.integers(0, quality.BUCKETS, 9), draw.normal(size=(1, len(quality.STRUCTURE))).astype(np.float32)
    inputs = [(machine.table[w], 1 / len(words)) for w in words] + list(zip(machine.table[quality.BUCKETS:], figures[0], strict=True))
    total = machine.bias + sum(row[0] * x for row, x in inputs) + sum(a[1:] @ b[1:] * x * y for (a, x), (b, y) in combinations(inputs, 2))
    assert machine.score(words, np.array([0, len(words)]), figures)[0] == pytest.approx(1 / (1 + math.exp(-total)), rel=1e-4)


def test_mix_takes_the_documents_with_the_least_keys(spark):
    draw = random.Random(9)
    rows = [(i, draw.choice(["a", "b", "b", "b", None]), " ".join(draw.choices(["of", "word", "extraordinarily-long-one"], k=draw.randint(0, 40)))) for i in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    hashes = {r.doc_id: r.h for r in table.select("doc_id", F.xxhash64(F.lit(7), "doc_id").alias("h")).collect()}
    sizes = {i: len(text.split()) for i, _, text in rows}
    of_source = {s: sum(sizes[i] for i, source, _ in rows if source == s) for s in ("a", "b", None)}
    weights, targets, open_ = dict(zip(of_source, (3, 1, 2), strict=True)), {}, set(of_source)
    while open_:
        rest = 1.5 * sum(of_source.values()) - sum(targets.values())
        shares = {s: rest * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if shares[s] >= 2 * of_source[s]}
        targets |= {s: 2.0 * of_source[s] for s in full} if full else shares
        open_ -= full or open_
    want = {}
    for source, target in targets.items():
        keyed = []
        for i, own, text in rows:
            if own == source:
                mean = len(text) / max(sizes[i], 1) - 1
                weight = max(0.1, min(1, mean / 3, 9 / mean)) if mean > 0 else 0.1
                keyed.append((-math.log((((hashes[i] % 2 ** 64) >> 11) + 0.5) / 2 ** 53) / weight, i))
        epochs, before = int(target // of_source[source]), 0
        for _, i in sorted(keyed):
            want[i] = epochs * sizes[i] + (sizes[i] if before + sizes[i] / 2 <= target - epochs * of_source[source] > 0 else 0)
            before += sizes[i]
    assert {r.doc_id: r.taken for r in mixing.mix(table, Scratch(spark)).collect()} == want


class _Reader(HTMLParser):
    """Text and links by the parser of the standard library."""

    def __init__(self):
        super().__init__()
        self.text, self.links, self.hidden = [], [], False

    def handle_starttag(self, tag, attrs):
        self.hidden = self.hidden or tag in warc.HIDDEN
        self.text += " " if self.hidden else "\n" * (tag in warc.BLOCKS or tag == "br")
        self.links += [dict(attrs)["href"]] if tag == "a" else []

    def handle_endtag(self, tag):
        self.hidden = self.hidden and tag not in warc.HIDDEN
        self.text += "\n" * (tag in warc.BLOCKS)

    def handle_comment(self, data):
        self.text += " "

    def handle_data(self, data):
        self.text += [] if self.hidden else [data]


def test_pages_read_like_those_of_a_whole_parser():
    draw = random.Random(12)
    parts = ["<p>", "</p>", "<div class='x'>", "</div>", "word ", "two  words", "&amp; &eacute;", "<br/>", "<b>", "</b>", "<!-- <p>no -->", "<script>if (a < b) '<p>';</script>",
             "<a class=x href='/here'>", "<A HREF=http://b.example/>", "</a>", "\n", "<style>p {}</style>"]
    for _ in range(300):
        page, reader = "".join(draw.choices(parts, k=40)), _Reader()
        reader.feed(page)
        reader.close()
        fields, text = warc.read_page(page, "")
        assert re.findall("outlink: (.*)\r\n", fields) == reader.links
        assert [line.split() for line in text.split("\n") if line] == [line.split() for line in "".join(reader.text).split("\n") if line.strip()]


@pytest.mark.parametrize("part", ["<a ", "<title>", "<!--", "<script>", "<a href=\"", "</title ", "<html lang ", "&", "<", "<p>"])
def test_broken_pages_take_linear_time(part):
    began = time.monotonic()
    warc.read_page(part * (1_000_000 // len(part)), "http://h.example/")
    assert time.monotonic() - began < 10


def test_vectors_of_mixed_lengths_in_many_trees(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "TREE_SIZE", 32)
    points = np.random.default_rng(2).normal(size=(400, 16)).tolist()
    rows = [*enumerate(points), (1000, [1.0, 2.0]), (1001, [1.0, 2.01]), (1002, [5.0, -1.0]), (1003, [1.0, 2.0])]
    got = {r.vec_id: r for r in vector_copies.vector_copies(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), Scratch(spark)).collect()}
    assert [(got[i].n_links, got[i].component_id) for i in range(1000, 1004)] == [(2, 1000), (2, 1000), (0, 1002), (2, 1000)]
    assert len(got) == 404 and all(got[i].n_links == 0 for i in range(400))
