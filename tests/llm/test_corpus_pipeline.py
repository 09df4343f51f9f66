"""Each stage of the corpus pipeline on made-up documents whose further columns have names that stages use themselves."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _id long, _copy string, _copies int, row int, copies string"


def table(spark, rows):
    return spark.createDataFrame([(i, text, None, source, None, i, "kept", 1, 2, "x") for i, text, source in rows], COLUMNS)


@pytest.fixture(scope="module")
def labelled(spark, tmp_path_factory):
    """Sound texts are labelled 1, shouted ones 0."""
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int").write.parquet(f"{root}/labels.parquet")
    draw = random.Random(1)
    texts = [" ".join(draw.choices(["this", "word", "reads", "quite", "well", "here"], k=50)) for _ in range(400)]
    return root, [(i, text if i % 2 else "### ".join(text.upper().split()), "a") for i, text in enumerate(texts)]


def test_poor_texts_go(spark, labelled):
    root, rows = labelled
    kept = pipeline.keep_good_texts(spark, table(spark, rows), root)
    assert kept.columns == table(spark, rows).columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(1, 400, 2))) >= 190 and len(ids & set(range(0, 400, 2))) <= 10


def test_one_of_near_copies_stays(spark):
    base = [f"w{i}" for i in range(100)]
    rows = [(5, " ".join(base), "a"), (3, " ".join([*base[:-1], "other"]), "b"), (9, " ".join(base), None), (7, "something else", "a"), (8, None, "a"),
            (10, "", "a"), (None, " ".join(base), "a"), (3, " ".join([*base[:-1], "other"]), "b")]
    kept = pipeline.keep_one_of_near_copies(spark, table(spark, rows), "").collect()
    assert Counter(r.doc_id for r in kept) == {3: 2, 7: 1, 8: 1, 10: 1, None: 1}
    assert {r._copy for r in kept} == {"kept"}


def test_sources_are_mixed_by_whole_rows(spark):
    rows = [(i, "one two three four", "a" if i < 50 else None) for i in range(200)] + [(900, None, "a"), (901, " ", None)]
    given = table(spark, rows)
    mixed = pipeline.mix_sources(spark, given, "")
    assert mixed.columns == given.columns
    found = mixed.collect()
    assert all((r._id, r._copy, r._copies, r.row, r.copies) == (r.doc_id, "kept", 1, 2, "x") for r in found)
    assert Counter(r.source for r in found) == {"a": 100, None: 200}


def test_every_row_is_packed(spark):
    rows = [(1, "some words", "a"), (1, "some words", "a"), (2, None, "a"), (3, "x " * 5000, None)]
    packed = pipeline.pack_sequences(spark, table(spark, rows), "").collect()
    assert {r.doc_id: r.doc_tokens for r in packed} == {1: 3, 2: 1, 3: 5002}
    assert sum(r.length for r in packed) == 3 + 3 + 1 + 5002


def test_stages_accept_empty_tables(spark, labelled):
    for _, stage in pipeline.STAGES:
        assert stage(spark, table(spark, []), labelled[0]).count() == 0
