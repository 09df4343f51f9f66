"""Corpus operators against plain versions, on small rows made up for the tests, odd ones included."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from rosterflow.llm import chat, language_model, mixing, neighbours, ngram_join, packing, quality, vector_copies, warc, wordpiece
from rosterflow.llm.scratch import Scratch

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size long, node long"
WORDS = [f"w{i}" for i in range(400)]
VOCABULARY, RANKS = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (packing.VOCABULARY, wordpiece.VOCABULARY))


def made_up_texts() -> list[str | None]:
    random.seed(5)
    base = [" ".join(random.choices(WORDS, k=random.randint(30, 200))) for _ in range(60)]
    near = []
    for text in base[:20]:
        words = text.split()
        for _ in range(3):
            words = [*words]
            words[random.randrange(len(words))] = "changed"
            near.append(" ".join(words))
    return [None, "", " \n\t", "one", "two Words", "two words", *base, *near, base[0], base[0].upper(), "\U0001f600 é x <s>", "long " * 30_000]


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Extra columns have names that the operators use themselves."""
    return spark.createDataFrame([(i, t, None, None if i % 7 == 0 else f"s{i % 3}", None, 1, 2) for i, t in texts.items()], DOCUMENTS).repartition(3)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def smallest_reachable(nodes, linked) -> dict[int, int]:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return label


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_are_those_of_all_pairs(spark, documents, texts, size, percent):
    sets = {}
    for i, text in texts.items():
        w = words_of(text)
        sets[i] = {tuple(w[j:j + size]) for j in range(len(w) - size + 1)} or ({tuple(w)} if w else set())
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, linked)
    got = ngram_join.near_copies(documents, Scratch(spark), size, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), want[i]) for i in sets}


def test_frequent_shingles_are_indexed_in_pairs(spark):
    """More sets than the frequency limit share all but a few shingles."""
    base = [f"b{i}" for i in range(120)]
    rows = [(i, " ".join([*base[:i], f"x{i}", *base[i + 1:]])) for i in range(3 * ngram_join.FREQUENT)]
    got = ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark), 3, 90).collect()
    assert {r.component_id for r in got} == {0}


def test_unlike_texts_that_share_passages_form_no_group(spark, monkeypatch):
    """Each text shares a passage with each of ten others; together they would otherwise be compared as one group."""
    seen, compared = [], ngram_join._compared
    monkeypatch.setattr(ngram_join, "_compared", lambda texts, sizes, groups, *a: seen.extend(groups.collect()) or compared(texts, sizes, groups, *a))
    passages = [[(i - k) % 40 * 40 + i for k in range(1, 6)] + [i * 40 + (i + k) % 40 for k in range(1, 6)] for i in range(40)]
    rows = [(i, " ".join(f"p{p}-{j}" for p in own for j in range(20))) for i, own in enumerate(passages)]
    rows += [(40, rows[7][1] + " end")]
    got = ngram_join.near_copies(spark.createDataFrame(rows, "doc_id long, text string"), Scratch(spark), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i for i in range(40)} | {40: 7}
    assert [tuple(r) for r in seen] == [(40, 7)]


def test_mix_meets_targets_and_reruns_agree(spark, documents, texts):
    first, second = ({r.doc_id: r for r in mixing.mix(documents, Scratch(spark)).collect()} for _ in range(2))
    assert first == second and len(first) == len(texts)
    assert all(r.size == len(words_of(texts[i])) and r.taken in (0, r.size, 2 * r.size) for i, r in first.items())
    by_target: Counter = Counter()
    for r in first.values():
        by_target[r.target, r.source_size] += r.taken
    longest = max(r.size for r in first.values())
    assert all(abs(taken - target) <= longest / 2 + 1 and target <= 2 * size + 1e-6 for (target, size), taken in by_target.items())
    assert sum(t for t, _ in by_target) == pytest.approx(1.5 * sum(r.size for r in first.values()))


def test_chat_is_read_back_exactly(spark):
    # made-up turns full of control strings and backslashes
    turns = [(1, 0, "user", "<s>[INST] a \\ </s>"), (1, 1, "assistant", "[\\INST] <\\\\/s> <<SYS>>"), (1, 2, "us\\n\ner", None), (2, None, None, ""),
             (1, 3, "assistant", "fin"), (1, 3, "assistant", "fin")]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, start string")
    formatted = chat.format_turns(table)
    got = {r.conv_id: r for r in chat.read_back(formatted, chat.expand_replies(formatted)).collect()}
    said = "".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in turns if c == 1)
    loss = turns[1][3] + "finfin"
    assert (got[1].n_turns, got[1].turns_sha256) == (5, hashlib.sha256(said.encode()).hexdigest())
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    whole = "".join(r.segment for r in formatted.where("conv_id = 1").orderBy("start").collect())
    examples = chat.expand_replies(formatted).orderBy("context_chars").collect()
    assert len(examples) == 3
    for e in examples:
        assert whole[e.context_chars:].startswith(e.reply) and whole[e.loss_to:].startswith("</s>")


def test_pieces_are_those_of_greedy_matching(spark, documents, texts):
    vocabulary = {b"a", b"b", b"c", b"ab", b"abc", b"bcd", b"d", b"cdab"}
    automaton, longest = wordpiece.PieceAutomaton(vocabulary), 4
    random.seed(2)
    for _ in range(500):
        word, at, n = bytes(random.choices(b"abcd", k=random.randint(0, 12))), 0, 0
        while at < len(word):
            at += next(k for k in range(longest, 0, -1) if word[at:at + k] in vocabulary)
            n += 1
        assert automaton.count(word) == n
    assert automaton.count(b"axb") == 1
    got = {r.doc_id: r for r in wordpiece.count_pieces(documents, RANKS).collect()}
    assert len(got) == len(texts) and got[0].n_pieces == got[1].n_pieces == 0 and all(r.n_pieces >= r.n_words for r in got.values())


def test_packing_keeps_every_id_once(spark, documents, texts):
    pieces = packing.pack(documents, VOCABULARY, group_documents=50).collect()
    ends, filled = Counter(), {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == ends[p.doc_id]
        ends[p.doc_id] += p.length
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert set(ends) == set(texts) and all(ends[p.doc_id] == p.doc_tokens for p in pieces)
    for parts in filled.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    empty = next(p for p in pieces if p.doc_id == 0)
    assert (empty.length, empty.ids_crc32) == (1, zlib.crc32(bytes(4)))


def test_language_model_counts_and_sums(spark, documents, texts, monkeypatch):
    monkeypatch.setattr(language_model, "TOKENS_IN_BLOCK", 3000)
    got = {r.doc_id: r for r in language_model.score_texts(documents, Scratch(spark)).collect()}
    tokens = {i: [*words_of(t), None] for i, t in texts.items()}
    learnt = {i for i in texts if zlib.crc32(str(i).encode()) % 10}
    single = Counter(w for i in learnt for w in tokens[i])
    both = Counter(p for i in learnt for p in zip([None, *tokens[i]], tokens[i], strict=False))
    total, weight = sum(single.values()), language_model.PAIR_WEIGHT
    for i, own in tokens.items():
        base = [(single[w] + 0.1) / (total + 0.1 * (len(single) + 1)) for w in own]
        score = [(weight * both[a, b] / single[a] + (1 - weight) * p) if single[a] else p for a, b, p in zip([None, *own], own, base, strict=False)]
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i not in learnt, len(own), sum(single[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(sum(map(math.log10, base))) and r.score == pytest.approx(sum(map(math.log10, score)), rel=1e-3)


def made_up_vectors(spark):
    random_ = np.random.default_rng(4)
    points = random_.normal(size=(300, 16))
    points = np.concatenate([points, points[:60] + random_.normal(0, 0.05, (60, 16)), points[:5], np.repeat(points[:1], 30, 0) + random_.normal(0, 0.08, (30, 16))])
    odd = [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows = [*points.tolist(), *odd]
    return points, spark.createDataFrame([(i, v, 1) for i, v in enumerate(rows)], "vec_id long, embedding array<double>, rep int")


def test_vector_links_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_copies, "TREE_SIZE", 64)
    points, table = made_up_vectors(spark)
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    want = smallest_reachable(range(len(points)), list(zip(*map(np.ndarray.tolist, np.nonzero(linked)), strict=True)))
    got = {r.vec_id: r for r in vector_copies.vector_copies(table, Scratch(spark)).collect()}
    assert len(got) == len(points) + 6
    for i, r in got.items():
        assert (r.n_links, r.component_id) == ((linked[i].sum(), want[i]) if i < len(points) else (0, i)) and r.kept == (r.component_id == i)


def test_neighbours_reach_the_recall(spark):
    points, table = made_up_vectors(spark)
    got = neighbours.nearest_neighbours(table, table.where("vec_id % 10 = 0"), Scratch(spark)).toPandas()
    hits = 0
    queries = range(0, len(points), 10)
    for q in queries:
        away = np.sqrt(((points - points[q]) ** 2).sum(1))
        away[q] = np.inf
        found = got[got["query_id"] == q].sort_values("rank")
        assert list(found["rank"]) == list(range(1, 11)) and found["score"].tolist() == pytest.approx(away[found["vec_id"]].tolist())
        hits += len(set(found["vec_id"]) & set(np.argsort(away)[:10]))
    assert hits >= 0.9 * 10 * len(queries) and set(got["query_id"]) == set(queries)


def test_quality_is_learnt_from_other_rows(spark):
    random.seed(8)
    good = [" ".join(random.choices(WORDS, k=60)) for _ in range(300)]
    rows = [(i, t if i % 2 else "### ".join(t.upper().split()), None, None, None, 1, 2) for i, t in enumerate(good)] + [(900, None, None, None, None, 1, 2)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(5000, None)], "doc_id long, quality int")
    machine = quality.train(table, labels)
    got = {r.doc_id: r for r in quality.score(table, machine).collect()}
    held = [i for i in range(300) if got[i].held_out]
    assert held and len(got) == 301 and all(0 <= r.score <= 1 for r in got.values())
    assert sum(got[i].predicted == i % 2 for i in held) >= 0.95 * len(held)
    assert quality.accepted(table, machine).columns == table.columns


def test_warc_records_refer_to_their_response(spark):
    # a made-up page with an unclosed tag and a script that holds markup
    page = '<html lang="en"><title>A &amp; B</title><script>"<p>x"</script><p>Hi <b>there<p>you<a href="/c">c</a>'
    rows = [(1, "http://h.example/a", page, "<urn:uuid:1>", "2026-01-01T00:00:00Z"), (2, None, None, "<urn:uuid:2>", "2026-01-01T00:00:00Z")]
    got = {(r.page_id, r.warc_type): r for r in warc.derive_records(spark.createDataFrame(rows, "page_id long, url string, html string, record_id string, date string")).collect()}
    assert len(got) == 4
    for r in got.values():
        head, block = bytes(r.record).split(b"\r\n\r\n", 1)
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        block = block[:int(fields["Content-Length"])]
        assert fields["WARC-Refers-To"] == r.refers_to == f"<urn:uuid:{r.page_id}>" and fields["WARC-Block-Digest"] == warc.digest(block)
    assert b"Hi there\nyouc" in got[1, "conversion"].record and b"outlink: http://h.example/c" in got[1, "metadata"].record


def test_empty_tables(spark):
    documents = spark.createDataFrame([], DOCUMENTS)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    machine = quality.train(documents, spark.createDataFrame([], "doc_id long, quality int"))
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    responses = spark.createDataFrame([], "page_id long, url string, html string, record_id string, date string")
    results = [chat.formatted_conversations(turns), warc.derive_records(responses), mixing.mix(documents, Scratch(spark)), ngram_join.near_copies(documents, Scratch(spark)), packing.pack(documents, VOCABULARY),
               wordpiece.count_pieces(documents, RANKS), language_model.score_texts(documents, Scratch(spark)), quality.score(documents, machine),
               vector_copies.vector_copies(vectors, Scratch(spark)), neighbours.nearest_neighbours(vectors, vectors, Scratch(spark))]
    assert [r.count() for r in results] == [0] * len(results)
