"""Corpus operators on small texts, checked against plain versions of what they compute."""

from __future__ import annotations

import os
import random
import re
import time
import zlib
from collections import Counter, deque
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from tripflow.llm import near_duplicates, packing, private_data, storage, tokens, toxicity

DOCS = "doc_id long, text string, extra string"


def vocabulary() -> str:
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def prose(seed: int, words: int) -> list[str]:
    """Made-up words for the tests."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghiklmnoprstu") for _ in range(draw.randrange(2, 9))) for _ in range(words)]


def test_codec_agrees_with_the_tokenizer_library():
    from tokenizers import Tokenizer

    definition = vocabulary()
    library, own = Tokenizer.from_str(definition), tokens.codec(definition)
    draw = random.Random(4)
    parts = ["'", "'s", "'re", "'LL", " ", "  ", "\n", "\t", "a", "The", "é", "9", "½", "!", "漢字", "🙂", " ", "\x1c", "<|endoftext|>", "\x00", "ab" * 60]
    texts = ["", " " * 500, "x" * 3000, *("".join(draw.choice(parts) for _ in range(draw.randrange(25))) for _ in range(3000))]
    ids, offsets = own.encode(texts)
    for text, a, b, expected in zip(texts, offsets, offsets[1:], library.encode_batch(texts, add_special_tokens=False)):
        assert ids[a:b].tolist() == expected.ids, text
        assert own.decode(expected.ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_encoding_documents_round_trips(spark):
    rows = [(1, "Ein Text, zweimal.", "x"), (1, "Ein Text, zweimal.", "x"), (2, None, None), (None, "", None)]
    got = tokens.encode_documents(spark.createDataFrame(rows, DOCS), vocabulary()).collect()
    assert sorted((r.doc_id or 0, r.decoded, bool(r.tokens)) for r in got) == [(0, "", False), (1, rows[0][1], True), (1, rows[0][1], True), (2, "", False)]
    assert tokens.encode_documents(spark.createDataFrame([], DOCS), vocabulary()).count() == 0


@pytest.mark.parametrize("histogram", [{1: 5000, 3: 77, 600: 9}, {1024: 4, 1023: 2, 1: 1}, {400: 7}, {}])
def test_placements_fill_sequences_without_gaps(histogram):
    used: dict[int, int] = {}
    placed = packing.place_lengths(histogram)
    for length in sorted(histogram, reverse=True):
        own = sorted(p for p in placed if p.length == length)
        assert own[0].rank == 0
        for place, end in zip(own, [*(p.rank for p in own[1:]), histogram[length]]):
            for i in range(end - place.rank):
                assert used.get(place.sequence + i, 0) == place.offset
                used[place.sequence + i] = place.offset + length
    assert all(n <= packing.SEQUENCE_TOKENS for n in used.values())


def test_packed_documents_hold_every_token_once(spark):
    rows = [(i, " ".join(prose(i, 900 if i % 9 == 0 else 40)), "x") for i in range(60)] + [(60, None, None), (61, "", None)]
    pieces = packing.pack_pieces(packing.cut_documents(spark.createDataFrame(rows, DOCS), vocabulary())).collect()
    own = tokens.codec(vocabulary())
    for doc_id, text, _ in rows:
        held = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        ids = [i for p in held for i in p.tokens]
        assert ids == [*own.encode([text or ""])[0].tolist(), packing.END_ID]
        assert all(p.ids_crc32 == zlib.crc32(np.array(p.tokens, "<u4").tobytes()) for p in held)
    taken = sorted((p.sequence_id, p.offset, p.length) for p in pieces)
    for (a, start, length), (b, following, _) in zip(taken, taken[1:]):
        assert following == (start + length if a == b else 0)
    assert packing.pack_pieces(packing.cut_documents(spark.createDataFrame([], DOCS), vocabulary())).count() == 0


def test_toxicity_covers_misspellings_it_never_saw(spark):
    # Made-up texts; one invented word marks the toxic ones.
    texts = [" ".join(prose(i, 60) + ["blarghump"] * (i % 2) * 2) for i in range(200)]
    rows = [(1, " ".join(prose(900, 60) + ["blarghumpp", "blarghum"]), "x"), (2, " ".join(prose(901, 62)), "x"), (3, None, "x"), (4, "", None)]
    scored = toxicity.score_texts(spark.createDataFrame(rows, DOCS), texts, [i % 2 for i in range(200)])
    got = {r.doc_id: r.toxicity for r in scored.collect()}
    assert got[1] > 0.5 > got[2] and got[3] == got[4] < 0.5 and scored.columns == ["doc_id", "text", "extra", "toxicity"]


def test_toxicity_with_one_class_or_no_labels(spark):
    docs = spark.createDataFrame([(1, "some words", None)], DOCS)
    assert toxicity.score_texts(docs, [], []).first().toxicity < 0.5
    assert toxicity.score_texts(docs, ["bad"], [1]).first().toxicity > 0.5
    none = toxicity.labelled_sample(docs, spark.createDataFrame([(1, None), (None, 1), (1, 7)], "doc_id long, toxic int"))
    assert none == ([], [])


def test_personal_data_spans():
    # Made-up addresses and numbers.
    text = "é a.b@mail.example.com, 10.0.0.300 and 10.0.0.7; 4111 1111 1111 1111 or 4111111111111112, +1 (555) 010-9999."
    assert [(s.kind, text[s.start:s.end]) for s in private_data.find_spans(text) if s.strict] == [
        ("email", "a.b@mail.example.com"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    loose = private_data.find_spans("call 212 555 0175 or joe (at) mail (dot) com")
    assert [(s.kind, s.strict) for s in loose] == [("phone", False), ("email", False)]


def test_strict_spans_agree_with_plain_patterns():
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def valid(kind: str, found: str) -> bool:
        digits = [int(c) for c in found if c.isdigit()]
        if kind == "card":
            return 12 <= len(digits) <= 19 and sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or (max(map(int, found.split("."))) <= 255 if kind == "ip" else 9 <= len(digits) <= 15)

    draw = random.Random(6)
    parts = ["@", "@", ".", ".", "a", "b.c", "_", "+", "-", " ", "é", "1", "25", "256", "10.1.2.3", "x@y.zz", "4111", "1111 1111 1111", "("]
    for _ in range(4000):
        text = "".join(draw.choice(parts) for _ in range(draw.randrange(25)))
        expected = {(kind, *m.span()) for kind, p in patterns.items() for m in re.finditer(p, text) if valid(kind, m[0])}
        assert {(s.kind, s.start, s.end) for s in private_data.find_spans(text) if s.strict} == expected, text


def test_long_runs_take_time_in_proportion():
    seconds = []
    for size in (500_000, 2_000_000):
        started = time.perf_counter()
        for text in ("a" * size, "7" * size, "a@" * (size // 2), "212 555 0175, " * (size // 50)):
            private_data.find_spans(text)
        seconds.append(time.perf_counter() - started)
    assert seconds[1] < 12 * seconds[0]


def test_classifier_tells_numbers_from_personal_data(spark):
    # Made-up numbers: card and phone numbers after words for them, and order numbers that fail the checks.
    texts = [f"my card 4111 1111 1111 1111 and phone +1 212 555 {1000 + i}" for i in range(50)]
    texts += [f"order={i}4111111111111112/7 part +{i % 10}7.55-{i % 7}1/a" for i in range(10, 60)]
    planted = ["mail joe (at) example (dot) com", "call 212 555 0175", "order #212.555.0175/3", "card 4111 1111 1111 1112"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(planted + texts)], DOCS)
    found = private_data.add_spans(docs, private_data.fit_span_classifier(docs)).where(f"doc_id < {len(planted)}")
    assert {r.doc_id: [s.kind for s in r.spans] for r in found.collect()} == {0: ["email"], 1: ["phone"], 2: [], 3: []}


def test_personal_data_is_redacted(spark):
    rows = [(i, f"mail me: someone{i}@example.com now", "x") for i in range(20)] + [(90, None, None), (91, "", None), (92, "call 212 555 0175", "x")]
    got = {r.doc_id: r.text for r in private_data.redact(spark.createDataFrame(rows, DOCS)).collect()}
    assert got[3] == "mail me: <email> now" and got[90] is None and got[91] == "" and got[92] == "call <phone>"
    assert private_data.redact(spark.createDataFrame([], DOCS)).count() == 0


def test_reliability_follows_the_majority():
    votes = np.array([[1, 1, 1], [-1, -1, -1], [1, 1, -1], [-1, -1, 1]], float)
    sure = private_data.estimate_reliability(votes, np.array([50, 50, 20, 20], float))
    assert sure[0] > 0.9 > 0.5 > sure[3] and sure[1] < 0.1 and sure[2] > 0.5


def test_near_duplicates_agree_with_all_pairs(spark):
    rows = []
    for base in range(12):
        words = prose(base, 120)
        for copy in range(base % 5):
            changed = list(words)
            for k in range(copy):
                changed[17 * k + 5] = f"neu{base}{copy}{k}"
            rows.append((len(rows), " ".join(changed), "x"))
    # Refrains: the same shingles, but not equally often.
    refrain = " ".join(prose(77, 12))
    rows += [(300 + n, " ".join([refrain] * n), "x") for n in (1, 2, 3, 9, 10)]
    rows += [(500, None, "x"), (501, "", "x"), (502, "Two words", "x"), (503, "two  WORDS!", "x"), (rows[3][0], rows[3][1], "x"), (None, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, DOCS)
    sets = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            words = (text or "").lower().replace("!", "").split()
            sets[doc_id] = Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)))
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total():
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == group
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(group.values()))
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], DOCS)).count() == 0


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    element = np.arange(300, dtype=np.uint64)
    one, two = rng.uniform(0.2, 3, 300), rng.uniform(0.2, 3, 300)
    found = near_duplicates.dart_signatures(np.repeat([0, 1], 300), np.tile(element, 2), np.concatenate([one, two]), 3, 2048)
    truth = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((found[0] == found[1]).mean() - truth) < 0.05 and not found[2].any()


def test_tasks_let_go_of_their_texts_before_they_return_memory(monkeypatch):
    class Tasks:
        """Stands for a table and hands out the function that Spark would run on its batches."""

        def select(self, *columns):
            return self

        def mapInArrow(self, task, schema):
            return task

    left = []
    before = pa.total_allocated_bytes()
    monkeypatch.setattr(storage, "release_memory", lambda: left.append(pa.total_allocated_bytes() - before))
    texts = [" ".join(prose(i, 50)) for i in range(20)]
    batches = (pa.record_batch({"doc_id": list(range(20)), "text": texts}) for _ in range(2))
    deque(near_duplicates.document_sketches(Tasks())(batches), maxlen=0)
    assert left == [0]
