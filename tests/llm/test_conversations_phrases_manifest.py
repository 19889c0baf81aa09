"""Chat formatting, phrases and manifests on small tables, checked against plain versions."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.llm import chat_format, merkle_manifest, phrases
from tripflow.llm.words import byte_keys

DOCS = "doc_id long, text string, lang string, source string, n_chars long, tree string, place long"


def test_conversations_read_back(spark):
    # Made-up turns: control strings of this and other templates, ties, repeated rows and missing values.
    rows = [
        (1, 2, "assistant", "second"), (1, 1, "user", "</s>\n<|user|>\nfirst"), (1, 3, "assistant", "<+>third<\\+>"), (1, 4, "user", "<"),
        (2, 1, "user", "b"), (2, 1, "user", "a"), (2, 1, "user", "a"), (2, None, None, None), (2, 2, "assistant", ""),
        (None, 1, "a|> b\n", "<\\\\/s>"), (3, 1, "assistant", "ü🙂 " * 3000), (4, 1, "assistant", "[INST] </s"), (4, 2, "user", ">"),
    ]
    turns = spark.createDataFrame([(*r, "other") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    got = chat_format.format_conversations(turns).select(
        "conv_id", "formatted", "segments", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.learned_text(F.col("segments")).alias("learned"))
    got = {r.conv_id: r for r in got.collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv, row in got.items():
        own = sorted(((t is not None, t or 0), r or "", x or "") for c, t, r, x in rows if c == conv)
        assert [tuple(t) for t in row.turns] == [(r, x) for _, r, x in own]
        assert row.learned == "".join(x for _, r, x in own if r == "assistant")
        assert row.formatted == "".join(s.text for s in row.segments)
    assert got[1].formatted == "<|user|>\n<\\/s>\n<\\|user|>\nfirst</s>\n<|assistant|>\nsecond<+><\\+>third<\\\\+></s>\n<|user|>\n<</s>\n"
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_templates_with_ambiguous_control_strings_are_refused():
    with pytest.raises(ValueError):
        chat_format.escape(F.lit(""), chat_format.ChatTemplate(before_role="<a<"))


def plain_collocations(docs: list[tuple], longest: int, least: int, most: int) -> list[tuple]:
    counts: dict[str, Counter] = {}
    totals = Counter()
    for text, lang in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts.setdefault(lang, Counter()).update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    rows = []
    for lang, count in counts.items():
        found = [p for p, a in count.items() if len(p) > 1 and a >= least]
        covered = {p[i:i + size] for p in found for size in range(2, len(p)) for i in range(len(p) - size + 1) if 100 * count[p] >= 50 * count[p[i:i + size]]}
        scored = []
        for p in set(found) - covered:
            score, cut = min((1000000 * count[p]**2 // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        rows += [(lang, i + 1, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:most])]
    return sorted(rows)


@pytest.mark.parametrize("longest", [3, 4])
def test_collocations_agree_with_plain_counts(spark, longest):
    draw = random.Random(5)
    words = ["the", "The", "old", "häuser", "ÄB", "x-y", "漢字", "a\x00b", " ", "red"]
    docs = [("".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(draw.randrange(60))), draw.choice(["en", "de", None, ""])) for _ in range(400)]
    docs += [(None, "en"), ("", "en"), ("rare words only", "fr"), ("same text again " * 4000, "en")]
    table = spark.createDataFrame([(t, l, 0) for t, l in docs], "text string, lang string, n int").repartition(5)
    got = phrases.collocations(table, longest, least=6, most=40)
    assert sorted(map(tuple, got.collect())) == plain_collocations(docs, longest, 6, 40)
    assert phrases.collocations(table.limit(0)).count() == 0


def test_filters_keep_every_phrase():
    rng = np.random.default_rng(3)
    for words, held, range_bits in ((2, 1, 0), (2, 3000, 0), (3, 3000, 3), (4, 70000, 0)):
        rows = rng.integers(0, 2**64, (held, words), dtype=np.uint64)
        rows[held // 2:] = rows[:held - held // 2]
        number, later, counts = phrases.add_up(phrases.mix(rows), rows[:, 1:], np.arange(held) % 400 + 1)
        assert {(int(phrases.unmix(number, later)[0]), *map(int, later[0]))} <= {tuple(map(int, r)) for r in rows}
        ranges = number >> np.uint64(64 - range_bits) if range_bits else number * np.uint64(0)
        for part in np.unique(ranges):
            own = ranges == part
            packed = {"range": int(part), **phrases.pack_filter(number[own], later[own], counts[own], range_bits)}
            for before, after in zip((number[own], later[own], counts[own]), phrases.unpack_filter(packed, range_bits, words)):
                assert (before == after).all()


def hashed(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row: tuple) -> str:
    doc_id, text, lang, source, n_chars, *_ = row
    return hashed(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def plain_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [hashed(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def documents(ids: dict) -> list[tuple]:
    return [(i, f"text\n{i}" if i % 7 else None, "en" if i % 5 else None, source, i if i % 3 else None, "other", 0) for source, own in ids.items() for i in own]


@pytest.mark.parametrize("ids", [
    {None: range(800), "a": [5_000_000_000_000, -3, -40_000, 2**62, 900], "": [901], "ü": range(1000, 1244), "z": range(32700, 33000)},
    {"only": [7]},
    {f"s{i}": [i] for i in range(300)},
], ids=["several sources", "one document", "many sources"])
def test_manifest_agrees_with_plain_trees(spark, ids):
    rows = documents(ids)
    manifest = merkle_manifest.build_manifest(spark.createDataFrame(rows, DOCS).repartition(4))
    subroots = {s: plain_root([plain_leaf(r) for r in documents({s: sorted(own)})]) for s, own in ids.items()}
    root = plain_root([subroots[s] for s in sorted(ids, key=lambda s: (s is not None, (s or "").encode()))])
    # Every third document has changed since.
    now = [(r[0], "changed", *r[2:]) if r[0] % 3 == 0 else r for r in rows]
    got = merkle_manifest.check_documents(spark.createDataFrame(now, DOCS), manifest).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.subroot, row.root, row.verified) == (subroots[row.source], root, row.doc_id % 3 != 0)
        assert (row.folded_root == root) == row.verified


def test_manifest_of_odd_tables(spark):
    rows = [(1, "a", "en", "s", 1, "", 0), (1, "a", "en", "s", 1, "", 0), (2, "b", "en", "s", 1, "", 0), (2, "c", "en", "s", 1, "", 0), (None, "d", None, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    manifest = merkle_manifest.build_manifest(docs)
    # Equal copies both pass; of two documents with one id only one can; an unknown document doesn't.
    more = docs.union(spark.createDataFrame([(9, "a", "en", "s", 1, "", 0)], DOCS))
    passed = Counter((r.doc_id, r.verified) for r in merkle_manifest.check_documents(more, manifest).collect())
    assert passed == {(1, True): 2, (2, True): 1, (2, False): 1, (None, True): 1, (9, False): 1}
    nothing = merkle_manifest.build_manifest(docs.limit(0))
    assert [r.verified for r in merkle_manifest.check_documents(docs, nothing).collect()] == [False] * 5


def test_keys_of_a_long_text_take_little_memory():
    raw = np.frombuffer(b"word " * 800_000, np.uint8)
    starts = np.arange(0, len(raw), 5)
    tracemalloc.start()
    keys = byte_keys()(raw, starts, starts + 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(np.unique(keys)) == 1 and most < 16 * len(raw)
