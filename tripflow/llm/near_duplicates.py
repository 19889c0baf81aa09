"""Near-duplicate documents by DartMinHash signatures of their word shingles.

A signature samples a weighted set.  Darts are thrown at the region that an
element's weight spans; where and when they land depends on the element alone,
so two sets see the same darts wherever they overlap.  Each dart belongs to
one coordinate of the signature, which keeps its earliest.  A set of weight W
only looks at darts that arrive before a time in proportion to 1 / W, so a
signature of k coordinates takes about k log k darts however large the set is.

The elements are a document's word shingles, weighted by how often they occur.
Signatures are cut into bands, documents that share a band are candidates, and
candidates count as near duplicates if the weighted similarity of all their
shingles reaches the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.components import group_by_buckets
from tripflow.llm.storage import keeps_columns, releases_memory, text_chunks, written
from tripflow.llm.words import words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: With 20 bands of 4 a pair at the threshold stays undetected once in 40,000 times.
BANDS, BAND_ROWS = 20, 4
#: Pairs of documents that a task compares, unless that makes fewer tasks than these.
PAIRS_PER_TASK, FEWEST_TASKS = 20_000, 24
#: 64-bit numbers of a parity sketch.
PARITY_WORDS = 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_TEXT_BITS = np.uint64(20)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(float) + 0.5) / 2.0**53


def shingle_counts(texts: list[str], words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (text, 44-bit key, occurrences), ordered by text and key.

    A text with fewer words has one shingle of all of them; one without words has none.
    """
    held = words_of(texts)
    counts = np.bincount(held.text, minlength=len(texts))
    first = np.cumsum(counts) - counts
    place = np.arange(len(held.key)) - first[held.text]
    starts = np.flatnonzero((place + words <= counts[held.text]) | ((place == 0) & (counts[held.text] < words)))
    size = counts[held.text[starts]]
    keys = np.zeros(len(starts), np.uint64)
    padded = np.concatenate([held.key, np.zeros(words, np.uint64)])
    for i in range(words):
        keys = keys * _MIX + np.where(i < size, _mixed(padded[starts + i]), np.uint64(0))
    joined, times = np.unique((held.text[starts].astype(np.uint64) << np.uint64(44)) | (_mixed(keys) >> _TEXT_BITS), return_counts=True)
    return (joined >> np.uint64(44)).astype(np.int64), joined & np.uint64(2**44 - 1), times


def occurrences(owner: np.ndarray, element: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, 44-bit key) for every single occurrence, ordered by both.

    The first occurrences of an element have equal keys in all sets, and so have
    the second ones, so the similarity of these plain sets is that of the
    weighted ones.
    """
    number = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    owner, element = np.repeat(owner, times), np.repeat(element, times)
    again = number > 0
    if again.any():
        element[again] = _mixed(element[again] * _MIX + number[again].astype(np.uint64)) >> _TEXT_BITS
        element = np.sort((owner.astype(np.uint64) << np.uint64(44)) | element) & np.uint64(2**44 - 1)
    return owner, element


def dart_signatures(owner: np.ndarray, element: np.ndarray, weight: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures (sets x size) of weighted sets; a set without weight has zeros only.

    ``owner`` is the number of the set that holds each element.  The share of
    equal coordinates estimates the weighted Jaccard similarity.
    """
    signature = np.zeros((sets, size), np.uint64)
    total = np.bincount(owner, weight, sets)
    todo = total > 0
    latest = np.where(todo, size * (np.log(size) + 2) / np.where(todo, total, 1), 0)
    while todo.any():
        chosen = todo[owner] & (weight > 0)
        cells = np.ceil(weight[chosen]).astype(np.int64)
        of, limit = np.repeat(owner[chosen], cells), np.repeat(weight[chosen], cells)
        layer = np.arange(len(of)) - np.repeat(np.cumsum(cells) - cells, cells)
        state = _mixed(np.repeat(element[chosen].astype(np.uint64), cells) * _MIX + layer.astype(np.uint64) + np.uint64(1))
        time, darts = np.zeros(len(of)), []
        while len(of):
            # The darts of a cell arrive one after another, with exponential gaps.
            state = _mixed(state + _MIX)
            time = time - np.log(_uniform(state))
            early = time <= latest[of]
            of, limit, layer, state, time = of[early], limit[early], layer[early], state[early], time[early]
            mark = _mixed(state ^ _MIX)
            hit = layer + _uniform(mark) <= limit
            darts.append((of[hit] * size + (_mixed(mark[hit]) % np.uint64(size)).astype(np.int64), time[hit], mark[hit]))
        slot, time, mark = (np.concatenate(x) for x in zip(*darts))
        order = np.argsort(time, kind="stable")[::-1]  # the earliest dart of a coordinate is written last
        signature.reshape(-1)[slot[order]] = mark[order]
        todo &= (signature == 0).any(axis=1)
        latest *= 2
    return signature


def parity_sketches(owner: np.ndarray, element: np.ndarray, sets: int, words: int = PARITY_WORDS) -> np.ndarray:
    """Per set, ``words`` numbers of 64 bits, each bit telling whether an odd number of elements falls on it.

    An element that only one of two sets has changes one bit, so the sketches
    of two sets never differ in more bits than the sets differ in elements.
    """
    size = words * 64
    place = owner * size + (_mixed(element + np.uint64(3)) % np.uint64(size)).astype(np.int64)
    odd = (np.bincount(place, minlength=sets * size) & 1).astype(np.uint8)
    return np.packbits(odd.reshape(sets, size), axis=1, bitorder="little").view("<i8")


def may_be_similar(similarity: float) -> str:
    """SQL condition on two sketches, each a parity sketch and the size of its set, that all similar sets meet.

    Sets of together n elements and similarity s differ in n (1 - s) / (1 + s).
    """
    bits = " + ".join(f"bit_count(sketch[{i}] ^ other_sketch[{i}])" for i in range(PARITY_WORDS))
    share = (1 - similarity) / (1 + similarity) + 1e-9
    return f"{bits} <= (sketch[{PARITY_WORDS}] + other_sketch[{PARITY_WORDS}]) * {share:.12f}D"


def document_sketches(docs: DataFrame) -> DataFrame:
    """Per document, a fingerprint of its shingles, their parity sketch and number, and the keys of its signature's bands.

    A text without words has an empty fingerprint and no bands.
    """
    @releases_memory
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in text_chunks(texts):
                n, counted = b - a, shingle_counts(texts[a:b])
                signature = dart_signatures(*counted, n, BANDS * BAND_ROWS).reshape(n, BANDS, BAND_ROWS)
                owner, key = occurrences(*counted)
                counts = np.bincount(owner, minlength=n)
                ends = np.concatenate([[0], np.cumsum(counts)])
                sums = [np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mixed(key + np.uint64(salt)))]) for salt in (1, 2)]
                prints = [(s[ends[1:]] - s[ends[:-1]]).view(np.int64) for s in sums]
                bands = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
                for i in range(BAND_ROWS):
                    bands = _mixed(bands * _MIX + signature[:, :, i])
                bands = bands[counts > 0].view(np.int64).reshape(-1)
                parity = np.column_stack([parity_sketches(owner, key, n), counts]).reshape(-1)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(a, n), *map(pa.array, prints), pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * (PARITY_WORDS + 1), pa.int32()), pa.array(parity)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum((counts > 0) * BANDS)]), pa.int32()), pa.array(bands))],
                    names=["doc_id", "print1", "print2", "shingles", "sketch", "bands"])

    return docs.select("doc_id", "text").mapInArrow(sketch, "doc_id long, print1 long, print2 long, shingles long, sketch array<long>, bands array<long>")


def _stored_sets(docs: DataFrame) -> DataFrame:
    """(node, set): the keys of each document's occurrences of shingles, sorted, as 32-bit numbers."""
    @releases_memory
    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in text_chunks(texts):
                owner, key = occurrences(*shingle_counts(texts[a:b]))
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=b - a))])
                stored = (key >> np.uint64(12)).astype(np.uint32)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(a, b - a),
                                                  pa.array([stored[x:y].tobytes() for x, y in zip(ends, ends[1:])], pa.binary())], names=["node", "set"])

    return docs.select("doc_id", "text").mapInArrow(store, "node long, set binary")


def _similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingles have at least this weighted Jaccard similarity."""
    @releases_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b")):
                x, y = (np.frombuffer(s.as_buffer(), np.uint32) for s in (x, y))
                small, large = sorted((len(x), len(y)))
                same = len(np.intersect1d(x, y, assume_unique=True)) if small >= similarity * large else 0
                keep.append(same >= similarity * (small + large - same))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(sets.selectExpr("node AS a", "set AS set_a"), "a").join(sets.selectExpr("node AS b", "set AS set_b"), "b")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id) of every document; the group is the smallest doc_id reachable by near duplicates.

    Documents are linked if their word shingles, each as often as it occurs,
    reach the similarity.  Equal sets are one node from the start, so exact copies cost nothing
    further.  Texts without words, null ones included, are copies of each
    other.  Rows without doc_id are left out, and repeated rows of one doc_id
    count once.
    """
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL")
    sketches = written(document_sketches(docs), "sketches")
    prints = ["print1", "print2", "shingles"]
    copies = written(sketches.groupBy(*prints).agg(F.min("doc_id").alias("node")), "distinct-sets")
    members = (sketches.join(copies.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
               .select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("node")).distinct())
    sets: list[DataFrame] = []

    def confirm(pairs: DataFrame) -> DataFrame:
        pairs = written(pairs, "candidates")
        most = pairs.count()
        wanted = pairs.selectExpr("explode(array(a, b)) AS doc_id").distinct()
        for s in sets:
            wanted = wanted.join(s.select("node"), wanted.doc_id == s.node, "left_anti")
        wanted = written(wanted, "compared", 2 * most)
        if not sets or not wanted.isEmpty():
            sets.append(written(_stored_sets(docs.join(wanted, "doc_id", "left_semi")).dropDuplicates(["node"]), "shingle-sets"))
        stored = sets[0]
        for s in sets[1:]:
            stored = stored.unionByName(s)
        # Few pairs are compared in few tasks, however many parts the joins have.
        return _similar_pairs(pairs, stored, similarity).coalesce(max(FEWEST_TASKS, most // PAIRS_PER_TASK))

    parity = sketches.select(F.col("doc_id").alias("node"), "sketch").dropDuplicates(["node"])
    groups = group_by_buckets(members, confirm, parity, may_be_similar(similarity))
    merged = written(copies.join(groups, "node", "left").select(*prints, F.coalesce("component", "node").alias("group_id")), "merged-sets")
    return sketches.select("doc_id", *prints).join(merged, prints).select("doc_id", "group_id").distinct()


@keeps_columns("doc_id", "text")
def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Keep the document with the smallest doc_id of each group, in one row; rows without doc_id stay."""
    groups = near_duplicate_groups(docs, similarity)
    copies = written(groups.where("doc_id != group_id").select("doc_id"), "near-duplicates")
    kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    return kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).unionByName(kept.where("doc_id IS NULL"))
