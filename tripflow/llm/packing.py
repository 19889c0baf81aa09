"""Packing of tokenised documents into training sequences of a fixed length.

Documents are cut into pieces no longer than a sequence.  The number of
pieces of each length is all that the placement needs: lengths are placed
longest first, each into the packs that are shortest so far, for all pieces
of a length at once.  The placement says for ranges of ranks within a length
which packs and which offset they take, and pieces find theirs by their rank.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import releases_memory, written
from tripflow.llm.tokens import encoded_batches

SEQUENCE_TOKENS = 1024
#: The id that ends every document.
END_ID = 0
#: Pieces of one length and spread key that a single task numbers.
RANKED_TOGETHER = 2**17


class Placement(NamedTuple):
    """Pieces of one length with ranks from ``rank`` on go to packs from ``sequence`` on, at ``offset``."""

    length: int
    rank: int
    sequence: int
    offset: int


def place_lengths(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Placement]:
    """Place all pieces of a length histogram, the longest first, each in the shortest pack.

    Works on runs of packs with equal content, so its time follows the number
    of distinct lengths and patterns, not the number of pieces.
    """
    placements: list[Placement] = []
    open_packs: list[tuple[int, int, int]] = []  # (tokens used, first sequence, packs)
    sequences = 0
    for length in sorted(histogram, reverse=True):
        left, rank = histogram[length], 0
        while left and open_packs and open_packs[0][0] + length <= capacity:
            used, first, packs = heapq.heappop(open_packs)
            filled = min(left, packs)
            placements.append(Placement(length, rank, first, used))
            if filled < packs:
                heapq.heappush(open_packs, (used, first + filled, packs - filled))
            if used + length < capacity:
                heapq.heappush(open_packs, (used + length, first, filled))
            left, rank = left - filled, rank + filled
        if left:
            # None fits: the new packs take turns, as each is the shortest until it has as many pieces as the others.
            packs = -(-left // (capacity // length))
            first, offset = sequences, 0
            sequences += packs
            while left:
                filled = min(left, packs)
                placements.append(Placement(length, rank, first, offset))
                if filled < packs:
                    heapq.heappush(open_packs, (offset, first + filled, packs - filled))
                left, rank, offset, packs = left - filled, rank + filled, offset + length, filled
            if offset < capacity:
                heapq.heappush(open_packs, (offset, first, packs))
    return placements


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS, keep_tokens: bool = True) -> DataFrame:
    """Tokenise documents, end each with ``END_ID`` and cut them into pieces.

    Returns a row per piece: doc_id, start (tokens of the document before
    it), length, ids_crc32 (checksum of its ids as little-endian 32-bit
    numbers), doc_tokens, and with ``keep_tokens`` the ids.  All pieces of a
    document but the last have ``capacity`` tokens.  A null or empty text
    gives one piece with the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kinds = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

    @releases_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _, ids, offsets in encoded_batches(batches, shared.value):
            # Each text's ids move on by the end ids before them.
            ended = np.full(len(ids) + rows.num_rows, END_ID, np.dtype("<u4"))
            ended[np.arange(len(ids)) + np.repeat(np.arange(rows.num_rows), np.diff(offsets))] = ids
            tokens = np.diff(offsets) + 1
            pieces = -(-tokens // capacity)
            owner = np.repeat(np.arange(rows.num_rows), pieces)
            start = (np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
            length = np.minimum(capacity, tokens[owner] - start)
            first = (np.cumsum(tokens) - tokens)[owner] + start
            stored = memoryview(ended.tobytes())
            sums = [zlib.crc32(stored[4 * a:4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            columns = [rows.column("doc_id").take(pa.array(owner)), pa.array(start), pa.array(length), pa.array(sums, pa.int64()), pa.array(tokens[owner])]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            if keep_tokens:
                columns.append(pa.ListArray.from_arrays(pa.array(np.append(first, len(ended)), pa.int32()), pa.array(ended.astype(np.int32))))
                names.append("tokens")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(cut, kinds + ", tokens array<int>" * keep_tokens)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Give each piece a sequence_id and its offset there.

    ``pieces`` has doc_id, start and length (1 to ``capacity``) and may have
    any other columns but the two results.  Only the length histogram comes
    to the driver.  Pieces are ranked within their length over several tasks,
    so that one very common length does not meet in one of them.
    """
    pieces = written(pieces, "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    if not histogram:
        return pieces.selectExpr("*", "0L AS sequence_id", "0L AS offset")
    placed = place_lengths(histogram, capacity)
    lengths, ranks, sequences, offsets = (np.array(x, np.int64) for x in zip(*sorted(placed)))
    limit = max(histogram.values()) + 1
    if capacity * limit >= 2**62:
        raise ValueError("too many pieces for 64-bit ranks")
    spread = max(256, max(histogram.values()) // RANKED_TOGETHER)

    keyed = pieces.withColumn("_spread", F.pmod(F.xxhash64("doc_id", "start"), F.lit(spread)))
    counts = keyed.groupBy("length", "_spread").agg(F.count("*").alias("_count"))
    before = Window.partitionBy("length").orderBy("_spread").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("length", "_spread", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy("length", "_spread").orderBy("doc_id", "start")
    ranked = (keyed.withColumn("_rank", F.row_number().over(within)).join(bases, ["length", "_spread"])
              .withColumn("_rank", F.col("_rank") + F.col("_base") - 1).drop("_spread", "_base"))

    @releases_memory
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = lengths * limit + ranks
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            at = np.searchsorted(keys, length * limit + rank, side="right") - 1
            kept = [n for n in batch.schema.names if n != "_rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in kept), pa.array(sequences[at] + rank - ranks[at]), pa.array(offsets[at])],
                names=[*kept, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranked.schema if f.name != "_rank")
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
