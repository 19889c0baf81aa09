"""Byte-level BPE encoding and decoding over a rank array per word.

A text is cut into words by the usual byte-level pattern (contractions,
letters, digits and other signs, each with one space before it, and white
space).  A word is encoded with an array of its parts and an array of the
ranks of adjacent parts: find the smallest rank, delete that boundary,
refresh the two neighbouring ranks, and repeat until no pair has a rank.
Words of a batch go through these steps side by side in numpy, and every
distinct word is encoded once per worker while it stays in the worker's memo.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.llm.storage import releases_memory, text_chunks
from tripflow.llm.words import SPACE, byte_keys, byte_widths, character_kinds

NO_RANK = np.int32(2**31 - 1)
CONTRACTIONS = ["s", "t", "m", "d", "re", "ve", "ll"]
#: Longer words are merged with a heap, whose time does not grow with the square of the length.
SHORT_WORD = 64
#: A worker forgets its encoded words when it holds this many.
MEMO_WORDS = 400_000


def read_vocabulary(path: str) -> str:
    """The text of a tokenizer definition (JSON), to be sent to the workers."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(hidden)}}


class BytePairCodec:
    """Encoder and decoder for one byte-level BPE vocabulary.

    Supports what byte-level definitions use: merges, no normalizer, no
    prefix space, and added tokens that match their plain text anywhere.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary, letters = spec["model"]["vocab"], _byte_letters()
        added = {x["content"]: x["id"] for x in spec.get("added_tokens", [])}
        names = sorted({**{i: t for t, i in vocabulary.items()}, **{i: t for t, i in added.items()}}.items())
        self.token_bytes = [b""] * (names[-1][0] + 1)
        for i, name in names:
            plain = name not in added and all(c in letters for c in name)
            self.token_bytes[i] = bytes(letters[c] for c in name) if plain else name.encode()
        self.decimals = [str(i) for i in range(len(self.token_bytes))]
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.pair_ranks = pairs[order], order.astype(np.int32)
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int32)
        self.byte_ids = np.zeros(256, np.int32)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        firsts = np.repeat(self.byte_ids, 256), np.tile(self.byte_ids, 256)
        self.byte_pair_ranks = self._ranks(*firsts).reshape(256, 256)
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[int, int] = {}
        self.starts, self.counts = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.pool, self.pool_size = np.zeros(4096, np.int32), 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of token ids; NO_RANK where the pair does not merge."""
        wanted = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[at] == wanted) & (left >= 0) & (right >= 0), self.pair_ranks[at], NO_RANK)

    def _merge_short(self, words: list[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of words of at most ``width`` bytes, one row each, and their numbers."""
        raw = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8).reshape(-1, width)
        size = np.array([len(w) for w in words])
        columns = np.arange(width)
        parts = np.where(columns < size[:, None], self.byte_ids[raw], -1)
        parts = np.concatenate([parts, np.full((len(words), 2), -1, np.int32)], axis=1).astype(np.int32)
        ranks = np.where(columns[1:] < size[:, None], self.byte_pair_ranks[raw[:, :-1], raw[:, 1:]], NO_RANK)
        ranks = np.concatenate([ranks, np.full((len(words), 2), NO_RANK, np.int32)], axis=1).astype(np.int32)
        out, active = parts.copy(), np.arange(len(words))
        while len(active):
            rows = np.arange(len(active))
            at = ranks.argmin(axis=1)
            least = ranks[rows, at]
            done = least == NO_RANK
            if done.any():
                out[active[done]] = parts[done]
                keep = ~done
                active, parts, ranks, at, least = active[keep], parts[keep], ranks[keep], at[keep], least[keep]
                rows = np.arange(len(active))
                if not len(active):
                    break
            size[active] -= 1
            wide = np.arange(parts.shape[1] - 1)
            parts[:, :-1] = np.take_along_axis(parts, wide + (wide > at[:, None]), axis=1)
            parts[rows, at] = self.merged[least]
            wide = np.arange(ranks.shape[1] - 1)
            ranks[:, :-1] = np.take_along_axis(ranks, wide + (wide >= at[:, None]), axis=1)
            ranks[rows, at] = self._ranks(parts[rows, at], parts[rows, at + 1])
            inner = at > 0
            r, a = rows[inner], at[inner]
            ranks[r, a - 1] = self._ranks(parts[r, a - 1], parts[r, a])
        return out, size

    def _merge_long(self, word: bytes) -> list[int]:
        """The same merges for one long word, with a heap of ranks and linked parts."""
        parts = self.byte_ids[np.frombuffer(word, np.uint8)].tolist()
        after, before = [*range(1, len(parts)), -1], list(range(-1, len(parts) - 1))
        rank_of = self._rank_table()
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (r := rank_of.get((a << 32) | b)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = int(self.merged[rank]), -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for left, right in ((before[i], i), (i, after[i])):
                if left >= 0 and right >= 0 and (r := rank_of.get((parts[left] << 32) | parts[right])) is not None:
                    heapq.heappush(heap, (r, left, parts[left], parts[right]))
        return [p for p in parts if p >= 0]

    def _rank_table(self) -> dict[int, int]:
        if not hasattr(self, "_table"):
            self._table = dict(zip(self.pairs.tolist(), self.pair_ranks.tolist()))
        return self._table

    def _learn(self, keys: list[int], words: list[bytes]) -> None:
        """Encode words that the memo lacks and add them to it."""
        need = len(self.memo) + len(keys)
        if need > len(self.starts):
            self.starts, self.counts = np.resize(self.starts, 2 * need), np.resize(self.counts, 2 * need)
        sizes = np.array([len(w) for w in words])
        least = 0
        for width in (4, 8, 16, 32, SHORT_WORD):
            group = np.flatnonzero((sizes > least) & (sizes <= width))
            least = width
            if len(group):
                ids, counts = self._merge_short([words[i] for i in group], width)
                self._store([keys[i] for i in group], ids[np.arange(ids.shape[1]) < counts[:, None]], counts)
        for i in np.flatnonzero(sizes > SHORT_WORD):
            ids = self._merge_long(words[i])
            self._store([keys[i]], np.array(ids, np.int32), np.array([len(ids)]))

    def _store(self, keys: list[int], ids: np.ndarray, counts: np.ndarray) -> None:
        end = self.pool_size + len(ids)
        if end > len(self.pool):
            self.pool = np.resize(self.pool, 2 * end)
        self.pool[self.pool_size:end] = ids
        slot = len(self.memo)
        self.starts[slot:slot + len(keys)] = self.pool_size + np.cumsum(counts) - counts
        self.counts[slot:slot + len(keys)] = counts
        self.pool_size = end
        self.memo.update(zip(keys, range(slot, slot + len(keys))))

    def _word_starts(self, points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Positions at which the words of the joined texts start."""
        kinds = character_kinds()[points]
        new_text = np.zeros(len(points) + 1, bool)
        new_text[text_starts] = True
        starts = np.ones(len(points) + 1, bool)
        np.not_equal(kinds[1:], kinds[:-1], out=starts[1:-1])
        starts |= new_text
        # The last white space before a word is a piece of its own, and a plain space belongs to the word.
        word = np.flatnonzero(starts[:-1] & (kinds != SPACE) & ~new_text[:-1])
        word = word[kinds[word - 1] == SPACE]
        starts[word - 1] = True
        starts[word[points[word - 1] == 0x20]] = False
        # A contraction is cut off where an apostrophe starts a word.
        quotes = np.flatnonzero((points == 0x27) & starts[:-1])
        for ending in CONTRACTIONS:
            fits = quotes[quotes + len(ending) < len(points)]
            for k, letter in enumerate(ending, 1):
                fits = fits[(points[fits + k] == ord(letter)) & ~new_text[fits + k]]
            starts[fits + 1] = False
            starts[fits + len(ending) + 1] = True
        return np.flatnonzero(starts[:-1])

    def _encode_plain(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = "".join(texts)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        if not joined:
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text_ends = np.cumsum(lengths)
        starts = self._word_starts(points, (text_ends - lengths)[lengths > 0])
        words_before = np.searchsorted(starts, text_ends)
        raw = joined.encode()
        if len(raw) > len(points):
            widths = byte_widths(points)
            starts = (np.cumsum(widths, dtype=np.int64) - widths)[starts]
        ends = np.append(starts[1:], len(raw))
        keys = byte_keys()(np.frombuffer(raw, np.uint8), starts, ends)
        distinct, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.memo) + len(distinct) > max(MEMO_WORDS, len(distinct)):
            self._forget()
        known, named = self.memo, distinct.tolist()
        missing = [i for i, key in enumerate(named) if key not in known]
        if missing:
            a, b = starts[first[missing]].tolist(), ends[first[missing]].tolist()
            self._learn([named[i] for i in missing], [raw[x:y] for x, y in zip(a, b)])
        slots = np.fromiter(map(known.__getitem__, named), np.int64, len(named))[inverse]
        counts = self.counts[slots]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.pool[np.repeat(self.starts[slots] - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], words_before])]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the offsets at which each text's ids start."""
        plain, slices = [], []
        for text in texts:
            cut = self.added_pattern.split(text) if self.added_pattern and any(a in text for a in self.added) else [text]
            slices.append((len(plain), len(cut)))
            plain += cut
        if len(plain) == len(texts):
            return self._encode_plain(texts)
        ids, offsets = self._encode_plain([p if i % 2 == 0 else "" for first, n in slices for i, p in enumerate(plain[first:first + n])])
        parts, ends = [], [0]
        for first, n in slices:
            own = [ids[offsets[first + i]:offsets[first + i + 1]] if i % 2 == 0 else np.array([self.added[plain[first + i]]], np.int32) for i in range(n)]
            parts += own
            ends.append(ends[-1] + sum(map(len, own)))
        return np.concatenate(parts), np.array(ends)

    def decode_bytes(self, ids: list[int]) -> bytes:
        known = self.token_bytes
        return b"".join([known[i] for i in ids])

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that are not UTF-8 become replacement characters."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(definition: str) -> BytePairCodec:
    """The codec of a definition, built once per process."""
    return BytePairCodec(definition)


def encoded_batches(batches: Iterator[pa.RecordBatch], definition: str, column: str = "text"):
    """Yield (batch rows, texts' first row, codec, ids, offsets) for chunks of whole texts."""
    coder = codec(definition)
    for batch in batches:
        texts = [t or "" for t in batch.column(column).to_pylist()]
        for start, end in text_chunks(texts):
            ids, offsets = coder.encode(texts[start:end])
            yield batch.slice(start, end - start), coder, ids, offsets


def encode_documents(docs: DataFrame, vocabulary: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text and decode it again: (id, tokens array, decoded text).

    ``vocabulary`` is the content of a tokenizer definition.  A null text
    counts as empty and gives no tokens.  Repeated rows give repeated rows,
    other columns are left out, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @releases_memory
    def encode(batches):
        for rows, coder, ids, offsets in encoded_batches(batches, shared.value):
            yield pa.RecordBatch.from_arrays([
                rows.column("id"),
                pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())),
                pa.array([coder.decode(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:])], pa.string()),
            ], names=["id", "tokens", "decoded"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
            .mapInArrow(encode, f"id {kind}, tokens array<int>, decoded string")
            .withColumnRenamed("id", id_column))


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document, its number of tokens and digests of its ids and of the decoded text.

    Digests are taken where the text is encoded, so the tokens never leave
    the worker.  Edge cases are those of :func:`encode_documents`.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @releases_memory
    def digest(batches):
        for rows, coder, ids, offsets in encoded_batches(batches, shared.value):
            names, listed, bounds = coder.decimals, ids.tolist(), offsets.tolist()
            spans = [listed[a:b] for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"),
                pa.array(np.diff(offsets), pa.int64()),
                pa.array([hashlib.sha256(",".join([names[i] for i in s]).encode()).hexdigest() for s in spans], pa.string()),
                pa.array([hashlib.sha256(coder.decode(s).encode()).hexdigest() for s in spans], pa.string()),
            ], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
