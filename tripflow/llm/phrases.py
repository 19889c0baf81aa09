"""Phrases whose words occur together more often than apart, per language.

Phrases are counted one length after the other.  A phrase can only be frequent
if the two phrases within it, one word shorter, are; a bitmap of fixed size tells
which those may be, so rare phrases hardly reach the shuffle.

Each task counts in quotient filters.  A phrase is the sequence of its words' 64-bit
ids.  An invertible mixing turns it into an evenly spread number and the ids after
the first.  The number's leading bits are the quotient, of which only the number
of holders is stored, and all the rest, the remainder, is stored in full, so no
two phrases are confused.  The filters are sorted, and those of the same range of
numbers are merged by adding equal phrases up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import release_memory, releases_memory, text_chunks, written
from tripflow.llm.words import byte_keys

WORD, BLANK, BREAK = range(3)
BLANKS = b" \t"
BREAKS = b".,;:!?\n\x0b\x0c\r"
#: Phrases that a task holds before it passes its filters on.
HELD = 2**21
#: Phrases in the filters that are merged together, about.
MERGED = 2**20
#: Bits that number the marks of the bitmap of frequent phrases: 16 MB.
MARK_BITS = 27
MIX = 0x9E3779B97F4A7C15
UNMIX = pow(MIX, -1, 2**64)
FILTER = ("lang string, range long, held long, width int, holders binary, remainders binary, later_words binary, counts binary, large_counts binary")


@lru_cache(maxsize=1)
def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    """Each byte in lower case, and its kind. Bytes of letters beyond ASCII stay as they are."""
    lower, kinds = np.arange(256, dtype=np.uint8), np.full(256, WORD, np.uint8)
    lower[65:91] += 32
    kinds[list(BLANKS)], kinds[list(BREAKS)] = BLANK, BREAK
    return lower, kinds


def _words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Words of some texts: id, number of the piece, and bytes [start, end) of the texts' bytes."""
    lower, kinds = _byte_tables()
    raw = lower[np.frombuffer(("\n".join(texts) + "\n").encode(), np.uint8)]
    kind = kinds[raw]
    inside = np.zeros(len(raw) + 1, bool)
    np.equal(kind, WORD, out=inside[1:])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    return byte_keys()(raw, starts, ends), np.searchsorted(np.flatnonzero(kind == BREAK), starts), starts, ends, raw.tobytes()


def _texts_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[str]]]:
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text)
        for lang, own in texts.items():
            yield from ((lang, own[a:b]) for a, b in text_chunks(own, 4_000_000))


def _word_counts(lang: str, texts: list[str]) -> pa.RecordBatch:
    ids, _, starts, ends, raw = _words(texts)
    found, first, counts = np.unique(ids, return_index=True, return_counts=True)
    words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
    return pa.RecordBatch.from_arrays([
        pa.repeat(lang, len(found) + 1), pa.concat_arrays([pa.array(found.view(np.int64)), pa.nulls(1, pa.int64())]),
        pa.array([*words, None], pa.binary()).cast(pa.string()), pa.array(np.append(counts, len(ids)))], ["lang", "w1", "word", "n"])


@releases_memory
def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the words of each language; a row without a word has the number of all."""
    for lang, texts in _texts_by_language(batches):
        yield _word_counts(lang, texts)


def mix(phrases: np.ndarray) -> np.ndarray:
    """Number of each phrase (a row of word ids); with the later ids it tells the first one."""
    number = np.zeros(len(phrases), np.uint64)
    for column in phrases.T[::-1]:
        number = (number ^ (number >> np.uint64(29))) * np.uint64(MIX) + column
    number ^= number >> np.uint64(32)
    number *= np.uint64(MIX)
    return number ^ (number >> np.uint64(32))


def unmix(number: np.ndarray, later: np.ndarray) -> np.ndarray:
    """First word id of each phrase from its number and its later ids."""
    number = (number ^ (number >> np.uint64(32))) * np.uint64(UNMIX)
    number ^= number >> np.uint64(32)
    rest = np.zeros(len(number), np.uint64)
    for column in later.T[::-1]:
        rest = (rest ^ (rest >> np.uint64(29))) * np.uint64(MIX) + column
    return number - (rest ^ (rest >> np.uint64(29))) * np.uint64(MIX)


def add_up(number: np.ndarray, later: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort phrases by number and add the counts of equal ones; sorted runs in the input make it faster."""
    order = np.argsort(number, kind="stable")
    follows = number[order][1:] == number[order][:-1]
    if (later[order[1:][follows]] != later[order[:-1][follows]]).any():
        order = np.lexsort((*later.T, number))
    number, later, counts = number[order], later[order], counts[order]
    follows = (number[1:] == number[:-1]) & (later[1:] == later[:-1]).all(axis=1)
    starts = np.flatnonzero(np.append(True, ~follows)[:len(number)])
    return number[starts], later[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def pack_filter(number: np.ndarray, later: np.ndarray, counts: np.ndarray, range_bits: int) -> dict:
    """Quotient filter of sorted phrases that share the first ``range_bits`` bits of their number."""
    quotient_bits = max(int(len(number)).bit_length() - 1, 0)
    rest_bits = 64 - range_bits - quotient_bits
    quotients = (number >> np.uint64(rest_bits)) & np.uint64(2**quotient_bits - 1) if rest_bits < 64 else np.zeros(len(number), np.uint64)
    width = -(-rest_bits // 8)
    remainders = number & np.uint64(2**rest_bits - 1)
    return {
        "held": len(number), "width": width,
        "holders": np.bincount(quotients.astype(np.int64), minlength=2**quotient_bits).astype(np.uint16 if len(number) < 2**16 else np.uint32).tobytes(),
        "remainders": remainders.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes(),
        "later_words": later.tobytes(), "counts": np.minimum(counts, 255).astype(np.uint8).tobytes(), "large_counts": counts[counts >= 255].tobytes(),
    }


def unpack_filter(row: dict, range_bits: int, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of a quotient filter: number, later word ids and count."""
    held, width = row["held"], row["width"]
    quotient_bits = max(int(held).bit_length() - 1, 0)
    rest_bits = 64 - range_bits - quotient_bits
    rest = np.zeros((held, 8), np.uint8)
    rest[:, :width] = np.frombuffer(row["remainders"], np.uint8).reshape(held, width)
    number = rest.view("<u8")[:, 0].astype(np.uint64)
    holders = np.frombuffer(row["holders"], np.uint16 if held < 2**16 else np.uint32)
    if rest_bits < 64:
        number |= np.repeat(np.arange(len(holders), dtype=np.uint64), holders) << np.uint64(rest_bits)
    if range_bits:
        number |= np.uint64(row["range"] << (64 - range_bits))
    counts = np.frombuffer(row["counts"], np.uint8).astype(np.int64)
    counts[counts == 255] = np.frombuffer(row["large_counts"], np.int64)
    return number, np.frombuffer(row["later_words"], np.uint64).reshape(held, words - 1), counts


def _marked(numbers: np.ndarray, marks: np.ndarray) -> np.ndarray:
    places = numbers >> np.uint64(64 - MARK_BITS)
    return (marks[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _phrase_filters(length: int, marks: np.ndarray, range_bits: int):
    """Task function: quotient filters of the phrases of ``length`` words whose inner phrases are marked."""

    def packed(lang: str, parts: list[np.ndarray]) -> pa.RecordBatch:
        phrases = np.concatenate(parts)
        parts.clear()
        number, later, counts = add_up(mix(phrases), phrases[:, 1:], np.ones(len(phrases), np.int64))
        del phrases
        ranges = number >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(number), np.uint64)
        cuts = np.flatnonzero(np.diff(ranges, prepend=ranges[:1] + np.uint64(1)))
        rows = [{"lang": lang, "range": int(ranges[a]), **pack_filter(number[a:b], later[a:b], counts[a:b], range_bits)}
                for a, b in zip(cuts, np.append(cuts[1:], len(number)))]
        return pa.RecordBatch.from_pylist(rows, pa.schema([
            ("lang", pa.string()), ("range", pa.int64()), ("held", pa.int64()), ("width", pa.int32()),
            *((name, pa.binary()) for name in ("holders", "remainders", "later_words", "counts", "large_counts"))]))

    def phrases_of(texts: list[str]) -> np.ndarray:
        ids, pieces, *_ = _words(texts)
        if len(ids) < length:
            return np.zeros((0, length), np.uint64)
        inner = np.lib.stride_tricks.sliding_window_view(ids, length - 1)
        good = (pieces[length - 2:] == pieces[:len(inner)]) & _marked(inner[:, 0] if length == 2 else mix(inner), marks)
        starts = np.flatnonzero(good[:-1] & good[1:] & (pieces[length - 1:] == pieces[:len(inner) - 1]))
        return ids[starts[:, None] + np.arange(length)]

    @releases_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        waiting = 0
        for lang, texts in _texts_by_language(batches):
            found = phrases_of(texts)
            waiting += len(found)
            held.setdefault(lang, []).append(found)
            del found
            if waiting >= HELD:
                while held:
                    yield packed(*held.popitem())
                release_memory()
                waiting = 0
        while held:
            yield packed(*held.popitem())

    return run


def _merge_filters(length: int, range_bits: int, least: int):
    """Group function: add up the filters of one range and give the phrases found ``least`` times or more."""

    def run(table: pa.Table) -> pa.Table:
        parts = [unpack_filter(row, range_bits, length) for row in table.to_pylist()]
        number, later, counts = add_up(*(np.concatenate(column) for column in zip(*parts)))
        often = counts >= least
        number, later, counts = number[often], later[often], counts[often]
        words = {f"w{i + 1}": np.ascontiguousarray(w).view(np.int64) for i, w in enumerate([unmix(number, later), *later.T])}
        return pa.table({"lang": pa.repeat(table["lang"][0], len(number)), **words,
                         "n": counts, "mark": (number >> np.uint64(64 - MARK_BITS)).astype(np.int64)})

    return run


def _marks(phrases: DataFrame) -> np.ndarray:
    """Bitmap of the column ``mark``: 16 MB at most, whatever the number of phrases."""
    marks = np.zeros(2**(MARK_BITS - 3), np.uint8)
    parts = phrases.groupBy(F.expr("mark div 32768").alias("part")).agg(F.bitmap_construct_agg(F.expr("mark % 32768")).alias("bits"))
    for part, bits in parts.toLocalIterator():
        marks[part * 4096:(part + 1) * 4096] = np.frombuffer(bits, np.uint8)
    return marks


def count_phrases(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[DataFrame]]:
    """Number of words per language, and a table for each length of the phrases found ``least`` times or more.

    The tables have lang, the word ids w1, w2 ... and n; the first one also has word.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = docs.mapInArrow(_count_words, "lang string, w1 long, word string, n long")
    counted = written(counted.groupBy("lang", "w1").agg(F.min("word").alias("word"), F.sum("n").alias("n")).where(f"w1 IS NULL OR n >= {least}"), "words")
    totals = counted.where("w1 IS NULL").select("lang", "n")
    tables = [counted.where("w1 IS NOT NULL")]
    words = totals.agg(F.sum("n")).first()[0] or 0
    range_bits = max(words // MERGED, 1).bit_length() - 1
    marks = _marks(tables[0].withColumn("mark", F.expr(f"shiftrightunsigned(w1, {64 - MARK_BITS})")))
    for length in range(2, longest + 1):
        filters = docs.mapInArrow(_phrase_filters(length, marks, range_bits), FILTER)
        ids = ", ".join(f"w{i + 1} long" for i in range(length))
        merged = filters.groupBy("lang", "range").applyInArrow(_merge_filters(length, range_bits, least), f"lang string, {ids}, n long, mark long")
        tables.append(written(merged, f"phrases-{length}"))
        if length < longest:
            marks = _marks(tables[-1])
    return totals, [t.drop("mark") for t in tables]


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, most: int = 2000) -> DataFrame:
    """The phrases of 2 to ``longest`` words that stick together most, for each language.

    ``docs`` needs text and lang.  Words are what blanks separate, A to Z in lower
    case, and phrases don't reach over ``.,;:!?`` or line ends.  A phrase counts if it
    occurs at least ``least`` times.  Its score is the lowest of its cuts in two:
    1,000,000 times the square of its count (a), divided by the counts of both parts
    (l and r), rounded down.  A phrase is left out if a longer one that holds it
    occurs at least ``covered`` percent as often.  Each language's ``most`` best ones
    are returned, with ties in order of a and then of the phrase, next to n, the
    number of all the language's words.

    A null text counts as empty and a null lang as ``und``.  Repeated rows count each
    time; other columns don't matter, and an empty table has no phrases.
    """
    totals, tables = count_phrases(docs, longest, least)
    key = lambda first, count: [F.col(f"w{first + i}").alias(f"w{i + 1}") for i in range(count)]
    found = []
    for length in range(2, longest + 1):
        names = [f"w{i + 1}" for i in range(length)]
        phrases = tables[length - 1].withColumnRenamed("n", "a")
        for cut in range(1, length):
            for side, first, size in (("l", 0, cut), ("r", cut, length - cut)):
                part = tables[size - 1].select("lang", *(F.col(f"w{i + 1}").alias(f"w{first + i + 1}") for i in range(size)), F.col("n").alias(f"{side}{cut}"))
                phrases = phrases.join(part, ["lang", *(f"w{first + i + 1}" for i in range(size))])
        for name in names:
            phrases = phrases.join(tables[0].select("lang", F.col("w1").alias(name), F.col("word").alias(f"text_{name}")), ["lang", name])
        # Products may need more than 64 bits.
        big = lambda c: f"CAST({c} AS DECIMAL(19, 0))"
        cuts = [f"struct(-(1000000 * ({big('a')} * {big('a')}) div ({big(f'l{k}')} * {big(f'r{k}')})) AS below, {-k} AS cut, l{k} AS l, r{k} AS r)" for k in range(1, length)]
        phrases = phrases.withColumn("cut", F.expr(f"array_max(array({', '.join(cuts)}))"))
        longer = [tables[size - 1].select("lang", *key(first + 1, length), F.col("n").alias("longer"))
                  for size in range(length + 1, longest + 1) for first in range(size - length + 1)]
        if longer:
            held = reduce(DataFrame.union, longer).groupBy("lang", *names).agg(F.max("longer").alias("longer"))
            phrases = phrases.join(held, ["lang", *names], "left").where(f"longer IS NULL OR 100 * longer < {covered} * a")
        found.append(phrases.select("lang", F.concat_ws(" ", *(f"text_{n}" for n in names)).alias("phrase"), "a", "cut.l", "cut.r", F.expr("-cut.below").alias("score")))
    # The best of each language are among the best of its parts, so no task sorts a whole language.
    best = reduce(DataFrame.union, found).withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    for keys in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(f"rank <= {most}")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
