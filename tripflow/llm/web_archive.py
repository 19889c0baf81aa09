"""WARC archives of web pages, and one ordered index over all their records.

Pages are written as compressed WARC records.  Pages with equal payloads are
stored once, and the others refer to that record.  Reading an archive back
gives a locally sorted run of index entries per file.  The runs are dealt out
by ranges of URL key and capture time, and each range is merged with a tree
of losers, so that the index lists every URL's captures in order.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import shared_folder, written

#: Smaller payloads are stored again, as a reference would save little.
LEAST_SHARED_BYTES = 1000
#: Payload bytes that are written together, unless a single page is larger, and how often one file takes as much.
BUNDLE_BYTES, BUNDLES_PER_ARCHIVE = 4_000_000, 16
#: Bytes of an archive that are unpacked at a time.
WINDOW = 8192
#: Index entries that one task merges.
MERGED_TOGETHER = 200_000
REVISIT_PROFILE = "http://netpreservation.org/warc/1.1/revisit/identical-payload-digest"
#: Ends a record whose own last byte is not zero: an empty gzip member.
EMPTY_MEMBER = zlib.compressobj(1, zlib.DEFLATED, 31).flush()
ENTRY = ("url_key string, captured string, page_id long, url string, record_type string, refers_to long, "
         "payload_bytes long, payload_digest string, file string, position long, size long")


def warc_record(page_id: int, url: str | None, captured: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member; a revisit keeps the HTTP header and not the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {captured}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    lines.append(f"WARC-Payload-Digest: sha1:{digest}")
    if refers_to is None:
        block += payload
    else:
        lines += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n") + packer.flush()


def url_key(url: str | None) -> str:
    """Sort-friendly form of a URL: host labels from the last to the first, then path and query."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host = parts.hostname or ""
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + ("?" + parts.query if parts.query else "")


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Header, block, position and size of every record in an archive of gzip members."""
    view, position = memoryview(content), 0
    while position < len(content):
        # What lies behind a member is copied, so it gets little at a time.
        unpacker, parts, read = zlib.decompressobj(31), [], position
        while not unpacker.eof and read < len(content):
            parts.append(unpacker.decompress(view[read:read + WINDOW]))
            read = min(read + WINDOW, len(content))
        data, size = b"".join(parts), read - position - len(unpacker.unused_data)
        if data:
            head, _, rest = data.partition(b"\r\n\r\n")
            header = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield header, rest[:int(header["Content-Length"])], position, size
        position += size


def archive_entries(path: str, content: bytes) -> list[tuple]:
    """Index entries of one archive, sorted by URL key, capture time and page."""
    entries = []
    for header, block, position, size in read_records(content):
        number = lambda name: int(header[name].rpartition(":")[2][:-1]) if name in header else None
        head, _, payload = block.partition(b"\r\n\r\n")
        if header["WARC-Type"] == "revisit":
            length = int(head.rpartition(b"Content-Length: ")[2])
            digest = base64.b32decode(header["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
        else:
            length, digest = len(payload), hashlib.sha1(payload).hexdigest()
        url = header.get("WARC-Target-URI")
        entries.append((url_key(url), header["WARC-Date"], number("WARC-Record-ID"), url, header["WARC-Type"], number("WARC-Refers-To"), length, digest, path, position, size))
    entries.sort(key=lambda e: e[:3])
    return entries


def merge_runs(runs: list[list]) -> Iterator[tuple[int, int]]:
    """Merge sorted runs of keys; yields (run, position) in order of the keys, ties to earlier runs.

    Each inner node of the tree keeps the loser of its match, so a new key
    plays one match per level on its way up.
    """
    k = len(runs)
    if not k:
        return
    at = [0] * k

    def beats(a: int, b: int) -> bool:
        if at[a] >= len(runs[a]) or at[b] >= len(runs[b]):
            return at[b] >= len(runs[b]) and (at[a] < len(runs[a]) or a < b)
        x, y = runs[a][at[a]], runs[b][at[b]]
        return x < y or (x == y and a < b)

    losers, winners = [0] * k, [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1]
    while at[winner] < len(runs[winner]):
        yield winner, at[winner]
        at[winner] += 1
        node = (winner + k) // 2
        while node:
            if beats(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write a WARC record per page into gzip archives below ``folder``.

    ``pages`` has page_id, url and html, and may have ``captured``, a
    timestamp; without one a capture counts as made at the epoch.  A null
    html is an empty payload.  Of equal payloads from a minimum size on, the
    page with the largest id keeps the payload.  Other columns are left out.
    """
    captured = F.coalesce(F.date_format("captured", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("1970-01-01T00:00:00Z")) if "captured" in pages.columns else F.lit("1970-01-01T00:00:00Z")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"), captured.alias("captured"))
    marks = pages.select("page_id", F.sha1("payload").alias("digest"), F.xxhash64("payload").alias("mark"), F.octet_length("payload").alias("bytes"))
    marks = written(marks, "payload-digests")
    same = ["digest", "mark", "bytes"]
    kept = marks.where(F.col("bytes") >= LEAST_SHARED_BYTES).groupBy(*same).agg(F.max("page_id").alias("refers_to"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = marks.join(written(kept, "shared-payloads"), same).where("page_id != refers_to").select("page_id", "refers_to").distinct()

    def bundle(records: list[bytes]) -> pa.RecordBatch:
        # The text writer ends each row with a zero byte, which is the last record's own.
        joined = b"".join(records if records[-1][-1] == 0 else [*records, EMPTY_MEMBER])
        return pa.RecordBatch.from_arrays([pa.array([joined[:-1]], pa.binary())], names=["records"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, held = [], 0
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                records.append(warc_record(row["page_id"], row["url"], row["captured"], row["payload"], row["refers_to"]))
                held += len(row["payload"])
                if held >= BUNDLE_BYTES:
                    yield bundle(records)
                    records, held = [], 0
        if records:
            yield bundle(records)

    (pages.join(revisits, "page_id", "left").mapInArrow(pack, "records binary").select(F.col("records").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", BUNDLES_PER_ARCHIVE).text(folder))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all archives below ``folder`` and return their records in global order.

    Ordered by url_key, captured and page_id over all partitions, so the rows of one URL are its history.
    A record without a URL has an empty key; a folder without archives gives no rows.
    """
    def sorted_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split() for c in ENTRY.split(", "))])
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                entries = archive_entries(path, content.as_py())
                yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in entries], f.type) for i, f in enumerate(schema)], schema=schema)

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        table = pa.Table.from_batches(held).combine_chunks()
        keys = list(zip(*(table.column(c).to_pylist() for c in ("url_key", "captured", "page_id"))))
        files = table.column("file").to_pylist()
        cuts = [0, *(i for i in range(1, len(keys)) if files[i] != files[i - 1] or keys[i] < keys[i - 1]), len(keys)]
        order = [cuts[run] + i for run, i in merge_runs([keys[a:b] for a, b in zip(cuts, cuts[1:])])]
        yield from table.take(pa.array(order, pa.int64())).to_batches()

    archives = spark.read.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary").load(folder)
    runs = written(archives.select("path", "content").mapInArrow(sorted_run, ENTRY), "index-runs")
    ranges = max(1, -(-runs.count() // MERGED_TOGETHER), spark.sparkContext.defaultParallelism)
    return runs.repartitionByRange(ranges, "url_key", "captured", "page_id").mapInArrow(merged, ENTRY)


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write pages to new archives in the shared folder and return the index read from them."""
    folder = shared_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return index_archives(pages.sparkSession, folder)
