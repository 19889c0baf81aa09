"""Intermediate tables in the shared working folder, and batches of texts."""

from __future__ import annotations

import ctypes
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import work_dir


#: Files of a table whose number of rows is known beforehand: one for so many rows, but not fewer than these.
ROWS_PER_FILE, FEWEST_FILES = 250_000, 8
#: The folder of every table that ``written`` made in this process and that is still in use.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_folder(spark, label: str) -> str:
    """A new path below the folder that the cluster shares; nothing is made yet."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written(frame: DataFrame, label: str, most_rows: int | None = None) -> DataFrame:
    """Write a frame to the shared folder as Parquet and read it back.

    Cuts the lineage, so that later steps and lost executors read the files
    instead of computing the frame again.  With ``most_rows``, a bound on the
    rows of a narrow frame, a small one takes few tasks and files.
    """
    if most_rows is not None:
        frame = frame.coalesce(max(FEWEST_FILES, most_rows // ROWS_PER_FILE))
    path = shared_folder(frame.sparkSession, label)
    frame.write.parquet(path)
    table = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _folders[table] = path
    return table


def discard(*tables: DataFrame | None) -> None:
    """Delete tables that ``written`` returned and that nothing reads any more; other frames are left alone."""
    for table in tables:
        path = None if table is None else _folders.pop(table, None)
        if path:
            context = table.sparkSession.sparkContext
            folder = context._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def text_chunks(texts: list[str], most_chars: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Ranges [start, end) of whole texts with about ``most_chars`` characters each.

    A single longer text forms a range of its own, so memory follows the
    longest text and not the batch.
    """
    start, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > most_chars:
            yield start, i
            start, held = i, 0
        held += len(text)
    if start < len(texts):
        yield start, len(texts)


def keeps_columns(*needed: str, adds: Sequence[str] = ()) -> Callable:
    """Let an operator on documents see only columns that it knows; any others come back as they were.

    The others get neutral names while it runs, so no name of theirs can clash
    with one that the operator uses.  The columns that it ``adds`` come last and
    replace earlier ones of these names.
    """
    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            names = {c if c in needed else f"other_column_{i}": c for i, c in enumerate(docs.columns)}
            result = operator(docs.toDF(*names), *args, **options)
            return result.select(*(F.col(own).alias(c) for own, c in names.items() if c not in adds), *adds)
        return run
    return decorate


def release_memory() -> None:
    """Return memory that is no longer used to the system: Spark keeps its Python processes for later tasks."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def releases_memory(task: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Return a task's memory to the system at its end, when none of its variables hold any more."""
    @wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()
    return run
