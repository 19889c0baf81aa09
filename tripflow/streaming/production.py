"""A table in hash buckets of its key, of which a merge replaces only some.

Every write goes to a new folder under ``data``.  A small file under
``versions`` then names the folder that holds each bucket, and readers follow
the newest version that Spark has committed.  A merge that stops before this
last step leaves the table as it was, so it can simply run again.

Rewriting a large table for every batch would cost far more than the batch
itself.  Such a table keeps batches as they are beside its buckets, readers
merge them in, and a later merge takes several of them at once.

Folders that no version needs any more are kept, as readers may still use
them.  ``superseded_folders`` lists them for a clean-up job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.operators.versions import pick_per_key
from tripflow.session import path_exists

BUCKET_COL = "bucket"

# Hash buckets of a production table; size them so that one bucket holds
# roughly a gigabyte (a 10 TB table wants about ten thousand).
DEFAULT_BUCKETS = 64

# A table up to this size is merged with every batch: that costs less than reading many small files.
SMALL_TABLE_BYTES = 16 * 2**20
# Batches that wait beside the buckets of a larger table; the next one is merged together with them.
MOST_WAITING = 8

_VERSION_SCHEMA = "buckets int, folders map<string,string>, waiting array<string>"


def key_bucket(key: str, buckets: int) -> Column:
    """The bucket of a key: a stable hash of it modulo the bucket count."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder on any file system Spark can reach; none if it doesn't exist."""
    if not path_exists(spark, path):
        return []
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(folder)]


def _committed_versions(spark: SparkSession, path: str) -> list[int]:
    numbers = sorted(int(name) for name in _names(spark, f"{path}/versions") if name.isdigit())
    return [n for n in numbers if path_exists(spark, f"{path}/versions/{n}/_SUCCESS")]


def _published(spark: SparkSession, path: str) -> tuple[int, dict[int, str], list[str]]:
    """Bucket count, the folder of each bucket that has rows, and the waiting batches, as last published."""
    newest = _committed_versions(spark, path)[-1]
    row = spark.read.schema(_VERSION_SCHEMA).json(f"{path}/versions/{newest}").first()
    return row["buckets"], {int(b): folder for b, folder in (row["folders"] or {}).items()}, row["waiting"] or []


def _new_name(spark: SparkSession) -> str:
    return spark.range(1).select(F.expr("uuid()")).first()[0]


def write_buckets(df: DataFrame, path: str, key: str, buckets: int, version: str | None = None) -> dict[int, str]:
    """Write rows into a new folder by key bucket; returns the folder of each bucket written.

    Nothing changes for readers until ``publish``.  Adaptive execution
    gathers small buckets in one task and splits large ones.  With ``version``
    only the row with the greatest version of each key is written; it is chosen
    within the buckets, so that the rows are shuffled once for both.
    """
    spark = df.sparkSession
    name = _new_name(spark)
    placed = df.withColumn(BUCKET_COL, key_bucket(key, buckets))
    if version is None:
        placed = placed.hint("rebalance", BUCKET_COL)
    else:
        placed = pick_per_key(placed.repartition(BUCKET_COL), [BUCKET_COL, key], [version])
    placed.write.partitionBy(BUCKET_COL).parquet(f"{path}/data/{name}")
    prefix = f"{BUCKET_COL}="
    return {int(x.removeprefix(prefix)): name for x in _names(spark, f"{path}/data/{name}") if x.startswith(prefix)}


def publish(spark: SparkSession, path: str, buckets: int, written: dict[int, str], waiting: list[str] | None = None) -> None:
    """Make the written buckets part of the table, all at once; other buckets stay.

    ``waiting`` replaces the list of waiting batches; without it, they stay too.
    """
    tried = [int(name) for name in _names(spark, f"{path}/versions") if name.isdigit()]
    _, folders, former = _published(spark, path) if _committed_versions(spark, path) else (buckets, {}, [])
    row = (buckets, {str(b): folder for b, folder in {**folders, **written}.items()}, former if waiting is None else waiting)
    spark.createDataFrame([row], _VERSION_SCHEMA).coalesce(1).write.json(f"{path}/versions/{max(tried, default=0) + 1}")


def waiting_batches(spark: SparkSession, path: str) -> list[str]:
    """Names of the batches that are part of the table but not yet merged into its buckets."""
    return _published(spark, path)[2]


def write_waiting(batch: DataFrame, path: str) -> str:
    """Write a batch beside the buckets, without a shuffle; returns its name for ``publish``."""
    name = _new_name(batch.sparkSession)
    batch.write.parquet(f"{path}/waiting/{name}")
    return name


def read_waiting(spark: SparkSession, path: str, schema: T.StructType, names: list[str]) -> DataFrame:
    """The rows of waiting batches."""
    paths = [f"{path}/waiting/{name}" for name in names]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_is_due(spark: SparkSession, path: str, waiting: list[str], batch_dir: str | None = None) -> bool:
    """Whether a batch is merged into the buckets now: the table is small, or enough batches wait.

    ``waiting`` names the batches that wait (see ``waiting_batches``).  ``batch_dir`` is the folder that holds the batch, if any; its size counts too.
    """
    if len(waiting) >= MOST_WAITING:
        return True
    size = 0
    for name in (f"{path}/data", f"{path}/waiting", batch_dir):
        if name and path_exists(spark, name):
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            size += folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    return size <= SMALL_TABLE_BYTES


def read_buckets(spark: SparkSession, path: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
    """The buckets of a table as last published, or only some of them (the others are not read).

    Waiting batches are not merged in; see ``read_waiting``.
    """
    folders = _published(spark, path)[1]
    paths = [f"{path}/data/{folder}/{BUCKET_COL}={b}" for b, folder in folders.items() if buckets is None or b in buckets]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders of buckets and waiting batches that the published table no longer uses.

    They include those of a merge in progress, so list them between runs.
    """
    _, folders, waiting = _published(spark, path)
    used = {(folder, f"{BUCKET_COL}={b}") for b, folder in folders.items()}
    merged = [f"{path}/waiting/{name}" for name in _names(spark, f"{path}/waiting") if name not in waiting]
    return merged + [f"{path}/data/{folder}/{name}" for folder in _names(spark, f"{path}/data")
                     for name in _names(spark, f"{path}/data/{folder}") if name.startswith(f"{BUCKET_COL}=") and (folder, name) not in used]


def touched_buckets(keys: DataFrame, key: str, buckets: int) -> list[int]:
    """The buckets a batch's keys fall in; at most ``buckets`` numbers reach the driver."""
    return [r[0] for r in keys.select(key_bucket(key, buckets).alias("b")).distinct().collect()]


def prepare_production(spark: SparkSession, production_dir: str, checkpoint: str, initial: DataFrame,
                       key: str, buckets: int, version: str | None = None) -> None:
    """Create the bucketed production table on the first run, and check it on later ones.

    A table counts as created once its first version is published, so a
    first write that failed part way is simply done again.  A checkpoint that
    already records processed files without a table means the table was
    lost: that is an error, not a fresh start.  The bucket count is stored
    with the table, and a run with another count is refused, since keys
    would land in other buckets.  ``version`` is that of ``write_buckets``.
    """
    if _committed_versions(spark, production_dir):
        stored = _published(spark, production_dir)[0]
        if stored != buckets:
            raise ValueError(f"production uses {stored} buckets, not {buckets}")
        return
    if path_exists(spark, f"{checkpoint}/offsets"):
        raise RuntimeError(f"the checkpoint {checkpoint} has processed files, but {production_dir} holds no table")
    publish(spark, production_dir, buckets, write_buckets(initial, production_dir, key, buckets, version))
