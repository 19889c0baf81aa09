"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept, and its result is
written to the shared folder before the next one reads it, so a lost executor
or a failed stage repeats no earlier work.  It is deleted once the next one is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import fuzzy_lines, near_duplicates, packing, private_data, toxicity
from tripflow.llm.queries import vocabulary
from tripflow.llm.storage import discard, keeps_columns, written
from tripflow.session import table_path

#: Documents with at least this probability of being toxic are rejected.
MOST_TOXIC = 0.5

#: Runs an operator on documents and returns just their columns, whatever their names.
own_columns = keeps_columns("doc_id", "text")


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The changed documents with the columns of ``docs``; their length follows the text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*(F.col(f"`{c}`") for c in docs.columns))


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the labelled ones finds toxic."""
    sample = toxicity.labelled_sample(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return own_columns(lambda texts: toxicity.score_texts(texts, *sample).where(F.col("toxicity") < MOST_TOXIC))(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of every line and of lines much like it."""
    return _like(docs, own_columns(fuzzy_lines.drop_repeated_lines)(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the kind of data in place of addresses, card and phone numbers."""
    return _like(docs, private_data.redact(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and place them, in pieces, in sequences of 1024 tokens."""
    return packing.pack_pieces(packing.cut_documents(docs, vocabulary()))


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-dedup", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents and return the pieces of the packed sequences."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        former, docs = docs, written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(former)
    return docs
