"""Corpus jobs over a folder of tables, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import near_duplicates, packing, phrases, private_data, tokens, toxicity, url_reputation, vector_links, vector_search, web_archive
from tripflow.session import table_path

#: Tokenizer definition that the corpus is measured and packed with, below TOKENIZER_DIR.
VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = [
    url_reputation.Rule("allow", "com", "/"),
    url_reputation.Rule("block", "example.com", "/en/"),
    url_reputation.Rule("allow", "www.example.com", "/en/"),
    url_reputation.Rule("block", "net", "/es/"),
    url_reputation.Rule("block", "net", "/fr/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def vocabulary() -> str:
    return tokens.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; the fifth of the documents held out of training shows the accuracy."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    sample = toxicity.labelled_sample(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.score_texts(docs, *sample).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page as a WARC record and list the records as read back, in order of URL and time."""
    index = web_archive.archive_pages(_table(spark, data_dir, "pages"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "file", "position", "size")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    pieces = packing.cut_documents(_table(spark, data_dir, "documents"), vocabulary(), keep_tokens=False)
    return packing.pack_pieces(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page's address.

    A page was made from the document whose number its path holds, and that
    document's labels are the page's outcome: bad if of low quality or toxic.
    """
    pages = _table(spark, data_dir, "pages").select("page_id", "url")
    number = F.regexp_extract(F.coalesce("url", F.lit("")), r"/([0-9]{1,18})(?:[^0-9]|$)", 1)
    labels = _table(spark, data_dir, "labels").selectExpr("doc_id", "CAST(quality = 0 OR toxic = 1 AS INT) AS bad")
    outcomes = pages.withColumn("doc_id", number.try_cast("long")).join(labels, "doc_id").select("url", "bad")
    return url_reputation.judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: strict finds per kind, and all spans with those of the classifier."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = private_data.add_spans(docs, private_data.fit_span_classifier(docs)).drop("text")
    found = found.withColumn("strict", F.expr("filter(spans, s -> s.strict)"))
    counts = [F.expr(f"CAST(size(filter(strict, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}") for k in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(private_data.span_list("strict"), 256).alias("base_sha256"), private_data.span_list("spans").alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text decoded from them."""
    return tokens.token_digests(_table(spark, data_dir, "documents"), vocabulary())


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document, and whether it is the one to keep."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector, searched among all vectors."""
    return vector_search.nearest_neighbours(_table(spark, data_dir, "embeddings"), "vec_id % 100 = 0")


def vector_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and connected groups of all vectors with a cosine of 0.9 or more, whatever their labels."""
    return vector_links.link_vectors(_table(spark, data_dir, "embeddings"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that stick together most, for each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
