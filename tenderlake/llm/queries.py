"""Jobs over the landed tables of documents, pages and vectors.

Each is ``job(spark, tables_dir)`` with production settings as defaults. Tokenizer files are looked
up in ``tokenizer_dir``, by default the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.divergence import source_divergence
from tenderlake.llm.exact_dedup import exact_copies
from tenderlake.llm.exact_search import top_k
from tenderlake.llm.jaccard_join import jaccard_links
from tenderlake.llm.language_id import held_out, identify, profiles
from tenderlake.llm.packing import packed
from tenderlake.llm.passages import without_repeats
from tenderlake.llm.sharding import balanced_shards
from tenderlake.llm.simhash import simhash_groups
from tenderlake.llm.subwords import encoded
from tenderlake.llm.token_counts import token_counts
from tenderlake.llm.warc import read_archives, write_archives
from tenderlake.session import job_dir
from tenderlake.sources.tables import read_table


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens every document has, and whether it is too long for one sequence."""
    return token_counts(read_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json", tokenizer_dir))


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum
    of its token ids."""
    return packed(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizer_dir), checksum=True)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document of every group of equal texts stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"))


def subword_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The subword ids of every document, and whether they decode to its text."""
    return encoded(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizer_dir))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones; those with
    ``held_out`` have no part in training and show how good it is."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", held_out(F.col("doc_id")))
    learned = profiles(docs.where("not held_out").select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify(docs.select("doc_id", "held_out", "text"), learned).drop("text")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to web archives below the shared folder and list the records read back."""
    path = job_dir(spark, "page_archives")
    write_archives(read_table(spark, tables_dir, "pages"), path)
    return (read_archives(spark, path).withColumnRenamed("record_id", "page_id")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sixteen shards of nearly equal bytes, equal texts together."""
    shards = balanced_shards(read_table(spark, tables_dir, "documents"), 16)
    return shards.withColumn("law", F.lit("bytes")).withColumn("grown_shard", F.lit(None).cast("int"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has as well."""
    return without_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of similar documents that each belongs to, and how many it is similar to."""
    return jaccard_links(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and which terms mark them."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-equal documents that each belongs to, by its fingerprint."""
    return simhash_groups(read_table(spark, tables_dir, "documents"))
