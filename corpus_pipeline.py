"""Prepare a corpus for training: from raw documents to packed sequences.

Each stage takes the documents that the one before kept. Its result is written as Parquet to the
session's shared folder and read again, so a lost executor repeats one stage at most. A stage that
begins removes the intermediate tables of the one before in its thread: call it only once that one's
result has been written.
"""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenderlake.llm.exact_dedup import exact_copies
from tenderlake.llm.jaccard_join import jaccard_links
from tenderlake.llm.language_id import UNKNOWN, identify, profiles
from tenderlake.llm.packing import packed
from tenderlake.llm.passages import without_repeats
from tenderlake.llm.queries import tokenizer_file
from tenderlake.session import StoredTables, materialize
from tenderlake.sources.tables import read_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# What the latest stage stored for its own use.
intermediate: ContextVar[StoredTables | None] = ContextVar("intermediate", default=None)


def staged(stage: Stage) -> Stage:
    """The stage, freeing first what the one before stored for its own use."""

    @wraps(stage)
    def begun(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        if before := intermediate.get():
            before.remove(spark)
        with StoredTables() as tables:
            intermediate.set(tables)
            return stage(spark, docs, sf_dir)

    return begun


@staged
def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised, and label those that have none.

    Languages are learned from the documents that have a label. If nothing can be learned, only
    documents without a letter are dropped and no label is given."""
    learned = profiles(docs.select(F.col("doc_id").alias("id"), "text", "lang"))
    if not learned:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify(docs, learned).where(F.col("lang_pred") != UNKNOWN)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each ``row``, stored so that it stays the same. Ids may
    repeat or be null."""
    return materialize(docs.withColumn("row", F.monotonically_increasing_id()), "numbered")


@staged
def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of equal texts."""
    rows = numbered(docs)
    kept = exact_copies(rows.withColumn("place", F.struct("doc_id", "row")), "place").where("kept").select("place.row")
    return rows.join(kept, "row", "left_semi").select(docs.columns)


@staged
def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every class of similar ones, that with the smallest id."""
    rows = numbered(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = jaccard_links(rows, "row").join(rows.select("row", "doc_id"), "row").groupBy("class_id").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select(docs.columns)


@staged
def distinct_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that another document keeps, and drop documents of which nothing is left."""
    cut = without_repeats(docs).where("size(removed) = 0 or text <> ''")
    return cut.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


@staged
def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2048 tokens."""
    return packed(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("exact copies", distinct_texts),
    ("similar documents", distinct_documents),
    ("repeated passages", distinct_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``sf_dir`` and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs
