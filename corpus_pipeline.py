"""Turn a documents table into a shuffled, sharded training corpus.

``run(spark, folder)`` applies the stages in order to ``folder/documents.parquet``.
Each stage's result is written to the shared work folder and read again, so a
lost executor costs one stage at most.  Every stage but the last returns the
columns it was given.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.llm import decontamination, mixing, quality_rules, sharding, similarity_join
from textlake.llm.numbering import number_as_stored
from textlake.session import fresh_folder
from textlake.sources.tables import read_table

SHARDS = 16


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the current quality policy."""
    judged = quality_rules.rule_ledger(docs.withColumn("_row", F.struct(*docs.columns)).select("_row", "text"))
    return judged.where(quality_rules.passes("v1")).select("_row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group.

    Documents without an id are kept; of rows that share an id one stays.
    """
    groups = similarity_join.similar_groups(docs)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.where("doc_id IS NULL"))


def _only(docs: DataFrame, *needed: str) -> tuple[DataFrame, list[Column]]:
    """The documents with all other columns under neutral names, and how to get the old names back.

    So no column that a stage adds can take the place of one that was there.
    """
    names = {c: c if c in needed else f"_{i}" for i, c in enumerate(docs.columns)}
    return docs.withColumnsRenamed(names), [F.col(new).alias(old) for old, new in names.items()]


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that hold no ten-word window of a benchmark item."""
    docs, columns = _only(docs, "text")
    marked = decontamination.mark_overlaps(docs, read_table(spark, folder, "benchmark"))
    return marked.where(F.size("hits") == 0).select(columns)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lay all documents out in a mix where a source weighs as the square root of its size."""
    docs, columns = _only(docs, "doc_id", "source")
    placed = mixing.mix_sources(docs, mixing.tempered_weights(docs.select("source")), ["doc_id"])
    return mixing.in_mixed_order(placed).select(columns)


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its shard and slot in a reproducible shuffle that keeps the mix.

    ``docs`` is read from the files that the mix was written to; their order is
    the order of the mix.  Columns named shard or slot are replaced.
    """
    docs, columns = _only(docs.drop("shard", "slot"))
    numbered = number_as_stored(docs, "_row")
    return sharding.deal_in_windows(numbered, docs.count(), SHARDS).select(*columns, "shard", "slot")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", decontaminated),
    ("source mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents: the corpus with ``shard`` and ``slot``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        out = fresh_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
