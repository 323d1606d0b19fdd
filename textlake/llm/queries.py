"""Queries that run the corpus operators over a folder of tables; each takes (spark, data_folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.llm import decontamination, divergence, interpolation, licenses, line_dedup, mixing, pii, quality_rules, sharding, similarity_join, toxicity, url_filter
from textlake.sources.tables import read_table

SHARDS = 16


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from about six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = interpolation.fit(docs.where("NOT held_out"))
    return interpolation.score_texts(docs, model)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in a mix where a source weighs as the square root of its size."""
    docs = read_table(spark, root, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, mixing.tempered_weights(docs), ["doc_id"])


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """The sentences of passages that an earlier document already holds, with their offsets."""
    return line_dedup.repeated_units(read_table(spark, root, "documents"))


def benchmark_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document's text comes from benchmark items, and from which."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = decontamination.mark_overlaps(docs, read_table(spark, root, "benchmark"))
    n_hit, items = decontamination.covered_words(F.col("hits")), decontamination.items_hit(F.col("hits"))
    return marked.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document by a model fitted on three quarters of the labels."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    model = toxicity.fit_on_labels(docs, read_table(spark, root, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"),
        F.size("offending").alias("n_offending"),
    )


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: strict matches counted by kind, and all spans."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = pii.find_pii(docs, pii.fit_trees(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, pii.KINDS), F.sha2(pii.listed("base_spans"), 256).alias("base_sha256"), pii.listed("spans").alias("spans")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate component of every document, named by its smallest id."""
    return similarity_join.similar_groups(read_table(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard and slot, with the size and checksum of its text.

    Shards are equal in rows, so ``grown_shard``, the shard after adding one,
    is null: more shards move most rows.
    """
    body = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32")
    )
    return sharding.shard_rows(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The quality ledger of every document, and whether the current policy keeps it."""
    ledger = quality_rules.rule_ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failed_bits",
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's address."""
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return url_filter.filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How each source's words differ from the other sources' and from its language's."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and texts in every document; ``score`` is the best-covered licence's share."""
    found = licenses.scan_licenses(read_table(spark, root, "documents").select("doc_id", "text"))
    named = F.transform("phrases", lambda p: p["label"])
    sure = F.transform(F.filter("license_spans", lambda s: s["coverage"] >= licenses.MIN_COVERAGE), lambda s: s["label"])

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.transform("phrases", lambda p: p["first_word"])
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        listed(named).alias("base_labels"), listed(F.concat(named, sure)).alias("labels"),
        F.coalesce(F.array_max(F.transform("license_spans", lambda s: s["coverage"])), F.lit(0.0)).alias("score"),
    )
