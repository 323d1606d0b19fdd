"""The corpus pipeline on the smallest data folder and on odd rows."""

import os
import uuid

import corpus_pipeline as p
import pytest
from pyspark.sql import functions as F


def written(df, scratch):
    """The rows, written and read again as between two stages."""
    out = os.path.join(scratch, uuid.uuid4().hex)
    df.write.parquet(out)
    return df.sparkSession.read.parquet(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_clean_documents_and_columns(spark, data_dir, scratch, folder):
    root = os.path.join(data_dir, folder)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    before, seen = docs.count(), []
    for name, stage in p.STAGES[:-1]:
        kept = written(stage(spark, docs, root), scratch)
        assert kept.columns == docs.columns, name
        seen.append(kept.count())
        docs = kept
    assert before > seen[0] > seen[1] > seen[2] == seen[3] > before // 3
    final = p.sharded(spark, docs, root).toPandas()
    assert len(final) == seen[-1] and set(final["shard"]) == set(range(16))


def test_every_shard_follows_the_target_weights(spark, scratch):
    # Weights of 3 to 1 for 5400 and 600 rows; the small source lasts for 2400 places, 150 slots of each shard.
    docs = spark.createDataFrame([(i, "small" if i % 10 == 0 else "hot") for i in range(6000)], "doc_id long, source string")
    got = p.sharded(spark, written(p.mixed(spark, docs, ""), scratch), "").collect()
    assert sorted((r["slot"], r["shard"]) for r in got) == [(k // 16, k % 16) for k in range(6000)]
    for shard in range(16):
        small = sum(r["source"] == "small" for r in got if r["shard"] == shard and r["slot"] < 128)
        assert 20 <= small <= 44  # 32 on target, 13 in the raw proportions


def test_run(spark, data_dir):
    got = p.run(spark, os.path.join(data_dir, "sf0.001"))
    assert got.count() > 50 and {"doc_id", "text", "shard", "slot"} <= set(got.columns)


CLASHING = ["hits", "n_words", "block", "mix_slot", "mix_offset", "component_id", "failed_bits", "row_no", "rank"]


@pytest.mark.parametrize("rows", [0, 60])
def test_stages_keep_columns_with_clashing_names(spark, data_dir, scratch, rows):
    root = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(root, "documents.parquet")).limit(rows)
    docs = docs.select("*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in CLASHING])
    for name, stage in p.STAGES:
        docs = written(stage(spark, docs, root), scratch)
        assert set(CLASHING) <= set(docs.columns), name
        assert all(r[c] == f"{c}{r['doc_id']}" for r in docs.collect() for c in CLASHING), name
    assert docs.count() > rows // 3 or rows == 0
