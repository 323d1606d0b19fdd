"""Text and key/value file sources and sinks.

``key⇥value`` text part files and Hadoop SequenceFiles of Text pairs are the
formats the batch jobs exchange.  Text goes through Spark's own text source
and sink.  SequenceFiles have no DataFrame source, so they pass through the
RDD API; that is the one file format whose rows cross into Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textlake.functions.text import lines
from textlake.functions.values import key_of, key_value_line, value_of

TEXT = "org.apache.hadoop.io.Text"
SEQUENCE_OUTPUT = "org.apache.hadoop.mapred.SequenceFileOutputFormat"
DEFAULT_CODEC = "org.apache.hadoop.io.compress.DefaultCodec"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)``: one row per line of a file or folder of text files.

    LF, CR and CRLF end a line and blank lines are rows.
    """
    return spark.read.text(path).select(F.col("value").alias("line"))


def split_key_value(lines_df: DataFrame, line_col: str = "line") -> DataFrame:
    """``(key, value)`` from text lines, split at the first tab.

    Later tabs stay in the value; a line without a tab gives value ''.
    Nothing is trimmed, unquoted or unescaped.
    """
    return lines_df.select(key_of(line_col).alias("key"), value_of(line_col).alias("value"))


def key_value_rows(raw: DataFrame, line_col: str = "line") -> DataFrame:
    """``(key, value)`` from raw line values that may still hold line breaks.

    Each value is first cut at CRLF, CR and LF as a text reader would (a
    break at the very end adds no line), then every line is split at its
    first tab.
    """
    cut = raw.select(F.explode(lines(line_col)).alias("line"))
    return split_key_value(cut)


def read_key_value(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` rows of ``key⇥value`` text files."""
    return split_key_value(read_lines(spark, path))


def write_key_value(df: DataFrame, path: str, key: str = "key", value: str = "value", shards: int | None = None) -> None:
    """Write ``key⇥value`` text part files, without header or escaping.

    An empty or NULL value is written as '' after the tab.  The job fails if
    ``path`` exists.  A NULL key is refused, since the line could not be
    read back as the same row.  With ``shards`` the lines are dealt by key to that
    many folders ``shard=0``, ``shard=1``, …, and every task writes its part of each.
    """
    checked = df.select(
        F.when(F.col(key).isNull(), F.raise_error(F.lit("NULL key in key/value output")))
        .otherwise(F.col(key))
        .alias("k"),
        F.col(value).cast("string").alias("v"),
    )
    line = key_value_line("k", "v").alias("value")
    if shards is None:
        checked.select(line).write.mode("errorifexists").text(path)
    else:
        shard = F.pmod(F.xxhash64("k"), F.lit(shards)).alias("shard")
        checked.select(line, shard).write.mode("errorifexists").partitionBy("shard").text(path)


def write_sequence_file(
    df: DataFrame,
    path: str,
    key: str = "key",
    value: str = "value",
    compress: bool = False,
    codec: str | None = None,
) -> None:
    """Write ``(key, value)`` as a set of SequenceFiles of Text/Text pairs.

    Uncompressed by default; ``compress=True`` switches on block
    compression (Hadoop's default codec unless ``codec`` names another).
    Partition ``i`` becomes part file ``i``, so a sorted DataFrame gives
    files that hold the rows in total order when taken in name order.  The
    Hadoop output format refuses a ``path`` that already exists.
    """
    pairs = df.select(
        F.coalesce(F.col(key).cast("string"), F.lit("")).alias("k"),
        F.coalesce(F.col(value).cast("string"), F.lit("")).alias("v"),
    ).rdd.map(tuple)
    pairs.saveAsHadoopFile(
        path,
        SEQUENCE_OUTPUT,
        keyClass=TEXT,
        valueClass=TEXT,
        compressionCodecClass=(codec or DEFAULT_CODEC) if compress else None,
    )


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """``(key, value)`` rows of a set of Text/Text SequenceFiles."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT, TEXT)
    return spark.createDataFrame(rdd, "key string, value string")
