"""The corpus tables, read from Parquet with their schemas stated up front."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Column layout of every table the jobs read; ids are opaque text.
SCHEMAS = {
    "article_text": "doc_id string, body string",
    "article_titles": "title string, doc_id string",
    "cite_links": "citing string, cited string",
    "view_counts": "item string, n string, hour timestamp, loaded_at timestamp",
    "dump_lines": "line string",
    "index_replies": "reply_id bigint, doc_id string, attempt bigint, response string, replied_at timestamp",
}


def table_path(root: str, name: str) -> str:
    """Where table ``name`` lives under a data folder (``<root>/<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table from ``root``.

    Columns are selected by name, so a scan reads only the columns a query
    uses and filters reach the Parquet reader.
    """
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[c.split()[0] for c in SCHEMAS[name].split(", ")]) if name in SCHEMAS else df
