"""Connected components of a link table, by label propagation in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A pass has one task for so many links, and a few more: with few links, most of
# its time and disk would go into empty tasks and their files.
TASK_LINKS = 100_000
LEAST_TASKS = 6


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b): the smallest id reachable.

    Each pass takes the smallest label among the neighbours, then the label of
    that label, so even a long chain needs few passes.  Links never leave the
    cluster, and each pass is checkpointed.  Merge joins keep the many small
    tables of a long run out of the driver's memory.
    """
    tasks = links.count() // TASK_LINKS + LEAST_TASKS
    there, back = F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    both = links.coalesce(tasks).select(F.inline(F.array(there, back))).checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.least("id", F.min("b")).alias("component")).coalesce(tasks).checkpoint()
    while True:
        near = both.join(labels.hint("merge"), F.col("b") == F.col("id")).select(F.col("a").alias("id"), "component").coalesce(tasks)
        near = near.groupBy("id").agg(F.min("component").alias("near"))
        hooked = labels.join(near.hint("merge"), "id").select("id", F.least("component", "near").alias("next"), "component").coalesce(tasks)
        of = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = hooked.join(of.hint("merge"), "next", "left").select(
            "id", F.least("next", "further").alias("component"), F.col("component").alias("before")
        ).coalesce(tasks).checkpoint()
        labels = moved.select("id", "component")
        if moved.where("component < before").isEmpty():
            return labels
