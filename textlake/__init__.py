"""textlake: batch text analytics over article corpora and citation graphs on Spark.

Word, trigram and document counts, vocabularies, line and document search,
inverted indexes, citation and view rankings, id/title joins, sorted and
sharded exports and search-index loading, each as a lazy DataFrame job.
"""

__version__ = "0.1.0"
