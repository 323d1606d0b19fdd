"""Command line: ``python -m textlake <job> <arguments>``.

Jobs and their positional arguments:

    wordcount     corpus out [shards]
    vocabulary    corpus out
    trigram       corpus out
    search-lines  corpus out needle
    index         corpus out
    topn          counts out [n]
    citations     links out [n]
    search-docs   corpus work needle titles out [n]
    join          titles counts out
    sort          in out
    load-index    corpus out host
"""

from __future__ import annotations

import json
import sys

from textlake.plans import jobs
from textlake.session import build_session

JOBS = {
    "wordcount": (jobs.word_count_job, [str, str, int]),
    "vocabulary": (jobs.vocabulary_job, [str, str]),
    "trigram": (jobs.trigram_job, [str, str]),
    "search-lines": (jobs.line_search_job, [str, str, str]),
    "index": (jobs.inverted_index_job, [str, str]),
    "topn": (jobs.top_n_job, [str, str, int]),
    "citations": (jobs.citation_job, [str, str, int]),
    "search-docs": (jobs.ranked_search_job, [str, str, str, str, str, int]),
    "join": (jobs.title_join_job, [str, str, str]),
    "join-pairs": (jobs.exact_pairs_job, [str, str, str]),
    "sort": (jobs.key_sort_job, [str, str]),
    "load-index": (jobs.index_load_job, [str, str, str]),
}


def main(argv: list[str]) -> int:
    if not argv or argv[0] not in JOBS:
        print(__doc__)
        return 2
    fn, types = JOBS[argv[0]]
    args = argv[1:]
    if len(args) > len(types):
        print(__doc__)
        return 2
    spark = build_session(f"textlake-{argv[0]}")
    result = fn(spark, *[t(a) for t, a in zip(types, args)])
    if result is not None:
        print(json.dumps(result))
    return 0


def cli() -> int:
    return main(sys.argv[1:])


if __name__ == "__main__":
    sys.exit(cli())
