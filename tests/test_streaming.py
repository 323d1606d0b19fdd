"""Streaming jobs: files arrive in several batches, the query stops and resumes."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from textlake.operators import search, text, views
from textlake.streaming import jobs, sinks

BODIES = [
    "The cat sat. The cat sat",
    "the dog (don't) sat\r\nthe dog",
    None,
    "",
    "ΟΔΟΣ İlvan ea\rtea sea",
    "late rows count too\n",
    "the dog (don't) sat\r\nthe dog",
]


def _land(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _bag(df):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def _two_stage(spark, scratch, starter, table, schema, first, second, **kwargs):
    """Run a job over ``first``, stop, land ``second``, resume; return output folder."""
    landing = os.path.join(scratch, "landing")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    for rows in first:
        _land(spark, landing, rows, schema)
    sinks.run(starter(spark, landing, ckpt, out, max_files_per_trigger=1, **kwargs))
    for rows in second:
        _land(spark, landing, rows, schema)
    sinks.run(starter(spark, landing, ckpt, out, max_files_per_trigger=1, **kwargs))
    # A run with nothing new must change nothing.
    sinks.run(starter(spark, landing, ckpt, out, max_files_per_trigger=1, **kwargs))
    return landing, out


DOCS = "doc_id string, body string"


def _doc_batches():
    rows = [(str(i % 3), b) for i, b in enumerate(BODIES)]
    return [rows[:2], rows[2:4]], [rows[4:6], rows[6:]]


def test_word_count_resumes_without_loss_or_repeats(spark, scratch):
    first, second = _doc_batches()
    landing, out = _two_stage(spark, scratch, jobs.start_word_count, "article_text", DOCS, first, second)
    got = sinks.read_latest(spark, out, "word string, n bigint", ["word"])
    assert _bag(got) == _bag(text.word_count(spark.read.parquet(landing)))


def test_trigram_count_resumes(spark, scratch):
    first, second = _doc_batches()
    landing, out = _two_stage(spark, scratch, jobs.start_trigram_count, "article_text", DOCS, first, second)
    got = sinks.read_latest(spark, out, "trigram string, n bigint", ["trigram"])
    assert _bag(got) == _bag(text.trigram_count(spark.read.parquet(landing)))


def test_trigram_totals_are_not_held_in_streaming_state(spark, scratch):
    landing, out, ckpt = (os.path.join(scratch, name) for name in ("landing", "out", "ckpt"))
    for body in ("a b c d", "b c d a b c", "x y z"):
        _land(spark, landing, [("1", body)], DOCS)
        sinks.run(jobs.start_trigram_count(spark, landing, ckpt, out))
    assert not os.path.exists(os.path.join(ckpt, "state"))
    got = dict(sinks.read_latest(spark, out, "trigram string, n bigint", ["trigram"]).collect())
    assert got == {"a b c": 2, "b c d": 2, "c d a": 1, "d a b": 1, "x y z": 1}


def test_line_search_emits_each_line_once(spark, scratch):
    first, second = _doc_batches()
    landing, out = _two_stage(spark, scratch, jobs.start_line_search, "article_text", DOCS, first, second, needle="the")
    got = sinks.read_all(spark, out, "line string, n bigint")
    assert _bag(got) == _bag(search.grep_lines(spark.read.parquet(landing), "the"))


def test_inverted_index_segments_merge_to_the_batch_index(spark, scratch):
    first, second = _doc_batches()
    landing, out = _two_stage(spark, scratch, jobs.start_inverted_index, "article_text", DOCS, first, second)
    got = jobs.read_inverted_index(spark, out)
    assert _bag(got) == _bag(text.inverted_index(spark.read.parquet(landing)))


LINKS = "citing string, cited string"


VIEWS = "item string, n string, hour timestamp, loaded_at timestamp"


def test_view_totals_count_late_rows(spark, scratch):
    from datetime import datetime, timedelta

    base = datetime(2026, 3, 1)
    rows = [(str(i % 5), f"+{i}" if i % 4 else f"00{i}", base + timedelta(hours=i), base + timedelta(hours=i)) for i in range(60)]
    late = [("3", "1000", base, base + timedelta(days=9)), ("9", "5", base, None)]
    first, second = [rows[:30]], [rows[30:], late]
    landing, out = _two_stage(spark, scratch, jobs.start_view_totals, "view_counts", VIEWS, first, second)
    got = sinks.read_latest(spark, out, "item string, n bigint", ["item"])
    assert _bag(got) == _bag(views.view_totals(spark.read.parquet(landing)))


def test_malformed_view_count_fails_the_stream(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, [("1", "1.5", None, None)], VIEWS)
    with pytest.raises(Exception):
        sinks.run(jobs.start_view_totals(spark, landing, os.path.join(scratch, "c"), os.path.join(scratch, "o")))


def test_index_outcomes_resume(spark, scratch):
    ok, bad = '{"successful":1,"failed":0}', '{"successful":0, "failed":1}'
    schema = "reply_id bigint, doc_id string, attempt bigint, response string, replied_at timestamp"
    rows = [(i, str(i), 1, [ok, bad, None, ""][i % 4], None) for i in range(40)]
    landing, out = _two_stage(spark, scratch, jobs.start_index_outcomes, "index_replies", schema, [rows[:10]], [rows[10:]])
    got = dict(sinks.read_latest(spark, out, "outcome string, n bigint", ["outcome"]).collect())
    assert got == {"success": 10, "fail": 30}


def test_a_replayed_batch_is_counted_once(spark, scratch):
    out = os.path.join(scratch, "out")
    write = sinks._write_batch(out)
    first = spark.createDataFrame([("a", 1), ("b", 2)], "word string, n bigint")
    second = spark.createDataFrame([("a", 3)], "word string, n bigint")
    write(first, 0)
    write(first, 0)  # the same batch written again after a restart
    write(second, 1)
    assert _bag(sinks.read_latest(spark, out, "word string, n bigint", ["word"])) == Counter({("a", 3): 1, ("b", 2): 1})
    assert _bag(sinks.read_all(spark, out, "word string, n bigint")) == Counter({("a", 1): 1, ("b", 2): 1, ("a", 3): 1})
    # An attempt that wrote rows but never committed is ignored.
    first.write.parquet(os.path.join(out, "data", "batch_id=2", "attempt=unfinished"))
    assert sinks.read_all(spark, out, "word string, n bigint").count() == 3


@pytest.mark.parametrize(
    "stream_name, batch_name",
    [
        ("streaming_index_outcomes", "index_outcomes"),
        ("streaming_view_totals", "view_totals"),
    ],
)
def test_streaming_query_ends_equal_to_its_batch_query(spark, data_dir, stream_name, batch_name):
    from textlake.plans import queries

    root = os.path.join(data_dir, "odd")
    assert _bag(getattr(jobs, stream_name)(spark, root)) == _bag(getattr(queries, batch_name)(spark, root))


def test_compaction_keeps_results_and_later_batches(spark, scratch):
    out = os.path.join(scratch, "out")
    schema = "word string, n bigint"
    write = sinks._write_batch(out)
    batches = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 5)], [("b", 4)], [("a", 3), ("d", 1)]]
    for i, rows in enumerate(batches[:3]):
        write(spark.createDataFrame(rows, schema), i)
    assert sinks.compact(spark, out, lambda t: sinks.read_latest(spark, out, schema, ["word"], t)) == 2
    for i, rows in enumerate(batches[3:], start=3):
        write(spark.createDataFrame(rows, schema), i)
    got = _bag(sinks.read_latest(spark, out, schema, ["word"]))
    assert got == Counter({("a", 3): 1, ("b", 4): 1, ("c", 5): 1, ("d", 1): 1})
    # The snapshot holds the three keys known at batch 2; two batches follow it.
    assert sinks.read_all(spark, out, schema).count() == 3 + 3


def test_a_log_of_one_batch_or_snapshot_is_read_without_grouping(spark, scratch, capsys):
    out = os.path.join(scratch, "out")
    schema = "word string, n bigint"
    write = sinks._write_batch(out)

    def read():
        latest = sinks.read_latest(spark, out, schema, ["word"])
        latest.select("word", "n").explain()
        return _bag(latest), "max_by" in capsys.readouterr().out

    write(spark.createDataFrame([("a", 1), (None, 2)], schema), 0)
    write(spark.createDataFrame([("a", 1), (None, 2)], schema), 0)  # written again after a restart
    assert read() == (Counter({("a", 1): 1, (None, 2): 1}), False)
    write(spark.createDataFrame([("a", 3), ("", 1)], schema), 1)
    assert read() == (Counter({("a", 3): 1, (None, 2): 1, ("", 1): 1}), True)
    sinks.compact(spark, out, lambda t: sinks.read_latest(spark, out, schema, ["word"], t))
    assert read() == (Counter({("a", 3): 1, (None, 2): 1, ("", 1): 1}), False)
    write(spark.createDataFrame([(None, 7)], schema), 2)
    assert read() == (Counter({("a", 3): 1, (None, 7): 1, ("", 1): 1}), True)


def test_index_compaction_merges_segments(spark, scratch):
    first, second = _doc_batches()
    landing, out = _two_stage(spark, scratch, jobs.start_inverted_index, "article_text", DOCS, first, [])
    assert jobs.compact_inverted_index(spark, out) is not None
    for rows in second:
        _land(spark, landing, rows, DOCS)
    sinks.run(jobs.start_inverted_index(spark, landing, os.path.join(scratch, "ckpt"), out, max_files_per_trigger=1))
    assert _bag(jobs.read_inverted_index(spark, out)) == _bag(text.inverted_index(spark.read.parquet(landing)))


def test_state_partitions_apply_to_the_query_only(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, landing, [("a", "x"), ("b", "x")], LINKS)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    out = os.path.join(scratch, "out")
    sinks.run(jobs.start_citation_count(spark, landing, os.path.join(scratch, "ckpt"), out, state_partitions=3))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert _bag(sinks.read_latest(spark, out, "cited string, n bigint", ["cited"])) == Counter({("x", 2): 1})
    state = os.path.join(scratch, "ckpt", "state", "0")
    assert sorted(d for d in os.listdir(state) if d.isdigit()) == ["0", "1", "2"]


def test_single_paths_become_globs_that_match_only_themselves():
    assert jobs._as_glob("/data/cite_links.parquet") == "/data/cite_links.parque[t]"
    assert jobs._as_glob("/data/landing/") == "/data/landin[g]"
    assert jobs._as_glob("/data/*.parquet") == "/data/*.parquet"
    assert jobs._as_glob("/data/odd]") == "/data/odd]"
