"""Index load requests, delivery through a transport, reply outcomes and merges."""

from __future__ import annotations

import json
import os

from textlake.operators import indexing
from textlake.plans import index_table


def test_requests_encode_ids_and_escape_bodies(spark):
    docs = spark.createDataFrame(
        [("1", 'say "hi"'), ("a b", "x\ty"), ("é*~+/", None), ("2", "back\\slash\nline")], "doc_id string, body string"
    )
    got = {r.doc_id: r for r in indexing.index_requests(docs).collect()}
    assert got["1"].path == "/wikipedia/doc/1"
    assert got["a b"].path == "/wikipedia/doc/a%20b"
    assert got["é*~+/"].path == "/wikipedia/doc/%C3%A9%2A~%2B%2F"
    assert json.loads(got["1"].payload) == {"body": 'say "hi"'}
    assert json.loads(got["a b"].payload) == {"body": "x\ty"}
    assert json.loads(got["é*~+/"].payload) == {"body": ""}
    assert json.loads(got["2"].payload) == {"body": "back\\slash\nline"}


def test_outcomes_accept_any_spacing(spark):
    # Index replies made up for the test, in the shapes a search server sends.
    replies = [
        '{"successful":1, "failed":0}',
        '{"successful":1,"failed":0}',
        '{"_shards" : {\n  "successful" : 2,\n  "failed" : 0\n}}',
        '{"successful":0,"failed":1}',
        '{"successful":1,"failed":2}',
        '{"successful":10,"failed":0}',
        '{"successful":1.5,"failed":0}',
        '<html><body>502 Bad Gateway</body></html>',
        '{"error":{"type":"x"},"status":400}',
        "",
        None,
    ]
    df = spark.createDataFrame([(r,) for r in replies], "response string")
    assert dict(indexing.index_outcomes(df).collect()) == {"success": 4, "fail": 7}


def test_reload_candidates(spark):
    docs = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "c"), ("3", "d"), ("4", None)], "doc_id string, body string")
    ok, bad = '{"successful":1,"failed":0}', '{"successful":0,"failed":1}'
    replies = spark.createDataFrame(
        [("1", bad), ("1", ok), ("2", bad), ("2", None), ("3", ok), ("9", bad)], "doc_id string, response string"
    )
    got = dict(indexing.reload_candidates(docs, replies).collect())
    assert got == {"2": 2, "4": 0}


class RecordingIndex:
    """Answers every PUT as an index would; fails ids that end in 7 (made up for the test)."""

    def open(self):
        pass

    def put(self, path, payload):
        json.loads(payload)
        if path.endswith("7"):
            return '{"error":{"type":"version_conflict"},"status":409}'
        return '{"_shards":{"total":2,"successful":1,"failed":0}}'

    def close(self):
        pass


def test_load_documents_sends_each_row_once(spark, scratch):
    docs = spark.createDataFrame([(str(i), f"text {i}") for i in range(40)], "doc_id string, body string").repartition(4)
    replies = indexing.load_documents(indexing.index_requests(docs), RecordingIndex())
    out = os.path.join(scratch, "replies")
    replies.write.parquet(out)
    written = spark.read.parquet(out)
    assert written.count() == 40
    assert dict(indexing.index_outcomes(written).collect()) == {"success": 36, "fail": 4}


def test_upsert_replaces_and_reruns_add_nothing(spark, scratch):
    table = os.path.join(scratch, "index")
    first = spark.createDataFrame([("1", "a"), ("2", "b"), ("2", "b2")], "doc_id string, body string")
    index_table.upsert(spark, table, indexing.index_requests(first))
    v1 = sorted((r.doc_id, r.path) for r in index_table.read_current(spark, table).collect())
    index_table.upsert(spark, table, indexing.index_requests(first))
    assert sorted((r.doc_id, r.path) for r in index_table.read_current(spark, table).collect()) == v1 == [
        ("1", "/wikipedia/doc/1"),
        ("2", "/wikipedia/doc/2"),
    ]
    second = spark.createDataFrame([("2", "new"), ("3", "c")], "doc_id string, body string")
    assert index_table.upsert(spark, table, indexing.index_requests(second)) == 2
    now = {r.doc_id: json.loads(r.payload)["body"] for r in index_table.read_current(spark, table).collect()}
    assert now == {"1": "a", "2": "new", "3": "c"}


def test_a_merge_rewrites_only_the_buckets_it_changes(spark, scratch):
    table = os.path.join(scratch, "index")
    docs = [(str(i), f"text {i}") for i in range(200)]

    def merge(rows):
        before = index_table.bucket_folders(spark, table)
        index_table.upsert(spark, table, indexing.index_requests(spark.createDataFrame(rows, "doc_id string, body string")), buckets=16)
        after = index_table.bucket_folders(spark, table)
        return len(after), sum(folder != before.get(b) for b, folder in after.items())

    files = lambda: sum(name.endswith(".parquet") for _, _, names in os.walk(os.path.join(table, "data")) for name in names)
    assert merge(docs) == (16, 16)
    written = files()
    assert merge(docs[:50]) == (16, 0) and merge(docs) == (16, 0) and files() == written
    assert merge([("7", "changed"), ("8", "text 8"), ("8", "text 8")]) == (16, 1)
    now = {r.doc_id: json.loads(r.payload)["body"] for r in index_table.read_current(spark, table).collect()}
    assert now == dict(docs) | {"7": "changed"}


def test_an_empty_table_and_an_empty_load(spark, scratch):
    table = os.path.join(scratch, "index")
    none = indexing.index_requests(spark.createDataFrame([], "doc_id string, body string"))
    assert index_table.read_current(spark, table).count() == 0
    assert [index_table.upsert(spark, table, none), index_table.upsert(spark, table, none)] == [0, 1]
    assert index_table.read_current(spark, table).count() == 0
    one = indexing.index_requests(spark.createDataFrame([("", None)], "doc_id string, body string"))
    index_table.upsert(spark, table, one)
    assert [tuple(r) for r in index_table.read_current(spark, table).collect()] == [("", "/wikipedia/doc/", '{"body":""}')]


def test_http_transport_ships_without_a_connection_and_reconnects_once():
    import http.client
    import pickle

    transport = indexing.HttpTransport("index.invalid", 9200)
    transport.open()
    copy = pickle.loads(pickle.dumps(transport))
    assert copy._conn is None and copy.host == "index.invalid"
    transport.close()

    class DropsFirst:
        """Stands in for a connection the server closed while idle (made up for the test)."""

        calls = 0

        def request(self, *args, **kwargs):
            DropsFirst.calls += 1
            if DropsFirst.calls == 1:
                raise http.client.RemoteDisconnected("closed")

        def getresponse(self):
            class Reply:
                def read(self):
                    return b'{"successful":1,"failed":0}'

            return Reply()

        def close(self):
            pass

    transport.open = lambda: setattr(transport, "_conn", DropsFirst())
    transport.open()
    assert transport.put("/wikipedia/doc/1", "{}") == '{"successful":1,"failed":0}'
    assert DropsFirst.calls == 2


class EchoIndex:
    """Replies with the path it was sent, so replies can be matched to rows (made up for the test)."""

    def open(self):
        self.connection = object()

    def put(self, path, payload):
        assert self.connection is not None
        return json.dumps({"path": path, "successful": 1, "failed": 0})

    def close(self):
        self.connection = None


def test_concurrent_load_keeps_replies_with_their_rows(spark, scratch):
    docs = spark.createDataFrame([(str(i), f"text {i}") for i in range(200)], "doc_id string, body string").repartition(3)
    out = os.path.join(scratch, "replies")
    indexing.load_documents(indexing.index_requests(docs), EchoIndex(), concurrency=8).write.parquet(out)
    rows = spark.read.parquet(out).collect()
    assert len(rows) == 200 and len({r.doc_id for r in rows}) == 200
    assert all(json.loads(r.response)["path"] == r.path == f"/wikipedia/doc/{r.doc_id}" for r in rows)
