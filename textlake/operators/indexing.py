"""Loading a corpus into a search index: requests, delivery, outcomes, merges.

The request table and the reply analyses are plain DataFrame expressions.
Delivery (``load_documents``) passes rows through Python, since it talks
to a server: each task opens one connection through a pluggable transport
and sends its own partition, so loads run in parallel with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textlake.functions.values import body_payload, percent_encode, reply_succeeded
from textlake.operators.ranking import best_of_each

# The index and document type of the load path ``/<index>/<type>/<id>``.
DEFAULT_INDEX = "wikipedia"
DEFAULT_DOC_TYPE = "doc"


def index_requests(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "body",
    index: str = DEFAULT_INDEX,
    doc_type: str = DEFAULT_DOC_TYPE,
) -> DataFrame:
    """``(doc_id, path, payload)``: one load request per corpus row.

    ``path`` is ``/<index>/<type>/`` plus the percent-encoded id and
    ``payload`` a JSON object whose only member ``body`` holds the text
    (NULL text as ''), escaped by Spark's JSON writer so that quotes,
    backslashes, control characters and any Unicode stay valid JSON.
    """
    prefix = f"/{index}/{doc_type}/"
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.concat(F.lit(prefix), percent_encode(id_col)).alias("path"),
        body_payload(text_col).alias("payload"),
    )


def index_outcomes(replies: DataFrame, response_col: str = "response") -> DataFrame:
    """``(outcome, n)``: replies counted as 'success' or 'fail', retries included."""
    outcome = F.when(reply_succeeded(response_col), F.lit("success")).otherwise(F.lit("fail"))
    return replies.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def reload_candidates(
    docs: DataFrame, replies: DataFrame, id_col: str = "doc_id", response_col: str = "response"
) -> DataFrame:
    """``(doc_id, attempts)``: corpus ids without any successful reply yet.

    Replies are reduced to one row per id (its number of replies and whether
    any succeeded) before the join, and corpus ids are de-duplicated with a
    map-side partial distinct, so neither a hot id nor retries inflate the
    join.  Ids never sent get ``attempts = 0``.
    """
    per_id = replies.groupBy(F.col(id_col).alias("doc_id")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(reply_succeeded(response_col).cast("int")).alias("ok"),
    )
    ids = docs.select(F.col(id_col).alias("doc_id")).distinct()
    joined = ids.join(per_id, "doc_id", "left")
    pending = joined.where(F.col("ok").isNull() | (F.col("ok") == 0))
    return pending.select("doc_id", F.coalesce(F.col("attempts"), F.lit(0)).cast("bigint").alias("attempts"))


def latest_per_id(requests: DataFrame) -> DataFrame:
    """One request per id: loads of one id replace each other.

    Their order is not fixed, so a checksum chooses, which makes a rerun over
    the same input give the same table.  Each task keeps one request per id
    before the shuffle, so a hot id costs one row per task.
    """
    return best_of_each(requests, "doc_id", F.desc(F.xxhash64("path", "payload")), n=1)


class Transport(Protocol):
    """Sends documents to a search index; one instance is opened per task."""

    def open(self) -> None: ...

    def put(self, path: str, payload: str) -> str: ...

    def close(self) -> None: ...


class HttpTransport:
    """HTTP PUT of JSON documents to ``host:port``, one connection per task.

    An HTTP error status is returned as a reply (and so counts as a failed
    load).  A server may close an idle keep-alive connection, so a request
    whose connection drops is sent once more on a fresh connection; a second
    failure raises, failing the task so Spark retries it.  Re-sending is safe
    because a PUT by id replaces the document.
    """

    def __init__(self, host: str, port: int = 9200, timeout: float = 30.0):
        self.host = host
        self.port = port
        self.timeout = timeout
        self._conn = None

    def open(self) -> None:
        import http.client

        self._conn = http.client.HTTPConnection(self.host, self.port, timeout=self.timeout)

    def _send(self, path: str, body: bytes) -> str:
        headers = {"Content-Type": "application/json; charset=utf-8"}
        self._conn.request("PUT", path, body=body, headers=headers)
        return self._conn.getresponse().read().decode("utf-8", errors="replace")

    def put(self, path: str, payload: str) -> str:
        import http.client

        body = payload.encode("utf-8")
        try:
            return self._send(path, body)
        except (http.client.RemoteDisconnected, ConnectionResetError, BrokenPipeError):
            self.close()
            self.open()
            return self._send(path, body)

    def close(self) -> None:
        if self._conn is not None:
            self._conn.close()
            self._conn = None

    def __getstate__(self):
        return {"host": self.host, "port": self.port, "timeout": self.timeout, "_conn": None}


def load_documents(requests: DataFrame, transport: Transport, concurrency: int = 1) -> DataFrame:
    """``(doc_id, path, response)``: send every request, one PUT per document.

    Runs as ``mapInPandas``: each task sends the rows of its own partition,
    so the load is parallel and needs no shuffle.  With ``concurrency`` above
    1 a task keeps that many requests in flight, each thread on its own copy
    of the transport (its own connection); replies stay with their rows.
    Delivery is at least once (a retried task sends its rows again).  The
    result should be written once and read back, since every evaluation of
    this DataFrame sends the documents again.
    """
    if concurrency < 1:
        raise ValueError("concurrency must be at least 1")

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import copy
        import threading
        from concurrent.futures import ThreadPoolExecutor

        def result(batch: pd.DataFrame, replies: list[str]) -> pd.DataFrame:
            return pd.DataFrame({"doc_id": batch["doc_id"], "path": batch["path"], "response": replies})

        if concurrency == 1:
            transport.open()
            try:
                for batch in batches:
                    yield result(batch, [transport.put(p, b) for p, b in zip(batch["path"], batch["payload"])])
            finally:
                transport.close()
            return

        local = threading.local()
        opened = []
        lock = threading.Lock()

        def put(request: tuple[str, str]) -> str:
            own = getattr(local, "transport", None)
            if own is None:
                own = copy.copy(transport)
                own.open()
                local.transport = own
                with lock:
                    opened.append(own)
            return own.put(*request)

        try:
            with ThreadPoolExecutor(concurrency) as pool:
                for batch in batches:
                    yield result(batch, list(pool.map(put, zip(batch["path"], batch["payload"]))))
        finally:
            for own in opened:
                own.close()

    schema = "doc_id string, path string, response string"
    return requests.select("doc_id", "path", "payload").mapInPandas(send, schema)
