"""Key/value text, sequence files, total sort order and shard layouts."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError
from textlake.sources import files

RAW = "k1\tv1\nk2\ta\tb\r\nnotab\r\tv\n\nq\t\"x\"\n"
ROWS = [("k1", "v1"), ("k2", "a\tb"), ("notab", ""), ("", "v"), ("", ""), ("q", '"x"')]


def test_read_key_value_splits_at_first_tab(spark, scratch):
    path = os.path.join(scratch, "in.txt")
    with open(path, "w", newline="") as f:
        f.write(RAW)
    assert sorted(tuple(r) for r in files.read_key_value(spark, path).collect()) == sorted(ROWS)


def test_key_value_rows_cut_raw_values_at_line_breaks(spark):
    raw = spark.createDataFrame([(RAW,), ("solo",), ("",)], "line string")
    got = sorted(tuple(r) for r in files.key_value_rows(raw).collect())
    assert got == sorted(ROWS + [("solo", ""), ("", "")])


def test_key_value_text_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS + [("é ß", "x y\t z")], "key string, value string")
    out = os.path.join(scratch, "out")
    files.write_key_value(df, out)
    back = files.read_key_value(spark, out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    with pytest.raises(PySparkException):
        files.write_key_value(df, out)


@pytest.mark.parametrize("compress", [False, True])
def test_sequence_file_round_trip(spark, scratch, compress):
    df = spark.createDataFrame(ROWS + [("é ß 😀", "x y\t z")], "key string, value string")
    out = os.path.join(scratch, "seq")
    files.write_sequence_file(df, out, compress=compress)
    back = files.read_sequence_file(spark, out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    part = sorted(glob.glob(os.path.join(out, "part-*")))[0]
    with open(part, "rb") as f:
        header = f.read(200)
    assert header[:3] == b"SEQ"
    # After the magic and version come the key and value class names, each a
    # one-byte length and the name, then the compressed and block flags.
    text_class = b"org.apache.hadoop.io.Text"
    names = bytes([len(text_class)]) + text_class
    assert header[4 : 4 + 2 * len(names)] == names * 2
    flags = header[4 + 2 * len(names) : 6 + 2 * len(names)]
    assert flags == (b"\x01\x01" if compress else b"\x00\x00")
    assert (b"DefaultCodec" in header) == compress
    with pytest.raises(Py4JJavaError):
        files.write_sequence_file(df, out)
