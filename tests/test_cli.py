"""The command line runs jobs end to end in a fresh process."""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _run(*args: str) -> subprocess.CompletedProcess:
    env = dict(os.environ, PYTHONPATH=os.pathsep.join([REPO, os.environ.get("PYTHONPATH", "")]))
    return subprocess.run(
        [sys.executable, "-m", "textlake", *args], cwd=REPO, env=env, capture_output=True, text=True, timeout=600
    )


def test_wordcount_and_sort_from_the_command_line(scratch):
    corpus = os.path.join(scratch, "corpus.txt")
    with open(corpus, "w", encoding="utf-8") as f:
        f.write("1\tThe cat sat. The cat sat\n2\tthe dog (don't) sat\n")
    done = _run("wordcount", corpus, os.path.join(scratch, "wc"), "2")
    assert done.returncode == 0, done.stderr[-2000:]
    assert json.loads(done.stdout.strip().splitlines()[-1]) == {"total": 11, "distinct_words": 6}
    assert len(glob.glob(os.path.join(scratch, "wc", "part-*"))) == 2

    done = _run("sort", os.path.join(scratch, "wc"), os.path.join(scratch, "sorted"))
    assert done.returncode == 0, done.stderr[-2000:]
    assert glob.glob(os.path.join(scratch, "sorted", "part-*"))


def test_unknown_job_prints_usage():
    done = _run("no-such-job")
    assert done.returncode == 2
    assert "wordcount" in done.stdout
