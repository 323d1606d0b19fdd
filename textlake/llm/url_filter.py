"""Allow and block web addresses by wildcard rules, all matched at once with bit masks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (host and path prefix, verdict): a rule covers the host and its subdomains.
SITE_RULES = (
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
    ("net/es/", "block"), ("net/fr/", "block"),
)
# What makes a page useless for a text corpus: words in host names of spam,
# gambling, drug and adult sites, path segments of pages without prose, and
# endings of files that hold no text.
HOST_WORDS = ("spam", "casino", "gambling", "poker", "pills", "viagra", "porn", "escorts", "torrent", "warez")
SEGMENTS = (
    "login", "logout", "signin", "signup", "register", "account", "cart", "basket", "checkout", "wishlist", "search", "calendar",
    "print", "share", "wp-admin", "wp-login.php", "wp-json", "cgi-bin",
)
FILE_TYPES = (
    "avi", "bmp", "css", "dmg", "exe", "gif", "gz", "ico", "iso", "jpeg", "jpg", "js", "mov", "mp3", "mp4", "png", "rar", "svg", "tar",
    "ttf", "wav", "webm", "webp", "woff", "woff2", "zip",
)


def blocking_wildcards(
    host_words: Sequence[str] = HOST_WORDS, segments: Sequence[str] = SEGMENTS, file_types: Sequence[str] = FILE_TYPES
) -> tuple[tuple[str, str], ...]:
    """Wildcards that block hosts with a word, paths with a segment, and files of a type in lower or upper case.

    ``*`` stays inside the host or a path segment, ``**`` goes on over slashes.
    """
    patterns = [p for w in host_words for p in (f"*{w}*", f"*{w}*/**")]
    patterns += [p for s in segments for p in (f"*/{s}", f"*/{s}/**", f"*/**/{s}", f"*/**/{s}/**")]
    patterns += [f"*/**.{e}" for t in file_types for e in (t, t.upper())]
    return tuple((p, "block") for p in patterns)


# For addresses that no site rule covers.
WILDCARDS = blocking_wildcards()


class GlobSet:
    """Shift-And automaton for many anchored glob patterns, packed side by side into 64-bit words.

    Bit i of the state is set while the text read so far matches its pattern up
    to literal i.  One step shifts all patterns by one literal, keeps those
    that accept the byte, and keeps bits waiting in a wildcard where they are.
    """

    def __init__(self, patterns: Sequence[str]):
        accept: list[int] = []
        first: list[int] = []
        star: list[int] = []  # 0: none, 1: *, 2: ** after this literal
        self.ends: list[int] = []
        for pattern in patterns:
            # A marker byte before every text gives a leading wildcard a literal to wait on.
            first.append(len(accept))
            accept.append(0)
            star.append(0)
            for part in pattern.encode():
                if part == ord("*"):
                    star[-1] = min(2, star[-1] + 1)
                else:
                    accept.append(part)
                    star.append(0)
            self.ends.append(len(accept) - 1)
        self.words = max(1, -(-len(accept) // 64))
        self.accepts = np.zeros((256, self.words), np.uint64)
        self.stays = np.zeros((256, self.words), np.uint64)
        self.start = np.zeros(self.words, np.uint64)
        bit = lambda i: np.uint64(1 << (i % 64))
        for i, byte in enumerate(accept):
            if i in first:
                self.start[i // 64] |= bit(i)
            else:
                self.accepts[byte, i // 64] |= bit(i)
            if star[i]:
                self.stays[:, i // 64] |= bit(i)
            if star[i] == 1:
                self.stays[ord("/"), i // 64] &= ~bit(i)

    def matches(self, texts: Sequence[bytes]) -> np.ndarray:
        """A boolean row per text with a column per pattern."""
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        flat = np.frombuffer(b"".join(texts) + b"\0", np.uint8)
        starts = (np.cumsum(lengths) - lengths)[order]
        state = np.tile(self.start, (len(texts), 1))
        left = len(texts)
        ordered = lengths[order]
        for at in range(int(lengths.max(initial=0))):
            while left and ordered[left - 1] <= at:
                left -= 1
            byte = flat[starts[:left] + at]
            now = state[:left]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:left] = (shifted & self.accepts[byte]) | (now & self.stays[byte])
        found = np.empty((len(texts), len(self.ends)), bool)
        for k, end in enumerate(self.ends):
            found[order, k] = (state[:, end // 64] >> np.uint64(end % 64)) & np.uint64(1)
        return found


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path``; both empty for a null url or one without ``://``."""
    rest = F.expr(f"CASE WHEN instr(`{url}`, '://') > 0 THEN substring(`{url}`, instr(`{url}`, '://') + 3) ELSE '' END")
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return pages.withColumn("_rest", rest).withColumns({
        "host": F.translate(F.regexp_extract("_rest", "^[^/?#]*", 0), upper, upper.lower()),
        "path": F.regexp_extract("_rest", "^[^/?#]*([^?#]*)", 1),
    }).drop("_rest")


def filter_urls(
    pages: DataFrame, url: str = "url", site_rules: Sequence[tuple[str, str]] = SITE_RULES,
    wildcards: Sequence[tuple[str, str]] = WILDCARDS, default: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``, replacing columns of those names.

    The longest site rule that fits gives rule and verdict.  Where none fits,
    ``rule`` is null and the verdict is that of the first matching wildcard, or
    ``default``.  An address with neither host nor path matches no rule.
    """
    # ".a.b/path" lets one pattern cover a host and its subdomains.
    globs = ["*." + rule + "**" for rule, _ in site_rules] + [pattern for pattern, _ in wildcards]
    by_length = sorted(range(len(site_rules)), key=lambda k: (-len(site_rules[k][0].encode()), k))
    prepared = with_host_and_path(pages.drop("host", "path", "rule", "verdict"), url)
    schema = prepared.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(None).cast("string")}).schema

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = GlobSet(globs)
        for batch in batches:
            known = batch["host"].ne("") | batch["path"].ne("")
            texts = [f".{h}{p}".encode() if k else b"" for h, p, k in zip(batch["host"], batch["path"], known)]
            found = automaton.matches(texts)
            rule = np.full(len(batch), None, object)
            verdict = np.full(len(batch), default, object)
            for k in reversed(range(len(wildcards))):
                verdict[found[:, len(site_rules) + k]] = wildcards[k][1]
            for k in reversed(by_length):
                rule[found[:, k]], verdict[found[:, k]] = site_rules[k]
            yield batch.assign(rule=rule, verdict=verdict)

    return prepared.mapInPandas(judge, schema)
