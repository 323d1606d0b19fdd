"""Column expressions for counts, key/value lines and search-index traffic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textlake.functions.text import as_col, text_or_empty

# A count as written in an item/count file: optional sign, ASCII digits,
# leading zeros allowed, nothing else (no white space, no decimal point).
STRICT_INTEGER = r"^[+-]?[0-9]+\z"


def parse_count(text: str | Column, what: str = "count") -> Column:
    """Read a count as a signed 64-bit decimal integer, failing the job otherwise.

    A value that is not an optional sign followed by digits, or that does not
    fit in 64 bits, raises an error in the task, so the whole job fails and
    returns nothing rather than a silently wrong sum.
    """
    raw = as_col(text)
    parsed = raw.try_cast("bigint")
    bad = raw.isNull() | ~raw.rlike(STRICT_INTEGER) | parsed.isNull()
    message = F.concat(F.lit(f"malformed {what}: '"), F.coalesce(raw, F.lit("NULL")), F.lit("'"))
    return F.when(bad, F.raise_error(message).cast("bigint")).otherwise(parsed)


def key_of(line: str | Column) -> Column:
    """Everything before the first tab of a line, or the whole line without one."""
    return F.substring_index(as_col(line), "\t", 1)


def value_of(line: str | Column) -> Column:
    """Everything after the first tab of a line, later tabs kept; '' without one."""
    col = as_col(line)
    at = F.instr(col, "\t")
    return F.when(at > 0, F.substring(col, at + 1, F.length(col))).otherwise(F.lit(""))


def key_value_line(key: str | Column, value: str | Column) -> Column:
    """``key⇥value`` text; an empty value still gets its tab."""
    return F.concat(as_col(key), F.lit("\t"), text_or_empty(value))


# JSON white space around names, colons and values.
_WS = r"[ \t\r\n]*"
# A reply counts as a success when it holds a "successful" member with an
# integer value of at least 1 and a "failed" member with the value 0.
SUCCESSFUL_AT_LEAST_ONE = r'"successful"' + _WS + ":" + _WS + r"0*[1-9][0-9]*(?![0-9.eE])"
FAILED_ZERO = r'"failed"' + _WS + ":" + _WS + r"-?0+(?![0-9.eE])"


def reply_succeeded(response: str | Column) -> Column:
    """True when a search-index reply reports a successful load, else False.

    Null and empty replies, error objects and HTML pages are failures.
    """
    body = text_or_empty(response)
    return body.rlike(SUCCESSFUL_AT_LEAST_ONE) & body.rlike(FAILED_ZERO)


def reply_outcome(response: str | Column) -> Column:
    """'success' or 'fail' for a search-index reply."""
    return F.when(reply_succeeded(response), F.lit("success")).otherwise(F.lit("fail"))


def percent_encode(text: str | Column) -> Column:
    """Percent-encode text as UTF-8 for a URL path segment.

    ASCII letters, digits and ``- . _ ~`` stay; every other byte becomes
    ``%XX`` with upper-case hex.  ``url_encode`` follows HTML form rules, so
    its three differences are put right: a space (written ``+``; a real plus
    is ``%2B``) becomes ``%20``, ``*`` is encoded and ``~`` is kept.
    """
    encoded = F.url_encode(as_col(text))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def body_payload(text: str | Column) -> Column:
    """A JSON object with the single member ``body``; NULL text gives ''."""
    return F.to_json(F.struct(text_or_empty(text).alias("body")))
