"""Column expressions for the corpus text rules.

Every expression here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors; nothing goes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 13 token delimiters: CR, LF, tab, space, comma, pipe, both parentheses,
# both angle brackets, apostrophe, period and colon.  Everything else,
# including quotes, no-break spaces and ! ? ; - / [ ], belongs to a token.
TOKEN_DELIMITERS = "\r\n\t ,|()<>'.:"

# A run of one or more delimiters, as a Java regular expression.
DELIMITER_RUN = r"[\r\n\t ,|()<>'.:]+"

# A line break: CRLF counts as one break, a lone CR or a lone LF as one each.
LINE_BREAK = r"\r\n|\r|\n"

# A single line break at the very end of a text.
TRAILING_BREAK = r"(?:\r\n|\r|\n)\z"


def as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_or_empty(text: str | Column) -> Column:
    """A NULL text reads as the empty string."""
    return F.coalesce(as_col(text), F.lit(""))


def tokens(text: str | Column) -> Column:
    """Array of the tokens of a text, case kept, in order of occurrence.

    Splitting at delimiter runs leaves an empty string at either end when the
    text starts or ends with a delimiter; those are removed, so a token is
    never empty and a text without tokens gives an empty array.
    """
    return F.array_remove(F.split(text_or_empty(text), DELIMITER_RUN, -1), "")


def lower_tokens(text: str | Column) -> Column:
    """Array of the lower-cased tokens of a text.

    Lower-casing uses the full Unicode mapping (the JVM's root-locale
    ``toLowerCase``): ``İ`` becomes ``i`` plus a combining dot and a
    word-final ``Σ`` becomes ``ς``.  Final-sigma depends on the neighbouring
    letters, so the mapping must see each token on its own.  Replacing every
    delimiter run by one space gives exactly that: a space is neither a cased
    nor a case-ignorable character, so it isolates each token's context, and
    one ``lower`` over the whole text then equals lower-casing token by token
    without a per-element lambda.
    """
    spaced = F.regexp_replace(text_or_empty(text), DELIMITER_RUN, " ")
    return F.array_remove(F.split(F.lower(spaced), " ", -1), "")


def lines(text: str | Column) -> Column:
    """Array of the lines of a text, as a text-file reader sees them.

    Lines end at CRLF, a lone CR or a lone LF.  A break at the very end adds
    no line, an empty text is one empty line and blank lines between breaks
    are kept.
    """
    body = F.regexp_replace(text_or_empty(text), TRAILING_BREAK, "")
    return F.split(body, LINE_BREAK, -1)


def trigram_at(line_tokens: Column, pos: Column) -> Column:
    """The trigram starting at 0-based ``pos``: that token and the next two, space-joined.

    Used with ``posexplode`` of the token array, keeping positions below
    ``size - 2``; the array stays in the row, so no second pass or shuffle is
    needed to pair each token with its successors.
    """
    return F.concat_ws(" ", line_tokens[pos], line_tokens[pos + 1], line_tokens[pos + 2])


def count_occurrences(text: str | Column, needle: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of a literal in a text.

    ``replace`` removes every match scanning left to right, each match
    resuming after the previous one, so the number of removed characters
    divided by the needle's length is the match count.  Texts without the
    needle are answered 0 by a plain ``contains`` test, which stops at the
    first match and copies nothing.
    """
    if not needle:
        raise ValueError("the needle must not be empty")
    body = text_or_empty(text)
    removed = F.length(body) - F.length(F.replace(body, F.lit(needle), F.lit("")))
    hits = F.floor(removed / F.lit(len(needle))).cast("bigint")
    return F.when(body.contains(F.lit(needle)), hits).otherwise(F.lit(0).cast("bigint"))


def label(title: str | Column, doc_id: str | Column) -> Column:
    """The ``title[id]`` label of a titled result row."""
    return F.concat(as_col(title), F.lit("["), as_col(doc_id), F.lit("]"))
