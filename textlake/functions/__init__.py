"""Built-in Spark column expressions that encode the corpus rules."""

from textlake.functions.text import (
    DELIMITER_RUN,
    LINE_BREAK,
    TOKEN_DELIMITERS,
    count_occurrences,
    label,
    lines,
    lower_tokens,
    text_or_empty,
    tokens,
    trigram_at,
)
from textlake.functions.values import (
    body_payload,
    key_of,
    key_value_line,
    parse_count,
    percent_encode,
    reply_outcome,
    reply_succeeded,
    value_of,
)

__all__ = [
    "DELIMITER_RUN",
    "LINE_BREAK",
    "TOKEN_DELIMITERS",
    "body_payload",
    "count_occurrences",
    "key_of",
    "key_value_line",
    "label",
    "lines",
    "lower_tokens",
    "parse_count",
    "percent_encode",
    "reply_outcome",
    "reply_succeeded",
    "text_or_empty",
    "tokens",
    "trigram_at",
    "value_of",
]
