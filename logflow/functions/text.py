"""String helpers for null handling, tokenization, token masking and XML escaping."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    element_at,
    format_string,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

WILDCARD = "<*>"

# Reserved XML characters and their entities. The ampersand must come first to avoid double escaping.
XML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#39;"}
# Control characters, excluding null, tab, line feed, carriage return and next line.
_CONTROL_CHARS = r"\x01-\x08\x0b\x0c\x0e-\x1f\x7f-\x84\x86-\x9f"


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def remove_suffix(text: Column, suffix: str) -> Column:
    return when(
        text.endswith(suffix), left(text, length(text) - len(suffix))
    ).otherwise(text)


def byte_size(text: Column | str) -> Column:
    """Return the UTF-8 size in bytes, or 0 for null."""
    return octet_length(null_to_empty(text))


def count_newlines(text: Column | str) -> Column:
    """Return the number of newlines, or 0 for null."""
    return byte_size(text) - byte_size(replace(text, lit("\n")))


def lines(text: Column | str) -> Column:
    """Split text on newlines. A trailing newline adds no extra line, and empty text gives an empty array."""
    parts = split(text, "\n")
    is_last_empty = element_at(parts, -1) == ""
    return F.slice(parts, 1, array_size(parts) - is_last_empty.cast("int"))


def split_on_whitespace(text: Column | str) -> Column:
    """Split text into tokens on ASCII whitespace. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(r"\S+"), 0)


def shape(text: Column | str) -> Column:
    """Mask tokens that contain a digit with ``<*>``, and join all tokens with single spaces."""
    # The lookbehind and possessive quantifiers keep matching linear on very long tokens.
    masked = regexp_replace(
        null_to_empty(text), r"(?<!\S)[^\s0-9]*+[0-9]\S*+", WILDCARD
    )
    return array_join(split_on_whitespace(masked), " ")


def xml_escape(text: Column | str) -> Column:
    """Escape reserved XML characters. Null gives an empty string."""
    escaped = null_to_empty(text)
    for character, entity in XML_ENTITIES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def escape_control_chars(text: Column) -> Column:
    """Replace control characters with numeric character references such as ``&#x1b;``."""

    def escape_part(part: Column) -> Column:
        return when(
            part.rlike(f"^[{_CONTROL_CHARS}]"), format_string("&#x%x;", F.ascii(part))
        ).otherwise(part)

    parts = regexp_extract_all(text, lit(f"[{_CONTROL_CHARS}]|[^{_CONTROL_CHARS}]+"), 0)
    return array_join(transform(parts, escape_part), "")
