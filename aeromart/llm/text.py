"""Column expressions for document text."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    replace,
    sha2,
    size,
    split,
    substring,
    translate,
    unhex,
    when,
)


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z, using an equivalent fast path for pure ASCII text."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, without regex matching."""
    for whitespace_char in string.whitespace.replace(" ", ""):
        text = replace(text, lit(whitespace_char), lit(" "))
    return size(array_remove(split(text, " "), "")).cast("long")


def fingerprint(text: Column) -> Column:
    """Hash the text to a 128-bit join key; 64-bit hashes would collide across billions of texts."""
    return substring(unhex(sha2(text, 256)), 1, 16)
