"""Tokenizers and helpers for the word/TAG text format. Token order and duplicates are always preserved."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode letters, numbers and the underscore. Java's \w matches only ASCII.
WORD_CHARACTERS = r"\p{L}\p{N}_"


def tokenize_on_spaces(text: Column | str, keep_empty: bool = False) -> Column:
    """Split text on spaces and line breaks, preserving case, punctuation and tabs."""
    tokens = F.split(
        F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" ")),
        " ",
    )
    return tokens if keep_empty else F.array_remove(tokens, "")


def tokenize_words(text: Column | str, keep_empty: bool = False) -> Column:
    """Extract lowercased runs of word characters. ``keep_empty`` emits '' for a leading or trailing delimiter."""
    if keep_empty:
        return F.split(F.lower(text), f"[^{WORD_CHARACTERS}]+")
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{WORD_CHARACTERS}]+"), 0)


def tokenize_words_and_punctuation(
    text: Column | str, lowercase: bool = True
) -> Column:
    """Split text into runs of word characters and single non-word characters, dropping Unicode whitespace."""
    pattern = rf"[{WORD_CHARACTERS}]+|\P{{IsWhite_Space}}"
    return F.regexp_extract_all(F.lower(text) if lowercase else text, F.lit(pattern), 0)


def remove_stopwords(tokens: Column | str, stopwords: Iterable[str]) -> Column:
    """Remove stop words and tokens that consist of a single ASCII punctuation mark or symbol."""
    excluded_tokens = sorted({*stopwords, *string.punctuation})
    return F.filter(tokens, lambda token: ~token.isin(excluded_tokens))


def format_tagged(tokens: Column | str, tags: Column | str) -> Column:
    """Format parallel token and tag arrays as space-separated ``word/TAG`` items."""
    return F.array_join(
        F.zip_with(tokens, tags, lambda token, tag: F.concat_ws("/", token, tag)), " "
    )


def parse_tagged(text: Column | str) -> tuple[Column, Column]:
    """Parse ``word/TAG`` text into word and tag arrays.

    Each item is split on its last slash, so ``1/2/NUM`` yields the word ``1/2``. Items with no slash are skipped.
    """
    pattern = F.lit(r"(?U)(?<!\S)(\S*)/(\S*)")
    return F.regexp_extract_all(text, pattern, 1), F.regexp_extract_all(
        text, pattern, 2
    )
