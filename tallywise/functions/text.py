"""Feature extraction for short strings such as names. Null input returns null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    split,
    upper,
    when,
)

# A title is a run of letters between a space and a full stop, as in "Surname, Mrs. Given".
TITLE_PATTERN = r" ([A-Za-z]+)\."


def word_count(column: str) -> Column:
    """Count words by splitting on single spaces, so a double space adds an empty word."""
    return array_size(split(column, " "))


def prefix_token_count(column: str, prefix: str) -> Column:
    """Count the whitespace-delimited tokens that start with `prefix` (case-sensitive)."""
    match_count = regexp_count(column, lit(rf"(?<!\S){re.escape(prefix)}"))
    return when(~col(column).contains(prefix), 0).otherwise(match_count)


def first_match(column: str, pattern: str) -> Column:
    """Extract the first capture group of the first match of `pattern`, or null if there is no match."""
    return get(regexp_extract_all(column, lit(pattern), 1), 0)


def uppercase_key(parts: Sequence[Column | str]) -> Column:
    """Join the parts with underscores into an uppercase key, or return null if any part is null."""
    delimited_parts = [item for part in parts for item in (lit("_"), part)][1:]
    return upper(concat(*delimited_parts))
