"""Word tokenization and bigram generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName, column

# Matches two or more consecutive Unicode letters, numbers or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}+"


def words(text: ColumnOrName) -> Column:
    """Tokenize text into lowercase words, preserving order. Null is treated as an empty string."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(column(text), F.lit(""))), F.lit(TOKEN_PATTERN), 0
    )


def append_bigrams(tokens: ColumnOrName) -> Column:
    """Return the tokens followed by their space-joined bigrams."""
    tokens = column(tokens)
    bigram_count = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(tokens, 1, bigram_count),
        F.slice(tokens, 2, bigram_count),
        lambda first, second: F.concat(first, F.lit(" "), second),
    )
    return F.concat(tokens, bigrams)
