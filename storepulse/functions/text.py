"""Column expressions for text processing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space, plus the separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that CSV tools write for missing values; matches pandas' default NA values.
MISSING_VALUE_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, which may come from a file and contain dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` removes only spaces."""
    # Trimming decodes the whole string. Most strings start and end with visible ASCII and can skip it.
    starts_visible, ends_visible = (
        F.substring(text.cast("binary"), pos, 1).between(b"!", b"~") for pos in (1, -1)
    )
    return F.when(starts_visible & ends_visible, text).otherwise(
        F.btrim(text, F.lit(WHITESPACE))
    )


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def marker_as_null(text: Column) -> Column:
    """Replace strings that exactly match a missing-value marker with null."""
    return F.when(~text.isin(*MISSING_VALUE_MARKERS), text)


def folded(text: Column) -> Column:
    """Normalize manually entered names and ids for matching by trimming spaces and lowercasing."""
    return F.lower(F.trim(text))


def words(text: Column) -> Column:
    """Tokenize lowercased text into runs of Unicode letters, in order. Null text gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def word_bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent words, joined by a space."""
    bigram_count = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(
        F.slice(tokens, 1, bigram_count),
        F.slice(tokens, 2, bigram_count),
        lambda first, second: F.concat_ws(" ", first, second),
    )


def fingerprint(text: Column) -> Column:
    """Return a 32-byte SHA-256 digest, used to compare texts without shuffling or storing them."""
    return F.unhex(F.sha2(text, 256))
