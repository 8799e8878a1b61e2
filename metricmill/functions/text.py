"""Label normalization, word tokenization and number formatting for messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from metricmill.functions import ColumnOrName, as_column

# A word is a run of two or more Unicode letters, digits or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"

UNDEFINED = "n/a"


def clean_label(value: ColumnOrName) -> Column:
    """Cast to a trimmed, lowercase string, returning null if it is empty."""
    return F.lower(F.nullif(F.trim(as_column(value).cast("string")), F.lit("")))


def clean_label_sql(column: str) -> str:
    """Return ``clean_label`` for a string column as a SQL expression that can be persisted."""
    return f"lower(nullif(trim({column}), ''))"


def words(text: ColumnOrName) -> Column:
    """Tokenize the full text into lowercase words, in order; null gives an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_PATTERN), 0
    )


def format_or_na(pattern: str, value: Column) -> Column:
    """Format the value with a ``printf`` pattern, or return ``n/a`` if it is null."""
    return F.when(value.isNull(), UNDEFINED).otherwise(F.format_string(pattern, value))
