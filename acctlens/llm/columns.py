"""Native expressions on the columns that a caller names."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from acctlens.functions.expressions import identifier


def column(name: str) -> Column:
    return F.col(identifier(name))


def text_or_empty(name: str) -> Column:
    """A text column in which null counts as empty."""
    return F.coalesce(column(name).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else. On pure ASCII the far faster ``lower`` does the same."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )
