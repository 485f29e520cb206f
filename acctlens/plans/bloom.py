"""A size-bounded Bloom filter for id sets that are too large to broadcast."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acctlens.plans.scratch import materialize_measured

MAY_MATCH = "_may_match"

# Size of a row of two longs in a broadcast table.
_BYTES_PER_WORD = 48
# Above this fraction of set bits, the false positive rate exceeds 20%.
_MAX_FILL_RATIO = 0.6


def _word(id_col: str, num_words: int) -> str:
    return f"pmod(shiftright(xxhash64({id_col}), 18), {num_words})"


def _bitmask_expr(id_col: str) -> str:
    """Return SQL for a three-bit mask from the 18 hash bits not used for the word index."""
    bits = (
        f"shiftleft(1L, int(shiftright(xxhash64({id_col}), {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return f"({' | '.join(bits)})"


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter in which each id sets three bits in one of ``words`` 64-bit words.

    A membership test takes one lookup, with no false negatives and few false positives. Spark's
    runtime filters do not help here, as they are not applied to an outer join's preserved side.
    """

    table: DataFrame
    words: int

    @classmethod
    def of(cls, ids: DataFrame, size_bytes: int) -> "BloomFilter | None":
        """Build a filter on ``acct``, or return ``None`` if ``size_bytes`` is too small to help."""
        num_words = size_bytes // _BYTES_PER_WORD
        if num_words == 0:
            return None
        by_word = ids.groupBy(F.expr(f"{_word('acct', num_words)} AS _word"))
        table, set_bits = materialize_measured(
            by_word.agg(F.expr(f"bit_or({_bitmask_expr('acct')}) AS _bits")),
            "coalesce(sum(bit_count(_bits)), 0)",
        )
        return (
            cls(table, num_words)
            if set_bits <= _MAX_FILL_RATIO * 64 * num_words
            else None
        )

    def mark(self, df: DataFrame, columns: Iterable[str]) -> DataFrame:
        """Add ``MAY_MATCH``, which is false only if none of the columns holds a member."""
        flagged = df.withColumn(MAY_MATCH, F.lit(False))
        for name in columns:
            join_condition = F.expr(f"_word = {_word(name, self.words)}")
            might_contain = f"({_bitmask_expr(name)} & ~coalesce(_bits, 0L)) = 0"
            flagged = (
                flagged.join(F.broadcast(self.table), join_condition, "left")
                .withColumn(MAY_MATCH, F.expr(f"{MAY_MATCH} OR {might_contain}"))
                .drop("_word", "_bits")
            )
        return flagged
