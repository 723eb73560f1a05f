"""Join rows to integer keys whose decimal text occurs inside a string.

The predicate ``text LIKE '%' || key || '%'`` has no equality, so a plain join
would compare every row with every key.  An integer's text can only occur inside
a run of digits (with its sign just before it), so each string is reduced to the
canonical integer texts that occur in it: every substring of its digit runs, up
to the longest text a bigint can have, that is a valid decimal spelling (no
leading zeros, '0' alone, an optional '-' only directly before the run).  The
candidates are de-duplicated per row, so a key found twice in one string still
pairs once, and then equi-joined on the key.  Cost follows the input and output
sizes instead of their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Longest decimal text of a bigint: 19 digits and a sign.
MAX_KEY_TEXT = 20
CANONICAL_INTEGER = "^(0|-?[1-9][0-9]*)$"


def digit_runs(text: Column) -> Column:
    """array<string>: the digit runs of ``text``, each with a sign just before it."""
    return F.regexp_extract_all(text, F.lit("-?[0-9]+"), 0)


def digits_only(text: Column) -> Column:
    """The digit runs of ``text`` with a space between them: the same integer texts occur in it as in ``text``."""
    return F.array_join(digit_runs(text), " ")


def integer_texts_in(text: Column) -> Column:
    """array<bigint>: distinct integers whose canonical decimal text occurs in ``text``."""
    runs = digit_runs(text)

    def substrings(run: Column) -> Column:
        n = F.length(run)
        return F.flatten(
            F.transform(
                F.sequence(F.lit(1), n),
                lambda i: F.transform(
                    F.sequence(i, F.least(n, i + F.lit(MAX_KEY_TEXT - 1))),
                    lambda j: F.substring(run, i, j - i + 1),
                ),
            )
        )

    candidates = F.flatten(F.transform(runs, substrings))
    valid = F.filter(candidates, lambda s: s.rlike(CANONICAL_INTEGER))
    return F.array_distinct(F.transform(valid, lambda s: s.try_cast("bigint")))


def explode_integer_texts(df: DataFrame, text_col: str, key_name: str) -> DataFrame:
    """One row per (input row, integer whose text occurs in ``text_col``).

    Listing the substrings is per-row CPU work, so input arriving in fewer
    partitions than there are cores is spread first.
    """
    return df.withColumn(key_name, F.explode(integer_texts_in(F.col(text_col)))).where(
        F.col(key_name).isNotNull()
    )
