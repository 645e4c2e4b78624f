"""The split between rows that models learn from and rows kept to judge them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that no model may learn from; false for a NULL id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def may_teach(doc_id: Column) -> Column:
    """Rows to learn from: those with an id that is not held out."""
    return doc_id.isNotNull() & ~held_out(doc_id)
