"""Tables that the operators write between steps, and small filters built from columns."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeward.workspace import new_run_dir

_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation,
    and later steps know the table's true size. The shuffle files behind the
    table are not needed any more, so Spark drops them once it is written.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    before = spark.conf.get(_DROP_SHUFFLES, None)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_DROP_SHUFFLES)
        else:
            spark.conf.set(_DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


# 2**17 words of 64 bits: 1 MB, whatever the number of values.
FILTER_WORDS = 1 << 17
LARGEST_FILTER_WORDS = 1 << 20


def filter_words(n_values: int) -> int:
    """The size of a filter with 16 bits for each value, between 1 and 8 MB."""
    return min(LARGEST_FILTER_WORDS, max(FILTER_WORDS, 1 << (n_values // 4).bit_length()))


def membership_filter(df: DataFrame, value: str, size: int = FILTER_WORDS) -> np.ndarray:
    """A bit map of the values' hashes, of ``size`` words (a power of two): small enough to go to every task.

    A value that was put in always passes. With very many values others pass
    too, so an exact join has to follow; the map only spares it most rows.
    """
    v = F.col(value)
    bits = (
        df.filter(v.isNotNull())
        .groupBy(F.expr(f"CAST({value} & {size - 1} AS INT)").alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftright({value}, 20) & 63 AS INT))")).alias("bits"))
        .toPandas()
    )
    words = np.zeros(size, dtype=np.uint64)
    words[bits["word"].to_numpy(dtype=np.int64)] = bits["bits"].to_numpy(dtype=np.int64).view(np.uint64)
    return words


def passes(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which unsigned hashes may be among the filter's values."""
    bit = (hashes >> np.uint64(20)) & np.uint64(63)
    return (words[hashes & np.uint64(len(words) - 1)] >> bit) & np.uint64(1) == 1


def hex_digest(text: Column) -> Column:
    """SHA-256 in lower-case hex; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)
