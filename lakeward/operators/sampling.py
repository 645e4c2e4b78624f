"""Random samples for local profiling and trial runs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sample_rows(df: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Keep each row independently with probability ``fraction`` (Bernoulli).

    Rows are unchanged and repeats are sampled separately. The same seed over
    the same input and partitioning gives the same sample.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
