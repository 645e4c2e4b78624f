"""Column expressions built from Spark built-ins."""

from lakeward.functions.casts import lenient_bigint, lenient_int
from lakeward.functions.features import (
    derive_review_features,
    epoch_to_calendar,
    safe_ratio,
    score_band,
)
from lakeward.functions.masking import mask_personal_fields, redact_column, salted_hash

__all__ = [
    "derive_review_features",
    "epoch_to_calendar",
    "lenient_bigint",
    "lenient_int",
    "mask_personal_fields",
    "redact_column",
    "safe_ratio",
    "salted_hash",
    "score_band",
]
