"""The masking salt is a secret: it comes from configuration, never from code."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Spark leaves settings with "secret" in their name out of its logs.
SALT_CONF = "spark.lakeward.masking.secret"
SALT_ENV = "LAKEWARD_MASKING_SALT"


class SaltNotConfigured(RuntimeError):
    """Raised when no masking salt is configured."""


def masking_salt(spark: SparkSession) -> str:
    """The salt from the session conf or, failing that, the environment."""
    salt = spark.conf.get(SALT_CONF, None) or os.environ.get(SALT_ENV)
    if salt is None:
        raise SaltNotConfigured(f"set {SALT_CONF} or the {SALT_ENV} environment variable")
    return salt
