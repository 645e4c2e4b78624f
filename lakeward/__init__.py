"""lakeward: a Spark-native review lake.

Lands delimited and JSON review files, profiles them, cleans them into a
year-partitioned processed zone (quarantine, row-loss gate, deduplication,
masking, derived features), builds curated marts and serves them through
Spark SQL. Every step is a DataFrame operator made of Spark built-ins.
"""

__version__ = "0.1.0"
