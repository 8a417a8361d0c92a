"""Detection of skewed keys before a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64

# Number of hash buckets per shuffle partition used to count keys.
BUCKETS_PER_PARTITION = 32

# Buckets up to this size cannot overload a task, however small the other buckets are.
FEW_ROWS = 4096


def detect_skewed_keys(df: DataFrame, key_col: str) -> Column | None:
    """Return a predicate matching all rows with a skewed key, or None if there is no skew.

    The predicate selects hash buckets with more than twice the average row count, so it also
    matches some rare keys. Any unmatched key has at most `FEW_ROWS` rows or a sixteenth of an
    average shuffle partition. The key column is scanned once, and only the counts are collected.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = BUCKETS_PER_PARTITION * num_partitions
    bucket = pmod(xxhash64(key_col), num_buckets)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(FEW_ROWS, 2 * sum(bucket_sizes.values()) / num_buckets)
    skewed_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return bucket.isin(skewed_buckets) if skewed_buckets else None
