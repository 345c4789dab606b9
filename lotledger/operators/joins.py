"""An equi-join that handles skewed join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotledger.operators.sizing import fits_broadcast

# Keys are counted in this many hash buckets, so detecting hot keys shuffles and collects very little data.
HASH_BUCKETS = 4096

# A bucket is salted when it exceeds both this fraction of all rows and this row count.
HOT_BUCKET_FRACTION = 0.001
HOT_ROWS = 10_000


def skew_aware_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``facts``, whose keys may be skewed, to a ``lookup`` table with few rows per key.

    The lookup table is broadcast if it is known to be small. Otherwise one scan of the facts' key columns detects hot
    keys. Their fact rows are salted across several tasks, and only the corresponding lookup rows are replicated.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``spread_by`` lists columns that distinguish fact rows
    with the same key (default: all columns). The salt is a hash of them, so partitioning is stable across task retries.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup can't keep unmatched table rows: {how}")
    join_keys = list(join_keys)
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), join_keys, how)

    salt_counts = {} if facts.isStreaming else _compute_salt_counts(facts, join_keys)
    if not salt_counts:
        return facts.join(lookup, join_keys, how)

    salt_count_map = F.map_from_arrays(
        F.lit(list(salt_counts)), F.lit(list(salt_counts.values()))
    )
    num_salts = F.coalesce(F.try_element_at(salt_count_map, _slot(join_keys)), F.lit(1))
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.hash(*(spread_by or facts.columns)), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_lookup, [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _slot(join_keys: Sequence[str]) -> Column:
    """Return the join key's hash bucket. Keys are cast to string so both sides agree even if their integer types differ."""
    return F.pmod(
        F.hash(*[F.col(key).cast("string") for key in join_keys]), F.lit(HASH_BUCKETS)
    )


def _compute_salt_counts(facts: DataFrame, join_keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salts for each hot bucket. Collects at most ``HASH_BUCKETS`` rows to the driver."""
    bucket_counts = dict(facts.groupBy(_slot(join_keys)).count().collect())
    rows_per_salt = max(HOT_ROWS, HOT_BUCKET_FRACTION * sum(bucket_counts.values()))
    return {
        bucket: math.ceil(count / rows_per_salt)
        for bucket, count in bucket_counts.items()
        if count > rows_per_salt
    }
