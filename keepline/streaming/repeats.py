"""Deduplication of redelivered records in a stream."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf


def deduplicate_stream(updates_df: DataFrame, key: str = "update_id") -> DataFrame:
    """Deduplicate a stream on a non-null ``key``, however late duplicates arrive. Only keys are kept in state.

    Streaming ``dropDuplicates`` has no map-side combine, so all copies of a repeatedly resent update
    would be shuffled to one task. An aggregation has one, but append mode requires a watermark, which would
    drop late rows. Each Arrow batch is therefore deduplicated by key before the shuffle.
    """

    @arrow_udf("boolean")
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        is_first = np.zeros(len(keys), bool)
        is_first[
            np.unique(keys.to_numpy(zero_copy_only=False), return_index=True)[1]
        ] = True
        return pa.array(is_first)

    return updates_df.filter(
        is_first_in_batch.asNondeterministic()(key)
    ).dropDuplicates([key])
