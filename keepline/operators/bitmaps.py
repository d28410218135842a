"""Set membership tests that broadcast the set as bitmaps (one bit per integer) to avoid shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    shiftright,
    substring,
)

MAX_BROADCAST_BITS = 2**28

_BLOCK_POWER = 12
_BLOCK_BITS = 2**_BLOCK_POWER


def add_membership_flag(
    df: DataFrame, members: DataFrame, keys: Sequence[str], n_bits: int, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether each row's ``keys`` occur in ``members``.

    The last key must be a zero-based integer index, and ``n_bits`` is the size of the key space. Above
    ``MAX_BROADCAST_BITS``, the broadcast hint is omitted and Spark chooses the join strategy.
    """
    *group_keys, index_col = keys
    block = shiftright(index_col, _BLOCK_POWER).alias("_block")
    bit = col(index_col) % _BLOCK_BITS
    # Repartition before aggregating; otherwise every task would shuffle a partial bitmap for every block.
    bitmaps = (
        members.select(*group_keys, block, bit.alias("_bit"))
        .repartition(*group_keys, "_block")
        .groupBy(*group_keys, "_block")
        .agg(
            substring(bitmap_construct_agg("_bit"), 1, _BLOCK_BITS // 8).alias(
                "_bitmap"
            )
        )
    )
    if n_bits <= MAX_BROADCAST_BITS:
        bitmaps = broadcast(bitmaps)
    byte = conv(F.hex(substring("_bitmap", (bit / 8).cast("int") + 1, 1)), 16, 10).cast(
        "int"
    )
    is_member = getbit(byte, (bit % 8).cast("int")).eqNullSafe(1)
    joined = df.select("*", block).join(bitmaps, [*group_keys, "_block"], "left")
    return joined.select(*df.columns, is_member.alias(flag_col))
