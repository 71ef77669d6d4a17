"""Join texts to a sparse lookup table while shuffling as little text as possible.

On a large corpus the lookup is too big to broadcast, and a regular join would shuffle every text even
though most have no match. A size-bounded Bloom filter on the lookup's join keys identifies nearly all
unmatched rows before the shuffle. False positives only add rows to the join input, so results are exact.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    substring,
    xxhash64,
)

from lowtide.operators.joins import MAX_BROADCAST_BYTES, fits_broadcast, salted_join
from lowtide.runtime.workspace import checkpointed

MAX_BITMAP_BITS = 8 * MAX_BROADCAST_BYTES
# Gives a false positive rate of about 3%.
_BITS_PER_KEY = 32
_MAY_MATCH = "_may_match"


def join_texts(
    texts: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: Literal["left", "inner"] = "left",
) -> DataFrame:
    """Join wide rows to a materialized ``lookup`` on ``key``, which must have the same type on both sides.

    A small lookup is broadcast. Otherwise only rows that pass a Bloom filter are shuffled, with skewed keys
    salted by ``spread_by``. If the lookup is too large for the filter to be selective, all rows are shuffled.
    """
    if texts.select(key).dtypes != lookup.select(key).dtypes:
        raise ValueError(
            f"{key} must have the same type on both sides, or equal keys would hash differently."
        )
    if fits_broadcast(lookup):
        return texts.join(broadcast(lookup), key, how)
    lookup_count = lookup.count()
    if lookup_count > MAX_BITMAP_BITS:
        return salted_join(texts, lookup, [key], spread_by, how)

    flagged_df = _with_bloom_filter_flag(
        texts, lookup, key, min(_BITS_PER_KEY * lookup_count, MAX_BITMAP_BITS)
    )
    joined_df = salted_join(
        flagged_df.filter(_MAY_MATCH).drop(_MAY_MATCH), lookup, [key], spread_by, how
    )
    if how == "inner":
        return joined_df
    return joined_df.unionByName(
        flagged_df.filter(~col(_MAY_MATCH)).drop(_MAY_MATCH), allowMissingColumns=True
    )


def _with_bloom_filter_flag(
    texts: DataFrame, lookup: DataFrame, key: str, n_bits: int
) -> DataFrame:
    """Flag rows whose key may be in ``lookup``, using a single-hash Bloom filter of ``n_bits`` bits."""
    slot = pmod(xxhash64(key), lit(n_bits)) + 1
    bucket = bitmap_bucket_number(slot).alias("_page")
    bit_position = bitmap_bit_position(slot)
    bitmaps = checkpointed(
        lookup.groupBy(bucket).agg(bitmap_construct_agg(bit_position).alias("_bitmap"))
    )
    byte = substring("_bitmap", shiftright(bit_position, 3).cast("int") + 1, 1)
    is_set = getbit(
        conv(F.hex(byte), 16, 10).cast("int"), (bit_position % 8).cast("int")
    ).eqNullSafe(1)
    texts_with_bitmap = texts.select("*", bucket).join(
        broadcast(bitmaps), "_page", "left"
    )
    return texts_with_bitmap.select(*texts.columns, is_set.alias(_MAY_MATCH))
