"""Bloom filter that separates unmatched rows before a join would shuffle them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

# Maximum number of 4 KB bitmap pages, regardless of the number of keys (32 MB in total).
PAGES = 8192
_PAGE_BITS = 8 * 4096


def split_by_bloom_filter(
    rows: DataFrame, key: Sequence[Column], lookup_keys: DataFrame, temp_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into possible matches on ``key`` and definite non-matches.

    ``lookup_keys`` has one column per key component, with matching types. ``temp_col`` must not be
    a column of ``rows``. Each lookup key sets one bit of a broadcast bitmap, so there are no false
    negatives. The false positive rate is 4% at 10 million keys and 31% at 100 million.
    """
    page, bit = _place(lookup_keys.columns)
    # Repartition before aggregating, since keys are much cheaper to shuffle than bitmap pages.
    positions = lookup_keys.select(page.alias("number"), bit.alias("bit")).repartition(
        "number"
    )
    pages = positions.groupBy("number").agg(bitmap_construct_agg("bit").alias("bits"))
    pages = broadcast(pages.select(struct("number", "bits").alias(temp_col)))

    page, bit = _place(key)
    joined = rows.join(pages, page == col(temp_col).number, "left")
    byte = substring(col(temp_col).bits, shiftright(bit, 3) + 1, 1)
    is_set = getbit(conv(F.hex(byte), 16, 10).cast("int"), bit % 8).eqNullSafe(1)
    return joined.filter(is_set).drop(temp_col), joined.filter(~is_set).drop(temp_col)


def _place(key: Sequence[Column | str]) -> tuple[Column, Column]:
    """Hash a key to a page index and a bit offset within that page."""
    key_hash = xxhash64(*key)
    page = pmod(shiftright(key_hash, 32), lit(PAGES))
    return page.cast("int"), pmod(key_hash, lit(_PAGE_BITS)).cast("int")
