"""SimHash fingerprints and multi-index blocking keys for shingle windows, using built-in expressions.

The index follows Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012).
"""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_SHINGLES = 63
NUM_BLOCKS = 4

_BLOCK_BITS = 64 // NUM_BLOCKS
# The 64 counters of a fingerprint are packed into longs: first as nibbles, which hold the bit counts of seven shingles
# without overflowing into the sign bit, and then as bytes.
_RUN = 7
_NIBBLE_LSB_MASK = 0x1111111111111111
_BYTE_LSB_MASK = 0x0101010101010101


def with_fingerprint(windows: DataFrame, hashes_col: str) -> DataFrame:
    """Replace an array of at most ``MAX_SHINGLES`` hashes with its ``fingerprint``, their bitwise majority."""
    other_cols = [name for name in windows.columns if name != hashes_col]
    run_starts = range(0, MAX_SHINGLES, _RUN)

    def build_count_expr(start: int, lane: int) -> str:
        votes = (
            f"(coalesce(get({hashes_col}, {start + i}), 0L) >>> {lane} & {_NIBBLE_LSB_MASK}L)"
            for i in range(_RUN)
        )
        return f"if(size({hashes_col}) > {start}, {' + '.join(votes)}, 0L) AS tally_{start}_{lane}"

    def build_majority_expr(bit: int) -> str:
        counts = (
            f"(tally_{start}_{bit % 4} >>> {bit & 4} & {0x0F * _BYTE_LSB_MASK}L)"
            for start in run_starts
        )
        return f"(((head_start + {' + '.join(counts)}) >>> 6 & {_BYTE_LSB_MASK}L) << {bit})"

    # Bias each counter so that it reaches 64 exactly when it has a majority. Computing the bias in a higher-order
    # function keeps the counts out of whole-stage code generation, whose single method would be too long for the JIT.
    bias_expr = f"transform(array(size({hashes_col})), n -> (63 - n div 2) * {_BYTE_LSB_MASK}L)[0] AS head_start"
    counts_df = windows.selectExpr(
        *other_cols,
        bias_expr,
        *(build_count_expr(start, lane) for start in run_starts for lane in range(4)),
    )
    # Make the column non-nullable so that the optimizer doesn't push a null check down through all the counts.
    return counts_df.selectExpr(
        *other_cols,
        f"coalesce({' | '.join(map(build_majority_expr, range(8)))}, 0L) AS fingerprint",
    )


def explode_blocks(df: DataFrame, fingerprint_col: str) -> DataFrame:
    """Explode each row into one row per fingerprint ``block``, encoded as the block index followed by its bits."""
    blocks = (
        F.shiftrightunsigned(fingerprint_col, i * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        for i in range(NUM_BLOCKS)
    )
    keys = F.array(
        *(
            bits.bitwiseOR(block_index << _BLOCK_BITS)
            for block_index, bits in enumerate(blocks)
        )
    )
    return df.withColumn("block", F.explode(keys))


def build_flip_masks(radius: int) -> list[list[int]]:
    """Return the XOR masks that generate each block's neighbours.

    A block fails to match only if it differs by at least one more bit than its masks flip. These thresholds sum to
    ``radius + 1``, so a fingerprint within the Hamming radius matches on at least one block.
    """
    mismatch_thresholds = [
        len(range(block, radius + 1, NUM_BLOCKS)) for block in range(NUM_BLOCKS)
    ]
    bits = [1 << bit for bit in range(_BLOCK_BITS)]
    return [
        [sum(flipped) for n in range(threshold) for flipped in combinations(bits, n)]
        for threshold in mismatch_thresholds
    ]


def explode_neighbour_blocks(blocks: DataFrame, radius: int) -> DataFrame:
    """Expand :func:`explode_blocks` rows to all neighbouring blocks. Any fingerprint within ``radius`` matches at least one."""
    flip_masks = F.from_json(F.lit(str(build_flip_masks(radius))), "array<array<long>>")
    exploded_df = blocks.withColumn(
        "mask",
        F.explode(F.get(flip_masks, F.shiftright("block", _BLOCK_BITS).cast("int"))),
    )
    return exploded_df.withColumn(
        "block", F.col("block").bitwiseXOR(F.col("mask"))
    ).drop("mask")
