"""Postcode hashing, content digests and HMAC pseudonymization."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_WEIGHTS = (2**96, 2**64, 2**32, 1)
_GROUP_DIGITS = 9
_GROUP = 10**_GROUP_DIGITS

_SHA256_BLOCK_BYTES = 64


def hex_to_decimal(digest: Column) -> Column:
    """Convert a 32-digit hex string to a decimal string without leading zeros.

    The result has up to 39 digits, one more than Spark's maximum decimal precision, so the four 32-bit
    words are combined using long multiplication in base 10^9. Every partial sum stays below 2^63.
    """
    words = [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]

    def sum_partial_products(group_index: int) -> Column:
        factors = [weight // _GROUP**group_index % _GROUP for weight in _WORD_WEIGHTS]
        return sum(word * factor for word, factor in zip(words, factors) if factor)

    total = sum_partial_products(0)
    lower_groups = []
    for group_index in (1, 2, 3):
        lower_groups.insert(
            0, F.lpad((total % _GROUP).cast("string"), _GROUP_DIGITS, "0")
        )
        total = sum_partial_products(group_index) + F.call_function(
            "div", total, F.lit(_GROUP)
        )
    return F.regexp_replace(
        F.concat(total.cast("string"), *lower_groups), r"\A0+(?=.)", ""
    )


def postcode_hash(postcode: Column) -> Column:
    """Return the MD5 of the UTF-8 postcode as an unsigned big-endian integer, formatted as a decimal string.

    The hash is unsalted and postcodes have low cardinality, so it works as a join key but provides no privacy.
    """
    return hex_to_decimal(F.md5(postcode))


def sha256(content: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of ``content``, used to compare values without shuffling them in full."""
    return F.unhex(F.sha2(content, 256))


def hash_text_columns(column_names: Sequence[str]) -> Column:
    """Hash several string columns into one digest. Lengths are included to keep column boundaries unambiguous."""
    lengths = (F.coalesce(F.octet_length(name), F.lit(-1)) for name in column_names)
    return sha256(F.concat_ws(",", *lengths, *column_names))


def hmac_pads(key: bytes) -> tuple[bytes, bytes]:
    """Return the inner and outer padded keys for HMAC-SHA-256 (RFC 2104)."""
    if len(key) > _SHA256_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    padded_key = key.ljust(_SHA256_BLOCK_BYTES, b"\0")
    return bytes(byte ^ 0x36 for byte in padded_key), bytes(
        byte ^ 0x5C for byte in padded_key
    )


def hmac_sha256(text: Column, inner_pad: Column, outer_pad: Column) -> Column:
    """Return the hex-encoded HMAC of ``text``, using the padded keys from :func:`hmac_pads`."""
    inner_digest = sha256(F.concat(inner_pad, text.cast("binary")))
    return F.sha2(F.concat(outer_pad, inner_digest), 256)
