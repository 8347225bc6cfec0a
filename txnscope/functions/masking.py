"""Keyed tokens that stand for a value without revealing it."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def keyed_token(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a value's text in lowercase hex, from built-in functions; null has a token too.

    Equal values have equal tokens.  Without the secret no token can be worked out, not
    even by trying all values.  The secret is part of the query plan, so plans and event
    logs of the job must be kept as safe as the secret itself.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit("")).cast("binary")
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
