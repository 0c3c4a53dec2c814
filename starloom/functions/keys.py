"""Keys of the star schema.

* Record keys make file-local record numbers global: ``file_id * stride + id``.
  Customer, seller, product and sale keys are all built this way, so their
  numbers only mean something together with the table they key.
* Checksum keys identify stores and suppliers by their attributes: the unsigned
  CRC-32 of the UTF-8 bytes of the values joined by ``|``, NULL read as ``''``.
  CRC-32 collides with a 50% chance at about 77,000 entities, so ``wide_key``
  offers a 60-bit alternative from MD5 for larger entity lists.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"
DEFAULT_STRIDE = 1000


def _joined(cols) -> Column:
    parts = [F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def record_key(file_id: Column, local_id: Column, stride: int = DEFAULT_STRIDE) -> Column:
    """``file_id * stride + local_id`` as bigint; NULL if either part is NULL."""
    return file_id.cast("bigint") * F.lit(stride).cast("bigint") + local_id.cast("bigint")


def checksum_key(*cols) -> Column:
    """Unsigned CRC-32 of the values joined by ``|``, NULL read as ``''``.

    Column order matters. Seven NULLs or seven empty strings give 1463542826.
    """
    return F.crc32(_joined(cols)).cast("bigint")


def wide_key(*cols) -> Column:
    """A 60-bit key: the first 15 hex digits of the MD5 of the joined values."""
    return F.conv(F.substring(F.md5(_joined(cols)), 1, 15), 16, 10).cast("bigint")
