"""Efficient sorting on string keys.

Spark sorts on an eight-byte prefix of the first column and compares full rows only on a tie. IDs such
as ``OL-00000015258`` share that prefix, so every comparison ties. Windows and sort-merge joins only need
equal keys to be adjacent, so they can sort by the key's hash first, which rarely ties.
"""

from pyspark.sql import Window, WindowSpec
from pyspark.sql.functions import expr

_TAIL_BYTES = 8


def key_hash(*keys: str) -> str:
    """Return a SQL hash expression to sort by before ``keys``. It never replaces them, so collisions are harmless."""
    return f"hash({', '.join(keys)})"


def key_tail(key: str) -> str:
    """Return SQL for the key's trailing bytes, an alternative to ``key_hash`` for rows shuffled after sorting.

    Sequential IDs stay adjacent, and their similar rows compress better.
    """
    return f"substring(binary(string({key})), -{_TAIL_BYTES})"


def key_head(key: str) -> str:
    """Return SQL for the bytes before ``key_tail``. Splitting on bytes is lossless, even for invalid UTF-8."""
    return f"substring(binary({key}), 1, octet_length({key}) - {_TAIL_BYTES})"


def window_by(*keys: str) -> WindowSpec:
    """Return a window equivalent to ``Window.partitionBy(*keys)``, optimized for high-cardinality keys."""
    return Window.partitionBy(expr(key_hash(*keys)), *keys)
