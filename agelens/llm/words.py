"""Lower-case words of a text, as bytes, and Arrow batch helpers shared by the text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Every ASCII byte that is neither a digit nor a letter becomes a space; A-Z becomes a-z.
# Bytes of 128 and more belong to letters outside ASCII and stay.
_WORD_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text: runs of ASCII digits, letters and all characters outside ASCII, A-Z in lower case."""
    return text.translate(_WORD_BYTES).split()


def slices(batches, rows: int = 1000):
    """The same rows in smaller batches, so that a task holds the results of few texts at a time."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)


def texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes; null is empty."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def extended(rows: DataFrame, ddl: str) -> StructType:
    """The schema of `rows` with more columns after its own."""
    return StructType([*rows.schema.fields, *StructType.fromDDL(ddl).fields])
