"""Word splitting and batching shared by the text operators that run in Python workers.

Texts are handled as UTF-8 bytes: ``bytes.translate`` and ``bytes.split`` work in
C, lower-case only A-Z and split only on ASCII, so the result does not depend on
a locale or a Unicode version.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

#: Digits, ASCII letters and every byte of a non-ASCII character belong to words.
WORD_BYTES = bytes(b for b in range(256) if b >= 0x80 or chr(b).isalnum())
#: Lower-cases A-Z and turns every other ASCII character into a space.
LOWER_WORDS = bytes(ord(chr(b).lower()) if b < 0x80 and chr(b).isalnum() else b if b >= 0x80 else 0x20 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of digits, letters and non-ASCII characters."""
    return text.translate(LOWER_WORDS).split()


def text_column(batch: pa.RecordBatch, name: str = "text") -> list[bytes]:
    """A string column as UTF-8 bytes; NULL counts as an empty text."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def runs(texts: list[bytes], limit: int = 2_000_000) -> Iterator[slice]:
    """Cut a batch into runs of about ``limit`` bytes, which bounds a worker's memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= limit:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
