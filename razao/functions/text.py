"""Text repair and normalization for ERP free text."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cp1252_upper_half() -> tuple[str, str]:
    """Characters Windows-1252 places at bytes 0x80-0x9F, and the Latin-1 characters with those byte values.

    Built from Python's standard codec instead of a hand-written table; the five
    bytes Windows-1252 leaves undefined (0x81, 0x8D, 0x8F, 0x90, 0x9D) are skipped.
    """
    cp1252, latin1 = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        cp1252.append(ch)
        latin1.append(chr(b))
    return "".join(cp1252), "".join(latin1)


CP1252_SPECIALS, LATIN1_CONTROLS = _cp1252_upper_half()

# Every character Windows-1252 can encode: ASCII, Latin-1 above 0x9F and its specials.
_CP1252_ONLY = "^[\\x{00}-\\x{7F}\\x{A0}-\\x{FF}" + "".join(f"\\x{{{ord(c):04X}}}" for c in CP1252_SPECIALS) + "]*\\z"


def repair_mojibake(col: Column | str) -> Column:
    """Undo UTF-8 text that was decoded as Windows-1252 ('aÃ§Ã£o' -> 'ação').

    A value is replaced when it encodes to Windows-1252 (every character in
    that code page), the resulting bytes are valid UTF-8, and they decode to a
    different string. Otherwise (ASCII, text with characters outside the code
    page, bytes that are not UTF-8) it is returned unchanged; NULL stays NULL.
    Built only from JVM expressions: the code page is applied as a character
    translation to Latin-1 followed by a Latin-1 encode.
    """
    c = F.col(col) if isinstance(col, str) else col
    encodable = c.rlike(_CP1252_ONLY)
    # The guard sits inside the encode's input: Spark may evaluate a shared
    # subexpression before the surrounding condition.
    latin1 = F.when(encodable, F.translate(c, CP1252_SPECIALS, LATIN1_CONTROLS)).otherwise(F.lit(""))
    raw = F.encode(latin1, "ISO-8859-1")
    decoded = raw.cast("string")
    fixed = F.when(encodable & F.is_valid_utf8(decoded) & (decoded != c), decoded)
    return F.coalesce(fixed, c)


@F.pandas_udf(T.StringType())
def _nfc(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalize_text(col: Column | str) -> Column:
    """Canonical form for comparing free text.

    Unicode NFC (composed accents), upper case, leading and trailing white
    space removed and every run of space, tab, CR or LF collapsed to one space.
    NFC has no built-in Spark function, so it alone runs in an Arrow-batched
    pandas function; the rest stays in the JVM.
    """
    c = F.col(col) if isinstance(col, str) else col
    collapsed = F.regexp_replace(F.upper(_nfc(c)), "[ \\t\\r\\n]+", " ")
    return F.regexp_replace(collapsed, "^ | $", "")
