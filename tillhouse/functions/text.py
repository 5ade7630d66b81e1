"""Character encodings and text normalization."""

from __future__ import annotations

import codecs
import string

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.functions.quoting import identifier, literal
from tillhouse.schema import MISSING_TEXT

LATIN_1 = "latin-1"
WINDOWS_1252 = "windows-1252"
UTF_8 = "utf-8"

# Spark doesn't support Windows-1252. It differs from Latin-1 only in bytes 0x80 to 0x9F, so it is read as
# Latin-1 and that range is remapped afterwards. Its five undefined bytes are left unchanged.
_SPARK_CHARSETS = {"iso8859-1": "ISO-8859-1", "cp1252": "ISO-8859-1", "utf-8": "UTF-8"}
_C1_CONTROL_CHARS = "".join(map(chr, range(0x80, 0xA0)))
_WINDOWS_1252_CHARS = "".join(
    c.encode(LATIN_1).decode(WINDOWS_1252, "ignore") or c for c in _C1_CONTROL_CHARS
)


def spark_charset(encoding: str) -> str:
    """Return the charset Spark should use to read ``encoding``. Apply ``finish_decoding`` after reading."""
    try:
        return _SPARK_CHARSETS[codecs.lookup(encoding).name]
    except LookupError:
        raise ValueError(
            f"encoding must be {LATIN_1}, {WINDOWS_1252} or {UTF_8}, not {encoding!r}"
        ) from None


def finish_decoding(column: str, encoding: str) -> Column:
    """Remap Windows-1252 characters in text read with ``spark_charset(encoding)``. No-op for other encodings."""
    col_sql = identifier(column)
    if codecs.lookup(encoding).name != "cp1252":
        return expr(col_sql)
    remapped = f"translate({col_sql}, {literal(_C1_CONTROL_CHARS)}, {literal(_WINDOWS_1252_CHARS)})"
    return expr(rf"if({col_sql} RLIKE r'[\x80-\x9f]', {remapped}, {col_sql})")


def normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    trimmed = f"trim({identifier(column)})"
    ascii_lowercased = (
        f"translate({trimmed}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return expr(
        f"if(length({trimmed}) = octet_length({trimmed}), lower({trimmed}), {ascii_lowercased})"
    )


def is_known_id(column: str) -> Column:
    """Return a filter for stored IDs that are neither null nor the ``nan`` placeholder."""
    return expr(f"{identifier(column)} != {literal(MISSING_TEXT)}")
