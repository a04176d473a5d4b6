"""Column expressions for decoding binary file content to text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Byte-order marks (BOMs).
UTF8_BOM = b"\xef\xbb\xbf"
UTF16_BE_BOM = b"\xfe\xff"
UTF16_LE_BOM = b"\xff\xfe"

# Matches a leading single-line XML declaration and any whitespace after it.
XML_DECLARATION_PATTERN = r"(?i)\A<\?xml[^\n]*?\?>[ \t\r\n]*"

# Complete 16-bit code units with no unpaired surrogates, matched against one character per byte.
_VALID_UTF16_PATTERNS = {
    UTF16_BE_BOM: r"(?s)\A(?:[^\xD8-\xDF].|[\xD8-\xDB].[\xDC-\xDF].)*+\z",
    UTF16_LE_BOM: r"(?s)\A(?:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+\z",
}


def decode(content: Column) -> Column:
    """Decode as UTF-16 if the BOM indicates it, otherwise as strict UTF-8.

    Strips the BOM and returns null for invalid input.

    Spark's ``decode`` fails the task on malformed input, so UTF-16 is validated before it is
    decoded. Invalid UTF-16 falls through to UTF-8, where its BOM alone makes it invalid.
    """
    byte_string = F.decode(content, "ISO-8859-1")
    is_utf16_be, is_utf16_le = (
        (F.substring(content, 1, 2) == F.lit(bom)) & byte_string.rlike(pattern)
        for bom, pattern in _VALID_UTF16_PATTERNS.items()
    )
    has_utf8_bom = F.substring(content, 1, 3) == F.lit(UTF8_BOM)
    utf8_bytes = F.when(has_utf8_bom, F.substr(content, F.lit(4))).otherwise(content)
    return F.when(is_utf16_be | is_utf16_le, F.decode(content, "UTF-16")).otherwise(
        F.try_validate_utf8(utf8_bytes.cast("string"))
    )


def file_text(content: Column) -> Column:
    """Decode the file and strip its XML declaration.

    This keeps fingerprints independent of both the encoding and the declaration.
    """
    return F.regexp_replace(decode(content), XML_DECLARATION_PATTERN, "")
