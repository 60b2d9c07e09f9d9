"""Text cleaning expressions: Unicode trimming, mis-decoding repair, cause matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (the characters Python's str.strip removes), and the
# byte-order mark that may open a value.
UNICODE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680,
    0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007, 0x2008, 0x2009, 0x200A,
    0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
))
BOM = "\ufeff"

# cp1252 characters of the 0x80-0x9F block, and the Latin-1 code points of the
# same bytes; translating one to the other lets a Latin-1 encode stand for cp1252.
_CP1252_HIGH = "€‚ƒ„…†‡ˆ‰Š‹ŒŽ‘’“”•–—˜™š›œžŸ"
_CP1252_BYTES = "".join(
    chr(b) for b in (
        0x80, 0x82, 0x83, 0x84, 0x85, 0x86, 0x87, 0x88, 0x89, 0x8A, 0x8B, 0x8C, 0x8E,
        0x91, 0x92, 0x93, 0x94, 0x95, 0x96, 0x97, 0x98, 0x99, 0x9A, 0x9B, 0x9C, 0x9E, 0x9F,
    )
)


def clean_text(col: Column | str) -> Column:
    """Strip Unicode white space and a leading byte-order mark; blank becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.rtrim(F.ltrim(c, F.lit(UNICODE_SPACE + BOM)), F.lit(UNICODE_SPACE))
    return F.nullif(stripped, F.lit(""))


def repair_text(col: Column | str) -> Column:
    """Undo UTF-8 text that was decoded as cp1252 (``ClientÃ¨le`` -> ``Clientèle``).

    Only text holding ``Ã`` or ``â`` is touched. It is mapped back to its bytes and
    decoded as UTF-8; when the bytes are not valid UTF-8 the input is kept.
    """
    c = F.col(col) if isinstance(col, str) else col
    as_bytes = F.translate(c, _CP1252_HIGH, _CP1252_BYTES)
    # Control characters U+0080 to U+009F have no cp1252 byte, so text with them was not decoded from it.
    encodable = as_bytes.rlike(r"^[\x{00}-\x{FF}]*$") & ~c.rlike(r"[\x{80}-\x{9F}]")
    decoded = F.try_validate_utf8(F.encode(as_bytes, "ISO-8859-1").cast("string"))
    suspicious = c.contains("Ã") | c.contains("â")
    return F.when(suspicious & encodable, F.coalesce(decoded, c)).otherwise(c)


def canonical_cause(
    col: Column | str,
    tracked: Sequence[str],
    fallback: Column | None = None,
) -> Column:
    """First tracked cause found as a case-sensitive substring of the repaired text.

    Unmatched text gives ``fallback``; by default the repaired text itself.
    """
    repaired = repair_text(col)
    out = repaired if fallback is None else fallback
    for cause in reversed(tuple(tracked)):
        out = F.when(repaired.contains(cause), F.lit(cause)).otherwise(out)
    return out
