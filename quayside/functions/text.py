"""String width rules measured in UTF-8 bytes (``varchar(n)`` widths)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_length(text: Column) -> Column:
    """Length of a string in UTF-8 bytes (NULL stays NULL)."""
    return F.octet_length(text)


def cut_to_bytes(text: Column, width: int) -> Column:
    """Longest prefix of whole characters that fits in ``width`` UTF-8 bytes.

    The value is cut as bytes; if the cut splits a character, the partial
    character's bytes are dropped.  A UTF-8 continuation byte has the bit
    pattern ``10xxxxxx``; the cut moves back over at most three of them and
    also drops the lead byte when the character did not fit whole.
    Values within the width, and NULL, are returned unchanged.
    """
    raw = F.encode(text, "UTF-8")
    head = F.substring(raw, 1, width)
    # A character is whole if the byte after the cut is not a continuation byte.
    nxt = F.substring(raw, width + 1, 1)
    next_is_cont = (F.conv(F.hex(nxt), 16, 10).cast("int").bitwiseAND(0xC0)) == 0x80
    # Scan back from the end of ``head`` for the lead byte of the split character.
    lead_pos = F.lit(None).cast("int")
    for back in range(0, 4):
        pos = width - back
        b = F.conv(F.hex(F.substring(raw, pos, 1)), 16, 10).cast("int")
        is_lead = b.bitwiseAND(0xC0) != 0x80
        lead_pos = F.when(lead_pos.isNull() & is_lead & F.lit(pos >= 1), F.lit(pos)).otherwise(lead_pos)
    trimmed = F.when(next_is_cont, F.substring(raw, 1, F.greatest(lead_pos - 1, F.lit(0)))).otherwise(head)
    return F.when(F.octet_length(text) <= width, text).otherwise(F.decode(trimmed, "UTF-8"))
