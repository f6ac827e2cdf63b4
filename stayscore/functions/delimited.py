"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader silently repairs malformed quotes, drops empty lines and needs the field count
in advance. Ingestion must report such lines instead, and schema inference must handle lines with
any number of fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_PLAIN_TEXT = r'[^",]*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|{_PLAIN_TEXT})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_TEXT_AFTER_COMMA = rf',"?+((?<="){_QUOTED_TEXT}|{_PLAIN_TEXT})"?+'


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip outer quotes, returning null if quoting is malformed.

    Inner quotes remain escaped (doubled), which does not affect fields parsed as numbers.
    """
    regex_fields = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_TEXT_AFTER_COMMA)
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_LINE), regex_fields
    )


def field_text(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by :func:`split_fields`."""
    return F.replace(field, F.lit('""'), F.lit('"'))


def field_value(field: Column) -> Column:
    """Like :func:`field_text`, but return null for an empty field, quoted or not."""
    return F.when(field != "", field_text(field))
