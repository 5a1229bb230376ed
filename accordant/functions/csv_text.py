"""CSV parsing for files and uploads, as column expressions over a file's bytes and text.

``from_csv`` requires the same schema and delimiter for all rows. These vary by upload, so uploads are
parsed with regexes that take the delimiter from a column. All quantifiers are possessive, which
keeps matching linear in the length of the text.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Supported delimiters in order of preference, and the sample size used to detect them.
DELIMITERS = (",", ";", "\t")
SNIFF_BYTES = 8192
BYTE_ORDER_MARK = b"\xef\xbb\xbf"
UTF_8 = "utf-8-sig"
LATIN_1 = "latin-1"

# In these patterns, D is a placeholder for the delimiter.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_LENIENT_FIELD = rf' *+(?:"{_QUOTED_TEXT}"?+)?+[^D\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_LENIENT_FIELD}(?:D{_LENIENT_FIELD})*+"
_DELIMITED_FIELD = rf'D *+((?:"{_QUOTED_TEXT}")?+[^D]*+)'
_LEADING_QUOTE = rf'\A"({_QUOTED_TEXT})"'
# Quotes can simply be stripped when they enclose whole fields with no embedded delimiters or quotes.
_SIMPLE_FIELD = r'(?:"[^"D]*+"|(?! )[^"D]*+)'
_SIMPLE_RECORD = rf"\A{_SIMPLE_FIELD}(?:D{_SIMPLE_FIELD})*+\z"
_CLOSED_FIELD = rf' *+(?:"{_QUOTED_TEXT}"|(?!"))[^D\r\n]*+'
_CLOSED_TEXT = rf"\A{_CLOSED_FIELD}(?:[D\r\n]{_CLOSED_FIELD})*+\z"


def _build_pattern(template: str, delimiter: Column) -> Column:
    return F.replace(F.lit(template), F.lit("D"), delimiter)


def detect_encoding(content: Column) -> Column:
    """Return UTF-8 if the content is valid UTF-8, otherwise Latin-1, which accepts any byte sequence."""
    return F.when(F.is_valid_utf8(content.cast("string")), UTF_8).otherwise(LATIN_1)


def has_byte_order_mark(content: Column) -> Column:
    return F.substring(content, 1, len(BYTE_ORDER_MARK)) == F.lit(BYTE_ORDER_MARK)


def detect_delimiter(content: Column) -> Column:
    """Return the most frequent delimiter in the first ``SNIFF_BYTES`` bytes of the file."""
    sample = F.decode(F.substring(content, 1, SNIFF_BYTES), "ISO-8859-1")
    # Removing the most frequent delimiter leaves the shortest string.
    candidates = [
        F.struct(
            F.octet_length(F.replace(sample, F.lit(delimiter))).alias("remainder"),
            F.lit(preference).alias("preference"),
            F.lit(delimiter).alias("delimiter"),
        )
        for preference, delimiter in enumerate(DELIMITERS)
    ]
    return F.least(*candidates)["delimiter"]


def decode_text(content: Column) -> Column:
    """Decode the content using its detected encoding, stripping any byte order mark."""
    body = F.substr(
        content,
        F.when(has_byte_order_mark(content), len(BYTE_ORDER_MARK) + 1).otherwise(1),
    )
    return F.coalesce(
        F.try_validate_utf8(body.cast("string")), F.decode(body, "ISO-8859-1")
    )


def split_records(text: Column, delimiter: Column) -> Column:
    """Split text into raw records, skipping empty lines. Line breaks inside quotes do not end a record."""
    return F.regexp_extract_all(text, _build_pattern(_RECORD, delimiter), 0)


def ends_inside_quote(text: Column, delimiter: Column) -> Column:
    """Return whether the text ends in an unterminated quoted field. It must start at a record boundary."""
    return ~F.regexp_like(text, _build_pattern(_CLOSED_TEXT, delimiter))


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into fields, dropping each field's leading spaces and then unquoting it."""
    raw_fields = F.regexp_extract_all(
        F.concat(delimiter, record), _build_pattern(_DELIMITED_FIELD, delimiter), 1
    )
    is_simple = F.regexp_like(record, _build_pattern(_SIMPLE_RECORD, delimiter))
    unquoted = F.when(is_simple, F.split(F.replace(record, F.lit('"')), delimiter))
    return (
        F.when(
            record.contains('"'), unquoted.otherwise(F.transform(raw_fields, _unquote))
        )
        .when(record.contains(F.concat(delimiter, F.lit(" "))), raw_fields)
        .otherwise(F.split(F.ltrim(record), delimiter))
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(field, _LEADING_QUOTE, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, _LEADING_QUOTE, "")
    return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(field)


def record_pattern(delimiter: str) -> re.Pattern:
    """Compile the regex used by :func:`split_records`, for inspecting the start of a file in Python."""
    return re.compile(_RECORD.replace("D", delimiter))


def parse_fields(record: str, delimiter: str) -> list[str]:
    """Split a record like :func:`split_fields`, for inspecting the start of a file in Python."""
    raw_fields = re.findall(
        _DELIMITED_FIELD.replace("D", delimiter), delimiter + record
    )
    return [
        re.sub(_LEADING_QUOTE, lambda match: match[1].replace('""', '"'), field)
        for field in raw_fields
    ]
