"""String trimming and normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's trim removes only U+0020.
_WHITE_SPACE_CODE_POINTS = (
    *range(0x0009, 0x000E),
    0x0020,
    0x0085,
    0x00A0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODE_POINTS))


def strip(text: Column) -> Column:
    """Trim Unicode whitespace. Most values have none, so checking both ends first is cheaper."""
    whitespace = F.lit(WHITE_SPACE)
    is_padded = whitespace.contains(text.substr(1, 1)) | whitespace.contains(
        text.substr(-1, 1)
    )
    return F.when(is_padded, F.btrim(text, whitespace)).otherwise(text)


def normalize(value: Column) -> Column:
    """Convert a value to a trimmed, lowercase string. Null becomes the empty string."""
    return F.coalesce(F.lower(strip(value.cast("string"))), F.lit(""))


def anchor_pattern(pattern: str) -> str:
    """Anchor a regex so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def anchor_padded_pattern(pattern: str) -> str:
    """Anchor a regex to the entire string, allowing leading and trailing whitespace."""
    return anchor_pattern(rf"\p{{IsWhite_Space}}*+(?:{pattern})\p{{IsWhite_Space}}*+")
