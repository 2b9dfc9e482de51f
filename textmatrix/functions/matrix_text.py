"""The ``tag,row,col,value`` line format of a matrix pair."""

from pyspark.sql import Column
from pyspark.sql.functions import col, substring_index, when

# Tag 0 is the left operand A and tag 1 the right operand B.
TAG_A, TAG_B = 0, 1

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
# Matches a tag, two indices and an optionally space-padded value. Extra fields are ignored.
CELL_LINE_PATTERN = rf"\A[01],[0-9]++,[0-9]++, *+{DECIMAL_PATTERN} *+(?:,|\z)"


def is_cell_line(line_col: str) -> Column:
    """Return whether a line matches the cell format."""
    return col(line_col).rlike(CELL_LINE_PATTERN)


def parse_cell_fields(line_col: str) -> list[Column]:
    """Parse a column of text lines into ``tag, i, j, v`` columns.

    ``tag`` is null unless the first field is exactly ``0`` or ``1``. The numeric fields are only
    valid where ``is_cell_line`` is true; in those rows, a null index indicates 64-bit overflow.
    """

    def get_field(position: int) -> Column:
        return substring_index(substring_index(line_col, ",", position), ",", -1)

    tag = substring_index(line_col, ",", 1)
    return [
        when(tag == str(TAG_A), TAG_A).when(tag == str(TAG_B), TAG_B).alias("tag"),
        get_field(2).try_cast("long").alias("i"),
        get_field(3).try_cast("long").alias("j"),
        get_field(4).try_cast("double").alias("v"),
    ]
