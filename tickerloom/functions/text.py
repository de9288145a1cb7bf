"""String trimming and splitting helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, including non-breaking spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_QUOTED_CELL = r'"[^"]*+(?:""[^"]*+)*+"'


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. By default, ``trim`` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def ascii_words(text: Column) -> Column:
    """Extract ASCII alphanumeric tokens in order. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit("[A-Za-z0-9]+"), 0)


def csv_cells(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted cells."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.rlike(rf"\A{_QUOTED_CELL}\z"), unescaped).otherwise(cell)

    cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_CELL}|[^,]*+),"), 1
    )
    return F.when(line.contains('"'), F.transform(cells, unquote)).otherwise(
        F.split(line, ",")
    )
