"""Parse CSV lines into arrays of cells, for files whose schema is known only from their header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Possessive quantifiers prevent backtracking, so both patterns run in linear time on long cells.
_CELL_AFTER_COMMA = r',((?:"[^"]*+"?+)*+[^,]*+)'
_QUOTED_PART = r'^"((?:[^"]++|"")*+)"?+'


def split_cells(line: Column) -> Column:
    """Split a CSV line into untrimmed cells.

    Double-quoted cells may contain commas. Embedded quotes are escaped by doubling.
    """
    raw_cells = regexp_extract_all(concat(lit(","), line), lit(_CELL_AFTER_COMMA))
    unquoted_cells = transform(raw_cells, _unquote)
    return when(line.contains('"'), unquoted_cells).otherwise(split(line, ","))


def cell_at(cells: str, position: str) -> Column:
    """Return the cell at a 1-based position, or null if empty, missing or the position is 0."""
    return expr(f"nullif(get({cells}, {position} - 1), '')")


def _unquote(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, _QUOTED_PART, 1), lit('""'), lit('"'))
    return concat(unescaped, regexp_replace(cell, _QUOTED_PART, ""))
