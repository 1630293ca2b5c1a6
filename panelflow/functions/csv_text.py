"""Parse and format CSV whose columns vary by file, which Spark's fixed-schema CSV source cannot handle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

_QUOTED = r'(?:"[^"]*+")*+'
_CELL = rf"({_QUOTED}[^,]*+),"
_CELL_IN_TEXT = rf"{_QUOTED}(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_CELL_IN_TEXT}(?:,{_CELL_IN_TEXT})*+)(?:\r?\n|\z)"


def split_csv_records(text: Column) -> Column:
    """Split CSV text into non-empty records, preserving line breaks inside quotes."""
    body = F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )
    return F.array_remove(F.regexp_extract_all(body, F.lit(_RECORD)), "")


def csv_cells(record: Column) -> Column:
    """Split a CSV record into unquoted cells."""
    quoted_cells = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_CELL))
    return F.when(record.contains('"'), F.transform(quoted_cells, _unquote)).otherwise(
        F.split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    content = F.replace(
        F.substr(cell, F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(cell.startswith('"') & cell.endswith('"'), content).otherwise(cell)


def text_cell(text: Column) -> Column:
    """Format text as a CSV cell, quoting only when needed. Null becomes an empty string."""
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike(r'[",\r\n]'), quoted).otherwise(
        F.coalesce(text, F.lit(""))
    )


def format_csv_record(*cell_arrays: Column) -> Column:
    """Build a CSV record from arrays of numbers or ``text_cell`` results. Nulls become empty cells."""
    return F.array_join(
        F.concat(*[cells.cast("array<string>") for cells in cell_arrays]), ",", ""
    )
