"""Type conversion for raw workbook cells. A cell is a struct of its `kind` and its stored `text`.

Empty, error and unconvertible cells become null. Conversions are built as SQL strings so that a sheet of
any width can be cast in a single projection.
"""

# Accepted boolean strings (case-insensitive).
TRUE_VALUES = ("true", "t", "yes", "y", "1")
FALSE_VALUES = ("false", "f", "no", "n", "0")

# Spark's casts alone would also accept text like 'NaN', '1d' or '2024-1'.
_DECIMAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_ISO_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Excel serial dates (days since 1899-12-30) for 0001-01-01, 1904-01-01 and 9999-12-31.
_FIRST_DAY = -693_593
_START_OF_1904 = 1_462
_LAST_DAY = 2_958_465


def _matching_text_sql(cell: str, pattern: str) -> str:
    """Build SQL that returns the cell's trimmed text if it matches `pattern`, or an empty string otherwise."""
    return rf"regexp_extract({cell}.text, r'(?iU)\A\s*({pattern})\s*\z', 1)"


def _parse_number_sql(cell: str) -> str:
    return f"""try_cast(CASE {cell}.kind WHEN 'number' THEN {cell}.text
                                         WHEN 'text' THEN nullif({_matching_text_sql(cell, _DECIMAL)}, '') END AS double)"""


def _parse_date_sql(cell: str) -> str:
    serial = f"try_cast(try_cast({cell}.text AS double) AS int) + if(counts_from_1904, {_START_OF_1904}L, 0L)"
    return f"""CASE {cell}.kind
        WHEN 'number' THEN date_add(DATE '1899-12-30', int(if({serial} BETWEEN {_FIRST_DAY} AND {_LAST_DAY}, {serial}, NULL)))
        WHEN 'text' THEN try_cast({_matching_text_sql(cell, _ISO_DATE)} AS date)
        WHEN 'date' THEN try_cast({cell}.text AS date) END"""


def _parse_boolean_sql(cell: str) -> str:
    return f"""CASE WHEN {cell}.kind = 'number' THEN try_cast({cell}.text AS double) != 0
        WHEN {_matching_text_sql(cell, "|".join(TRUE_VALUES))} != '' THEN true
        WHEN {_matching_text_sql(cell, "|".join(FALSE_VALUES))} != '' THEN false END"""


def typed_cell_sql(cell: str, data_type: str) -> str:
    """Build SQL that casts the column `cell` to `data_type`. Dates also require the `counts_from_1904` column."""
    match data_type:
        case "string":
            return f"if({cell}.kind IN ('text', 'number', 'date'), {cell}.text, NULL)"
        case "double":
            return _parse_number_sql(cell)
        case "int":
            return f"try_cast(rint({_parse_number_sql(cell)}) AS int)"
        case "date":
            return _parse_date_sql(cell)
        case "boolean":
            return _parse_boolean_sql(cell)
    raise ValueError(f"A cell cannot be read as {data_type}")
