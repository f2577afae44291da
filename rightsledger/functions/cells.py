"""Cast raw cell text to typed values. Values that are invalid for the column type become null."""

from rightsledger.functions.dates import ISO_DATE_PATTERN

# Cell storage types. Workbook cells are typed; CSV fields are not. Numbers are written in plain
# decimal notation, with no fractional part for integers.
TEXT, NUMBER, BOOLEAN, FIELD = "s", "n", "b", "f"

# Tokens that the upstream tool writes for null in CSV files.
CSV_NULL_TOKENS = ("-", "", "NA", "None")

# Range of date serials that fall within the years 1 to 9999.
FIRST_SERIAL, LAST_SERIAL = -693593, 2958465


def cast_cell_sql(
    text: str, cell_type: str, data_type: str, epoch: str = "NULL"
) -> str:
    """Build SQL that casts a cell, given SQL expressions for its ``text`` and ``cell_type``.

    ``epoch`` is a SQL expression for the base date of the workbook's date serials.
    """
    if data_type == "string":
        return text
    if data_type == "bigint":
        return rf"CASE WHEN {text} RLIKE r'^-?[0-9]+\z' THEN try_cast({text} AS bigint) END"
    if data_type == "date":
        serial = f"try_cast(substring_index({text}, '.', 1) AS int)"
        return f"""CASE
            WHEN {cell_type} = '{NUMBER}' AND {serial} >= {FIRST_SERIAL} AND {serial} <= {LAST_SERIAL}
                THEN date_add({epoch}, {serial})
            WHEN {text} RLIKE r'{ISO_DATE_PATTERN}' THEN try_cast({text} AS date) END"""
    if data_type == "boolean":
        return rf"""CASE
            WHEN {cell_type} IN ('{BOOLEAN}', '{FIELD}') AND {text} RLIKE r'(?i)^(true|false)\z'
                THEN try_cast({text} AS boolean) END"""
    return f"try_cast({text} AS {data_type})"


def cast_csv_field_sql(text: str, data_type: str) -> str:
    """Build SQL that casts a raw CSV field, mapping null tokens to null."""
    value = f"if({text} IN {CSV_NULL_TOKENS}, NULL, {text})"
    return cast_cell_sql(value, f"'{FIELD}'", data_type)
