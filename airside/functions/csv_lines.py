"""Column expressions for validating and parsing a single line of an input CSV file.

A line has 22 cells: the 21 flight columns and an unused one left by a trailing comma. Spark's CSV
parser splits the line, but it accepts unclosed quotes and parses "+5" or "1e3" as numbers, so
each line is validated against a regular expression first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    from_csv,
    get,
    left,
    length,
    lit,
    struct,
    when,
)

from airside.functions.columns import as_column
from airside.schema import DOUBLE, FLIGHT_TYPES, INT, LONG, TEXT, build_schema

CELL_COUNT = len(FLIGHT_TYPES) + 1
CELL_NAMES = [f"cell_{position}" for position in range(1, CELL_COUNT + 1)]

# Candidate types for schema inference, from narrowest to widest.
INFERRED_TYPES = ["int", "bigint", "double", "string"]

# Quotes are doubled as in RFC 4180. Without the second option the parser drops NUL characters.
DOUBLED_QUOTES = {"escape": '"', "charToEscapeQuoteEscaping": '"'}

# All quantifiers are possessive, so a line of any length is matched without backtracking.
_ANY_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER = r"-?+[0-9]++"
_DECIMAL = _INTEGER + r"(?:\.[0-9]++)?+"
_NUMBER_SYNTAX = {INT: _INTEGER, LONG: _INTEGER, DOUBLE: _DECIMAL}
_CSV_OPTIONS = {**DOUBLED_QUOTES, "columnNameOfCorruptRecord": "out_of_range"}


def _anchor_pattern(pattern: str) -> str:
    return rf"\A{pattern}\z"


def _cell_pattern(data_type) -> str:
    if data_type == TEXT:
        return _ANY_CELL
    number_pattern = _NUMBER_SYNTAX[data_type]
    return f'(?:{number_pattern}|"(?:{number_pattern})?+"|)'


_FLIGHT_LINE = _anchor_pattern(
    ",".join(_cell_pattern(data_type) for data_type in [*FLIGHT_TYPES.values(), TEXT])
)
_FULL_LINE = _anchor_pattern(",".join([_ANY_CELL] * CELL_COUNT))
_HEADER_LINE = r'\A(?:QUARTER|"QUARTER")(?:,|\z)'


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the trailing carriage return left by CRLF line endings."""
    text = as_column(line)
    return when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(text)


def is_header(line: Column) -> Column:
    return line.rlike(_HEADER_LINE)


def has_all_cells(line: Column) -> Column:
    """Check that all quotes are closed and the line has exactly 22 cells."""
    return line.rlike(_FULL_LINE)


def parse_text_cells(line: Column) -> Column:
    """Parse a complete line into a struct of strings. Empty cells become null."""
    schema = build_schema(**dict.fromkeys(CELL_NAMES, TEXT))
    return from_csv(line, schema.simpleString(), _CSV_OPTIONS)


def parse_flight_record(line: Column) -> Column:
    """Parse a line into a typed struct, or null if malformed. See ``is_valid_flight_record``."""
    schema = build_schema(**FLIGHT_TYPES, unused=TEXT, out_of_range=TEXT)
    parsed = from_csv(line, schema.simpleString(), _CSV_OPTIONS)
    return when(line.rlike(_FLIGHT_LINE), parsed)


def is_valid_flight_record(record: Column) -> Column:
    """Check that ``parse_flight_record`` parsed a well-formed line with all integers in range."""
    return record.isNotNull() & record["out_of_range"].isNull()


def first_invalid_column(cells: Column) -> Column:
    """Return the name of the first numeric column whose value does not fit its type, or null."""
    numeric_fields = [
        struct(
            lit(column).alias("column"),
            lit(INFERRED_TYPES.index(data_type.simpleString())).alias("type"),
            cells[cell_name].alias("cell"),
        )
        for cell_name, (column, data_type) in zip(CELL_NAMES, FLIGHT_TYPES.items())
        if data_type != TEXT
    ]
    # A separate check per column would make the generated code too large for the JVM to compile.
    invalid_fields = F.filter(
        array(*numeric_fields),
        lambda field: narrowest_type(field["cell"]) > field["type"],
    )
    return get(invalid_fields, 0)["column"]


def inferred_type(cell: Column) -> Column:
    """Aggregate to the index of the narrowest type that fits all cells (string if all are empty)."""
    return coalesce(F.max(narrowest_type(cell)), lit(INFERRED_TYPES.index("string")))


def narrowest_type(cell: Column) -> Column:
    """Return the ``INFERRED_TYPES`` index of the narrowest type that fits a cell; null if empty."""
    type_index = INFERRED_TYPES.index
    numeric_type = (
        when(cell.contains("."), type_index("double"))
        .when(cell.try_cast("int").isNotNull(), type_index("int"))
        .when(cell.try_cast("bigint").isNotNull(), type_index("bigint"))
        .otherwise(type_index("double"))
    )
    return when(cell.rlike(_anchor_pattern(_DECIMAL)), numeric_type).when(
        cell.isNotNull(), type_index("string")
    )
