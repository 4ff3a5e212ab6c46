"""Column expressions for splitting, counting and casting CSV cells and inferring their types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    concat,
    length,
    lit,
    regexp_replace,
    size,
    split,
    when,
)
from pyspark.sql.types import DataType

from txnlake.functions.times import iso_date, utc_timestamp
from txnlake.schemas import BIGINT, DATE, DOUBLE, INT, TEXT, TIMESTAMP

# Cells may be double-quoted, with embedded quotes escaped by doubling. Whitespace is preserved.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Candidate types for schema inference, narrowest first.
INFERRED_TYPES = (INT, BIGINT, DOUBLE, DATE, TIMESTAMP)

_INTEGER_PATTERN = r"\A[+-]?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\z"
_CELL_START_PATTERN = r"(?<![^,])"
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'


def cell_columns(num_cells: int) -> list[str]:
    """Return positional column names for the first ``num_cells`` cells of a line."""
    return [f"cell_{position}" for position in range(num_cells)]


def cell_schema(num_cells: int) -> str:
    """Return a DDL schema that reads the first ``num_cells`` cells of a line as strings."""
    return ", ".join(f"{name} string" for name in cell_columns(num_cells))


def _mask_quoted_text(line: Column) -> Column:
    return regexp_replace(line, _CELL_START_PATTERN + _QUOTED_PATTERN, "_")


def cell_count(line: Column) -> Column:
    """Count the cells in a CSV line."""
    return size(split(_mask_quoted_text(line), ","))


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line contains a quoted cell with no closing quote."""
    return concat(lit(","), _mask_quoted_text(line)).contains(',"')


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to ``data_type``. Invalid numbers such as ``$12.5``, ``12,5``, ``1f`` or ``NaN`` become null."""
    if data_type == TEXT:
        return cell
    if data_type == DATE:
        return iso_date(cell)
    if data_type == TIMESTAMP:
        return utc_timestamp(cell)
    return when(
        cell.rlike(_DECIMAL_PATTERN if data_type == DOUBLE else _INTEGER_PATTERN),
        cell.try_cast(data_type.simpleString()),
    )


def inferred_type(cell: Column) -> Column:
    """Return an aggregate for the name of the narrowest type that fits all non-null cells, defaulting to ``string``."""
    common_type_mask = bit_and(_compatible_type_mask(cell))
    type_names = (
        when(
            common_type_mask.bitwiseAND(_type_bitmask(data_type)) != 0,
            data_type.simpleString(),
        )
        for data_type in INFERRED_TYPES
    )
    return coalesce(*type_names, lit(TEXT.simpleString()))


def _type_bitmask(*data_types: DataType) -> int:
    return sum(1 << INFERRED_TYPES.index(data_type) for data_type in data_types)


def _compatible_type_mask(cell: Column) -> Column:
    """Return a bitmask of a cell's compatible types. Failed casts are slow, so only likely matches are cast."""
    bigint_value = cell.try_cast("bigint")
    integer_mask = (
        when(
            bigint_value.between(-(2**31), 2**31 - 1),
            _type_bitmask(INT, BIGINT, DOUBLE),
        )
        .when(bigint_value.isNotNull(), _type_bitmask(BIGINT, DOUBLE))
        .otherwise(_type_bitmask(DOUBLE))
    )
    datetime_mask = when(
        length(cell) == len("yyyy-MM-dd"), _type_bitmask(DATE, TIMESTAMP)
    ).otherwise(_type_bitmask(TIMESTAMP))
    return (
        when(F.ascii(cell) > ord("9"), 0)
        .when(cell.rlike(_INTEGER_PATTERN), integer_mask)
        .when(cell.rlike(_DECIMAL_PATTERN), _type_bitmask(DOUBLE))
        .when(utc_timestamp(cell).isNotNull(), datetime_mask)
        .when(cell.isNotNull(), 0)
    )
