"""Parsing and validation of spreadsheet cells against the target table's schema.

Spark casts accept values that the import rejects ('2024-3-7', '3e4', 'yes'), so each cell is first
validated against the format for its type. These expressions never raise on invalid cell values.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from plantilla.model.schema import Field

# Regex that a trimmed cell must match, by data type.
_FORMATS = {
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "boolean": r"(?i:true|false)",
    "bigint": r"-?[0-9]+",
    "decimal": r"-?[0-9]+(\.[0-9]+)?",
}
_NUMERIC_TYPES = ("bigint", "decimal")


def parse_cell(field: Field) -> Column:
    """Cast the cell for `field` to its target type, returning null if it cannot be parsed.

    Strings are returned unchanged. Decimals are rounded half away from zero.
    """
    if field.type == "string":
        return F.col(field.name)
    return F.when(_is_well_formed(field), F.trim(field.name).try_cast(field.type))


def get_cell_error(field: Field) -> Column:
    """Return 'too_long', 'unreadable' or 'overflow', or null if the cell is null or valid."""
    if field.type == "string":
        return F.when(too_long(field), "too_long")
    parse_failed = F.col(field.name).isNotNull() & parse_cell(field).isNull()
    is_number = _is_well_formed(field) & F.lit(_get_base_type(field) in _NUMERIC_TYPES)
    return F.when(parse_failed, F.when(is_number, "overflow").otherwise("unreadable"))


def too_long(field: Field) -> Column:
    """Check whether a string exceeds the field's length limit, ignoring trailing spaces."""
    if field.limit is None:
        return F.lit(False)
    return F.length(F.rtrim(field.name)) > field.limit


def _get_base_type(field: Field) -> str:
    return field.type.partition("(")[0]


def _is_well_formed(field: Field) -> Column:
    return F.trim(field.name).rlike(rf"\A{_FORMATS[_get_base_type(field)]}\z")
