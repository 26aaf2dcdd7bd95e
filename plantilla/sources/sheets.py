"""Parse manually entered spreadsheet rows, in which every cell is a string."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.functions.cells import parse_cell
from plantilla.model.schema import Table
from plantilla.model.source import input_fields


def select_rows_for_table(sheets: DataFrame, table: Table) -> DataFrame:
    """Select the row ID, source file and input columns of the rows that target `table`."""
    input_cols = [field.name for field in input_fields(table)]
    return sheets.where(F.col("destino") == table.name).select(
        "fila_id", "archivo", *input_cols
    )


def cast_cells(df: DataFrame, table: Table) -> DataFrame:
    """Cast each input column to the type declared by `table`. Unparseable values become null."""
    return df.withColumns(
        {field.name: parse_cell(field) for field in input_fields(table)}
    )
