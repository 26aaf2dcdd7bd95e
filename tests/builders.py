"""Test data builders. Each returns a valid default row with the given overrides applied."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from plantilla.model.schema import Table
from plantilla.model.source import (
    DEPARTMENTS,
    EMPLOYEES,
    OFFICES,
    SHEETS,
    SOURCE_TABLES,
    change_feed,
)
from plantilla.operators.writes import with_computed_columns

Record = dict[str, Any]

EXPORTS = (
    *SOURCE_TABLES.values(),
    *map(change_feed, (OFFICES, DEPARTMENTS, EMPLOYEES)),
    SHEETS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    **{
        f"decimal({precision},2)": pa.decimal128(precision, 2)
        for precision in (3, 5, 10)
    },
}


def office(code: str = "O1", **values: Any) -> Record:
    return dict.fromkeys(OFFICES.columns, "x") | {"codigo_oficina": code} | values


def department(code: str = "D1", **values: Any) -> Record:
    return {
        "departamento_id": code,
        "nombre": "Taller",
        "codigo_oficina": "O1",
    } | values


def position(position_id: int = 1, **values: Any) -> Record:
    band = {"salario_minimo": Decimal(100), "salario_maximo": Decimal(300)}
    return (
        {"puesto_id": position_id, "nombre": "Oficial", "nivel_salarial": "Mid"}
        | band
        | values
    )


def course(course_id: int = 1, **values: Any) -> Record:
    dates = {"fecha_inicio": date(2023, 3, 1), "fecha_fin": date(2023, 3, 3)}
    return {"capacitacion_id": course_id, "nombre": "Curso"} | dates | values


def employee(code: str, **values: Any) -> Record:
    return {
        "empleado_id": code,
        "nombre": f"Nombre {code}",
        "apellidos": "Prueba",
        "fecha_nacimiento": date(1990, 1, 1),
        "email": f"{code}@example.com",
        "fecha_contratacion": date(2020, 1, 1),
        "departamento_id": "D1",
        "puesto_id": 1,
        "salario_actual": Decimal(200),
        "codigo_oficina": "O1",
    } | values


def absence(absence_id: int, employee_id: str, **values: Any) -> Record:
    dates = {"fecha_inicio": date(2023, 5, 8), "fecha_fin": date(2023, 5, 9)}
    base = {
        "ausencia_id": absence_id,
        "empleado_id": employee_id,
        "tipo_ausencia": "Enfermedad",
    }
    return base | dates | values


def review(
    review_id: int, employee_id: str, by: str, score: str = "3", **values: Any
) -> Record:
    keys = {"evaluacion_id": review_id, "empleado_id": employee_id, "evaluador_id": by}
    return (
        keys
        | {"fecha_evaluacion": date(2023, 6, 30), "calificacion": Decimal(score)}
        | values
    )


def enrolment(employee_id: str, course_id: int, **values: Any) -> Record:
    return {
        "empleado_id": employee_id,
        "capacitacion_id": course_id,
        "estado": "En Curso",
    } | values


def change(change_id: int, changed_at: datetime, operation: str, row: Record) -> Record:
    return {
        "cambio_id": change_id,
        "fecha_cambio": changed_at,
        "operacion": operation,
    } | row


def sheet_row(row_id: int, target: Table, row: Record, file: str = "a.xlsx") -> Record:
    """Build a spreadsheet row from `row`, converting non-null values to strings."""
    cells = {name: None if value is None else str(value) for name, value in row.items()}
    return {"fila_id": row_id, "archivo": file, "destino": target.name} | cells


def to_arrow(table: Table, rows: Sequence[Record]) -> pa.Table:
    """Convert `rows` to an Arrow table with the export schema of `table`."""
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in table.supplied_fields]
    )
    return pa.Table.from_pylist(list(rows), schema)


def to_dataframe(
    spark: SparkSession, table: Table, rows: Sequence[Record]
) -> DataFrame:
    """Convert `rows` to a DataFrame with computed columns, as the jobs would read them."""
    schema = ", ".join(f"{field.name} {field.type}" for field in table.supplied_fields)
    return with_computed_columns(
        spark.createDataFrame(to_arrow(table, rows), schema), table
    )


def write_source(source_dir: Path, tables: Mapping[str, Sequence[Record]]) -> str:
    """Write all Parquet exports to `source_dir`. Omitted tables are written empty."""
    for table in EXPORTS:
        arrow_table = to_arrow(table, tables.get(table.name, []))
        pq.write_table(arrow_table, source_dir / f"{table.name}.parquet")
    return str(source_dir)
