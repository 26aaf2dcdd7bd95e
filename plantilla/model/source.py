"""Schemas for the operational HR tables, their change feeds and the spreadsheet staging table.

Table and column names are in Spanish to match the operational database.
"""

from plantilla.model.schema import Default, Field, CheckConstraint, Table, text

_DURATION_SQL = "datediff(fecha_fin, fecha_inicio) + 1"

OFFICES = Table(
    "oficinas",
    (
        text("codigo_oficina", 20, required=True),
        text("nombre", 100, required=True),
        text("ciudad", 50, required=True),
        text("pais", 50, required=True),
        text("region", 50, required=True),
        text("codigo_postal", 20, required=True),
        text("telefono", 20, required=True),
        text("direccion", 100, required=True),
    ),
    key=("codigo_oficina",),
)

DEPARTMENTS = Table(
    "departamentos",
    (
        text("departamento_id", 20, required=True),
        text("nombre", 50, required=True),
        text("descripcion"),
        text("codigo_oficina", 20, required=True, references="oficinas"),
    ),
    key=("departamento_id",),
)

POSITIONS = Table(
    "puestos",
    (
        Field("puesto_id", "bigint", required=True),
        text("nombre", 50, required=True),
        text("nivel_salarial", 20, required=True),
        Field("salario_minimo", "decimal(10,2)", required=True),
        Field("salario_maximo", "decimal(10,2)", required=True),
    ),
    key=("puesto_id",),
    serial=True,
    rule=CheckConstraint("salary_band", "salario_maximo >= salario_minimo"),
)

COURSES = Table(
    "capacitaciones",
    (
        Field("capacitacion_id", "bigint", required=True),
        text("nombre", 150, required=True),
        text("descripcion"),
        text("proveedor", 100),
        Field("costo", "decimal(10,2)"),
        Field("fecha_inicio", "date", required=True),
        Field("fecha_fin", "date", required=True),
        Field("duracion_dias", "int", computed=_DURATION_SQL),
    ),
    key=("capacitacion_id",),
    serial=True,
    rule=CheckConstraint("course_dates", "fecha_fin >= fecha_inicio"),
)

EMPLOYEES = Table(
    "empleados",
    (
        text("empleado_id", 20, required=True),
        text("nombre", 100, required=True),
        text("apellidos", 100, required=True),
        Field("fecha_nacimiento", "date", required=True),
        text("genero", 20),
        text("estado_civil", 50),
        text("email", 100, required=True),
        text("telefono", 20),
        Field("fecha_contratacion", "date", required=True),
        text("departamento_id", 20, required=True, references="departamentos"),
        Field("puesto_id", "bigint", required=True, references="puestos"),
        Field("salario_actual", "decimal(10,2)", required=True),
        text("jefe_id", 20, references="empleados"),
        text("codigo_oficina", 20, required=True, references="oficinas"),
    ),
    key=("empleado_id",),
    unique=("email",),
)

ABSENCES = Table(
    "ausencias",
    (
        Field("ausencia_id", "bigint", required=True),
        text("empleado_id", 20, required=True, references="empleados"),
        text("tipo_ausencia", 100, required=True),
        Field("fecha_inicio", "date", required=True),
        Field("fecha_fin", "date", required=True),
        Field("dias_totales", "int", computed=_DURATION_SQL),
        Field("justificada", "boolean"),
        text("comentarios"),
        Field("fecha_registro", "timestamp_ntz", default=Default.LOAD_TIME),
    ),
    key=("ausencia_id",),
    serial=True,
    rule=CheckConstraint("absence_dates", "fecha_fin >= fecha_inicio"),
)

REVIEWS = Table(
    "evaluaciones",
    (
        Field("evaluacion_id", "bigint", required=True),
        text("empleado_id", 20, required=True, references="empleados"),
        Field("fecha_evaluacion", "date", required=True),
        Field("calificacion", "decimal(3,2)", required=True),
        text("evaluador_id", 20, required=True, references="empleados"),
        text("comentarios"),
        Field("fecha_registro", "timestamp_ntz", default=Default.LOAD_TIME),
    ),
    key=("evaluacion_id",),
    serial=True,
    rule=CheckConstraint("review_score", "calificacion BETWEEN 1 AND 5"),
)

# Midpoint of the review scale, used as the default score for employees with no reviews.
NEUTRAL_SCORE = 3.0

ENROLMENTS = Table(
    "empleados_capacitaciones",
    (
        text("empleado_id", 20, required=True, references="empleados"),
        Field("capacitacion_id", "bigint", required=True, references="capacitaciones"),
        Field("calificacion", "decimal(5,2)"),
        Field("fecha_completado", "date"),
        text("estado", 20, required=True),
        text("comentarios"),
    ),
    key=("empleado_id", "capacitacion_id"),
    rule=CheckConstraint("course_score", "calificacion BETWEEN 0 AND 100"),
)

CATALOG_TABLES = (OFFICES, DEPARTMENTS, POSITIONS, COURSES)
RECORD_TABLES = (ABSENCES, REVIEWS, ENROLMENTS)

# A table's foreign keys reference only itself or tables in earlier tiers.
DEPENDENCY_TIERS = (
    (OFFICES, POSITIONS, COURSES),
    (DEPARTMENTS,),
    (EMPLOYEES,),
    RECORD_TABLES,
)
SOURCE_TABLES = {table.name: table for tier in DEPENDENCY_TIERS for table in tier}

# Valid target tables for spreadsheet imports.
IMPORT_TARGETS = (EMPLOYEES, *RECORD_TABLES)


def change_feed(table: Table) -> Table:
    """Define the change feed for `table`: one row per delivered event, with the full row image."""
    metadata_fields = (
        Field("cambio_id", "bigint", required=True),
        Field("fecha_cambio", "timestamp_ntz", required=True),
        text("operacion", required=True),
    )
    return Table(f"{table.name}_cambios", metadata_fields + table.fields)


def input_fields(table: Table) -> tuple[Field, ...]:
    """Return the user-entered fields of `table`. The import populates the rest."""
    serial_cols = table.key if table.serial else ()
    return tuple(
        field
        for field in table.supplied_fields
        if field.name not in serial_cols and field.default is Default.NULL
    )


EMPLOYEE_CHANGES = change_feed(EMPLOYEES)

_INPUT_COLUMNS = dict.fromkeys(
    field.name for table in IMPORT_TARGETS for field in input_fields(table)
)

SHEETS = Table(
    "hojas",
    (
        Field("fila_id", "bigint", required=True),
        text("archivo", required=True),
        text("destino", required=True),
        *(text(name) for name in _INPUT_COLUMNS),
    ),
    key=("fila_id",),
)
