"""Warehouse schema: a date dimension, three SCD Type 2 dimensions and three fact tables."""

from dataclasses import dataclass

from plantilla.model.schema import Default, Field, Table, text
from plantilla.model.source import (
    ABSENCES,
    DEPARTMENTS,
    EMPLOYEES,
    ENROLMENTS,
    OFFICES,
    REVIEWS,
)

# Validity intervals are half-open: [VALID_FROM, VALID_TO). VALID_TO is null for an open version.
VALID_FROM = "fecha_inicio_vigencia"
VALID_TO = "fecha_fin_vigencia"
IS_CURRENT = "vigente"

VALIDITY_FIELDS = (
    Field(VALID_FROM, "timestamp_ntz", default=Default.LOAD_TIME),
    Field(VALID_TO, "timestamp_ntz"),
    Field(IS_CURRENT, "boolean", default=Default.TRUE),
)

# Fact tables are partitioned by month, e.g. 202405.
FACT_MONTH = Field("periodo", "int", computed="year(fecha) * 100 + month(fecha)")


@dataclass(frozen=True, kw_only=True)
class Dimension(Table):
    """A Type 2 slowly changing dimension, with one row per version of a source row.

    Attributes:
        tracked: Columns in which a change expires the current version and inserts a new one.
        carried: Columns copied into each new version but excluded from change detection.
    """

    source: Table
    tracked: tuple[str, ...]
    carried: tuple[str, ...] = ()
    serial: bool = True
    partition_by: tuple[str, ...] = (IS_CURRENT,)

    @property
    def surrogate_key(self) -> str:
        """The column that identifies a version."""
        return self.key[0]

    @property
    def natural_key(self) -> str:
        """The column that identifies the source row across versions."""
        return self.source.key[0]


@dataclass(frozen=True, kw_only=True)
class Fact(Table):
    """An append-only fact table whose rows each reference an employee dimension version.

    Attributes:
        dated_by: Source column mapped to `fecha`. Records are not loaded while it is null.
        known_from: Source column indicating when the record was created.
        recognised_by: Columns that, with `fecha` and the employee, identify already loaded records.
        has_twins: Whether distinct records can have the same values in all of those columns.
    """

    source: Table
    dated_by: str
    known_from: str
    recognised_by: tuple[str, ...]
    has_twins: bool = True
    key: tuple[str, ...] = ("hecho_id",)
    serial: bool = True
    partition_by: tuple[str, ...] = (FACT_MONTH.name,)
    folder_fields: tuple[Field, ...] = (FACT_MONTH,)


DIM_CALENDAR = Table(
    "dim_tiempo",
    (
        Field("fecha", "date", required=True),
        Field("dia", "int"),
        Field("mes", "int"),
        Field("anio", "int"),
        text("nombre_mes", 20),
        Field("trimestre", "int"),
        Field("dia_semana", "int"),
        text("nombre_dia", 20),
        Field("es_fin_de_semana", "boolean"),
    ),
    key=("fecha",),
)

DIM_OFFICE = Dimension(
    "dim_oficina",
    (
        Field("of_sk", "int", required=True),
        text("codigo_oficina", 50, required=True),
        text("nombre", 150),
        text("ciudad", 100),
        text("pais", 100),
        *VALIDITY_FIELDS,
    ),
    key=("of_sk",),
    source=OFFICES,
    tracked=("nombre", "ciudad", "pais"),
)

DIM_DEPARTMENT = Dimension(
    "dim_departamento",
    (
        Field("dept_sk", "int", required=True),
        text("departamento_id", 50, required=True),
        text("nombre", 150),
        text("codigo_oficina", 50),
        *VALIDITY_FIELDS,
    ),
    key=("dept_sk",),
    source=DEPARTMENTS,
    tracked=("nombre", "codigo_oficina"),
)

DIM_EMPLOYEE = Dimension(
    "dim_empleado",
    (
        Field("emp_sk", "bigint", required=True),
        text("empleado_id", 20, required=True),
        text("nombre", 100),
        text("apellidos", 100),
        text("genero", 20),
        Field("fecha_nacimiento", "date"),
        Field("fecha_contratacion", "date"),
        Field("salario_actual", "decimal(12,2)"),
        text("departamento_id", 50),
        text("codigo_oficina", 50),
        text("jefe_id", 20),
        *VALIDITY_FIELDS,
    ),
    key=("emp_sk",),
    source=EMPLOYEES,
    tracked=(
        "nombre",
        "apellidos",
        "salario_actual",
        "departamento_id",
        "codigo_oficina",
        "jefe_id",
    ),
    carried=("genero", "fecha_nacimiento", "fecha_contratacion"),
)

_COMMON_FACT_FIELDS = (
    Field("hecho_id", "bigint", required=True),
    Field("fecha", "date"),
    Field("emp_sk", "bigint"),
)

FACT_ABSENCES = Fact(
    "hechos_ausencias",
    (
        *_COMMON_FACT_FIELDS,
        text("departamento_id", 50),
        text("codigo_oficina", 50),
        text("tipo_ausencia", 100),
        Field("dias_totales", "int"),
        Field("justificada", "boolean"),
    ),
    source=ABSENCES,
    dated_by="fecha_inicio",
    known_from="fecha_registro",
    recognised_by=("tipo_ausencia", "dias_totales"),
)

FACT_REVIEWS = Fact(
    "hechos_evaluaciones",
    (
        *_COMMON_FACT_FIELDS,
        Field("evaluador_emp_sk", "bigint"),
        Field("calificacion", "decimal(3,2)"),
    ),
    source=REVIEWS,
    dated_by="fecha_evaluacion",
    known_from="fecha_registro",
    recognised_by=("calificacion",),
)

FACT_TRAINING = Fact(
    "hechos_capacitaciones",
    (
        *_COMMON_FACT_FIELDS,
        Field("capacitacion_id", "bigint"),
        text("estado", 50),
        Field("calificacion", "decimal(5,2)"),
    ),
    source=ENROLMENTS,
    dated_by="fecha_completado",
    known_from="fecha_completado",
    recognised_by=("capacitacion_id",),
    has_twins=False,
)

DIMENSIONS = (DIM_OFFICE, DIM_DEPARTMENT, DIM_EMPLOYEE)
FACTS = (FACT_ABSENCES, FACT_REVIEWS, FACT_TRAINING)
WAREHOUSE_TABLES = (DIM_CALENDAR, *DIMENSIONS, *FACTS)
