"""Synthetic edge-case company data that satisfies only primary key and NOT NULL constraints.

Values are sampled from small pools of boundary cases, so ties, duplicates and conflicts are common.
All data, including the malformed spreadsheet cells, is made up for the tests.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from plantilla.model.schema import Table
from plantilla.model.source import (
    ABSENCES,
    COURSES,
    DEPARTMENTS,
    EMPLOYEES,
    ENROLMENTS,
    IMPORT_TARGETS,
    OFFICES,
    POSITIONS,
    REVIEWS,
    input_fields,
)
from tests.builders import Record, change, sheet_row

EMPLOYEE_IDS = [f"E{number}" for number in range(50)] + [
    "",
    " ",
    "e1",
    "E1 ",
    "É",
    "Ｅ",
    "😀",
    "a>b",
]
REFERENCED_EMPLOYEE_IDS = EMPLOYEE_IDS + ["E0"] * 25 + ["N1", "N2", "N3", "N4"]
OFFICE_CODES = ["O1", "O2", "O3", "o1", ""]
DEPARTMENT_CODES = ["D1", "D2", "D3", "D1 ", ""]
COURSE_IDS = [*range(-1, 14), 2**62]

DATES = [
    *(date(2023, 12, 26) + timedelta(days) for days in range(12)),
    *(date(2024, 6, 29) + timedelta(days) for days in range(4)),
    date(1969, 12, 28),
    date(2011, 12, 30),
    date(2022, 12, 30),
    date(2023, 1, 1),
    date(2023, 9, 3),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2027, 3, 1),
]
TIMESTAMPS = [
    datetime(2023, 11, 30, 8),
    datetime(2023, 12, 31, 23, 59, 59, 999_999),
    datetime(2024, 1, 1),
    datetime(2024, 3, 5, 9),
    datetime(2024, 3, 5, 17),
    datetime(2024, 4, 1),
    datetime(2024, 6, 30, 23, 59, 59),
    datetime(2024, 7, 1),
    datetime(2024, 9, 8, 0, 30),
    datetime(2024, 12, 31, 12),
    datetime(2025, 1, 1),
    datetime(2025, 2, 10),
]
DURATION_DAYS = [-3, -1, 0, 0, 0, 1, 1, 2, 6, 40, 800]
SCORES = ["-9.99", "0.99", "1", "2.1", "3.3", "3.3", "4.5", "5", "9.99"]
SALARIES = [
    "0",
    "-5",
    "0.01",
    "999.99",
    "1000",
    "1000",
    "1500.55",
    "2000",
    "99999999.99",
]

VALUE_POOLS = {
    "nombre": [
        "Ana",
        " ana ",
        "ANA",
        "Íñigo",
        "Íñigo",
        "",
        "Luz",
        "Sol",
        "Mar" + " " * 200,
    ],
    "apellidos": ["Roca", "roca ", "", "Vela", "Mena"],
    "fecha_nacimiento": [date(year, 1, day) for year in (1974, 1994) for day in (1, 2)]
    + DATES[:9],
    "genero": [
        "Femenino",
        " FEMENINO",
        "Masculino",
        "masculino ",
        "Otro",
        "",
        "\tFemenino",
    ],
    "telefono": ["", " ", *map(str, range(20)), "9" * 21],
    "empleado_id": REFERENCED_EMPLOYEE_IDS,
    "evaluador_id": REFERENCED_EMPLOYEE_IDS,
    "jefe_id": EMPLOYEE_IDS + ["N1"],
    "codigo_oficina": OFFICE_CODES * 3 + ["O9"],
    "departamento_id": DEPARTMENT_CODES * 2 + ["D1"] * 8 + ["D9"],
    "puesto_id": [1, 2, 3, 4] * 4 + [9],
    "capacitacion_id": COURSE_IDS + [99],
    "tipo_ausencia": ["Enfermedad"] * 4
    + ["enfermedad ", "Vacaciones", " VACACIONES", ""],
    "estado": ["Completada", " completada ", "En Curso", ""],
    "string": ["uno", "Uno", "dos", "", 'a "b"\n👍'],
    "date": DATES,
    "timestamp_ntz": TIMESTAMPS,
    "boolean": [True, False],
    "decimal(10,2)": [*map(Decimal, SALARIES)],
    "decimal(3,2)": [*map(Decimal, SCORES)],
    "decimal(5,2)": [*map(Decimal, ["-0.01", "0", "55.55", "80", "100", "100.01"])],
}
MALFORMED_VALUES = {
    "string": ["", "NULL", "x" * 21, "😀" * 20, "y" * 20 + "  ", "z" * 101],
    "date": [
        *("", "2023-02-29", "2024-3-7", "0000-01-01", "2024-01-01\n", "2024-01-01T00"),
        *("２０２４-01-01", " 2024-02-29 ", "0001-01-01", "1582-10-10", "9999-12-31"),
    ],
    "boolean": ["", "yes", "1", "t", "falſe", "\ttrue", " TRUE ", "fAlse"],
    "bigint": [
        "",
        "+1",
        "1.0",
        "٣",
        " 001 ",
        "-0",
        str(2**63),
        str(-(2**63)),
        "9" * 50,
    ],
    "decimal": [
        *("", "3,5", "3e4", ".5", "5.", "NaN", "--1"),
        *(
            "9.995",
            "0.995",
            "5.004",
            "5.005",
            "-0.004",
            "100.005",
            " 004 ",
            "99999999.995",
        ),
    ],
}


def generate_edge_case_company(seed: int) -> dict[str, list[Record]]:
    """Generate the records for every table, keyed by table name."""
    rng = Random(seed)

    def generate_record(table: Table, **overrides: object) -> Record:
        return {
            field.name: rng.choice(
                VALUE_POOLS.get(field.name) or VALUE_POOLS[field.type]
            )
            for field in table.supplied_fields
            if field.name not in overrides and (field.required or rng.random() < 0.85)
        } | overrides

    def generate_records(table: Table, keys: list | range) -> list[Record]:
        return [generate_record(table, **{table.key[0]: key}) for key in keys]

    def generate_change_feed(
        table: Table, snapshot: list[Record], keys: list[str], count: int
    ) -> list[Record]:
        (key_column,) = table.key
        state = {row[key_column]: row for row in snapshot}
        changes = []
        for sequence_number in rng.sample(range(-5, count * 2), count):
            new_record = generate_record(table, **{key_column: rng.choice(keys)})
            updates = {
                name: new_record.get(name) for name in rng.sample(table.columns, 2)
            }
            state[new_record[key_column]] = (
                state.get(new_record[key_column], new_record) | updates
            )
            operation = rng.choice("UUUUUIDDdX")
            changes.append(
                change(
                    sequence_number,
                    rng.choice(TIMESTAMPS),
                    operation,
                    state[new_record[key_column]],
                )
            )
        return changes + rng.choices(changes, k=count // 5)

    def generate_sheet_row(row_number: int) -> Record:
        table = rng.choice(IMPORT_TARGETS)
        row = generate_record(table, ausencia_id=None, evaluacion_id=None)
        if table is EMPLOYEES:
            row["empleado_id"] = f"E{rng.randrange(45, 70)}"
            row["email"] = f"E{rng.randrange(45, 70)}@example.com"
        if rng.random() < 0.5:
            field = rng.choice(input_fields(table))
            row[field.name] = rng.choice(
                [None, *MALFORMED_VALUES[field.type.partition("(")[0]]]
            )
        cells = sheet_row(row_number, table, row, file=f"{rng.randrange(120)}.xlsx")
        return cells | ({"destino": "otra"} if rng.random() < 0.02 else {})

    offices = generate_records(OFFICES, OFFICE_CODES)
    departments = generate_records(DEPARTMENTS, DEPARTMENT_CODES)
    employees = [
        generate_record(EMPLOYEES, empleado_id=key, email=f"{key}@example.com")
        for key in EMPLOYEE_IDS
    ]
    salary_bands = [(0, 0), (1000, 2000), (1000, 1000), (2000, 1000)]
    enrolment_keys = {
        (
            rng.choice(REFERENCED_EMPLOYEE_IDS),
            rng.choice(VALUE_POOLS["capacitacion_id"]),
        )
        for _ in range(500)
    }
    return {
        "oficinas": offices,
        "departamentos": departments,
        "puestos": [
            generate_record(
                POSITIONS,
                puesto_id=key,
                salario_minimo=Decimal(low),
                salario_maximo=Decimal(high),
            )
            for key, (low, high) in enumerate(salary_bands, 1)
        ],
        "capacitaciones": generate_records(COURSES, [*COURSE_IDS, 50]),
        "empleados": employees,
        "ausencias": [
            row
            | {"fecha_fin": row["fecha_inicio"] + timedelta(rng.choice(DURATION_DAYS))}
            for row in generate_records(ABSENCES, rng.sample(range(-9, 900), 500))
        ],
        "evaluaciones": generate_records(REVIEWS, rng.sample(range(-9, 900), 400)),
        "empleados_capacitaciones": [
            generate_record(
                ENROLMENTS, empleado_id=employee_id, capacitacion_id=course_id
            )
            for employee_id, course_id in sorted(enrolment_keys)
        ],
        "oficinas_cambios": generate_change_feed(
            OFFICES, offices, [*OFFICE_CODES, "O9"], 20
        ),
        "departamentos_cambios": generate_change_feed(
            DEPARTMENTS, departments, [*DEPARTMENT_CODES, "D9"], 20
        ),
        "empleados_cambios": generate_change_feed(
            EMPLOYEES, employees, REFERENCED_EMPLOYEE_IDS, 250
        ),
        "hojas": [
            generate_sheet_row(row_number)
            for row_number in rng.sample(range(2000), 900)
        ],
    }
