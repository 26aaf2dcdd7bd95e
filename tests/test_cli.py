"""End-to-end CLI tests, from source exports to a warehouse query."""

import pytest

from plantilla.cli import main
from plantilla.model.source import ABSENCES, EMPLOYEES
from tests.builders import absence, department, employee, office, position, sheet_row


def test_builds_queryable_warehouse_from_exports_and_sheets(
    spark, make_source, tmp_path
):
    exports_dir = make_source(
        oficinas=[office()],
        departamentos=[department()],
        puestos=[position()],
        empleados=[employee("A")],
        hojas=[
            sheet_row(1, ABSENCES, absence(0, "B")),
            sheet_row(2, EMPLOYEES, employee("B")),
        ],
    )
    database_dir, warehouse_dir, output_dir = (
        str(tmp_path / name) for name in ("db", "dw", "answer")
    )
    main(["create", exports_dir, database_dir])
    main(["import", exports_dir, database_dir])
    main(
        [
            "refresh",
            database_dir,
            warehouse_dir,
            "--time",
            "2025-01-01",
            "--matching",
            "natural",
        ]
    )
    query = """
        SELECT email, nombre_dia, dias_totales
        FROM hechos_ausencias
        JOIN dim_tiempo USING (fecha)
        JOIN dim_empleado USING (emp_sk)
        JOIN empleados USING (empleado_id)
    """
    main(
        [
            "sql",
            query,
            "--source",
            database_dir,
            "--warehouse",
            warehouse_dir,
            "--output",
            output_dir,
        ]
    )
    assert spark.read.parquet(output_dir).collect() == [
        ("B@example.com", "Monday   ", 2)
    ]


@pytest.mark.usefixtures("spark")
def test_jobs_are_listed_and_run_by_name(make_source, capsys):
    main(["jobs"])
    assert "absence_spells: Merge each employee's" in capsys.readouterr().out
    main(["run", "absence_spells", make_source(ausencias=[absence(1, "A")])])
    assert "2023-05-08" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "anywhere"])
