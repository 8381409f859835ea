"""Small hand-built tables, written as Parquet in the layout the reports read."""

from __future__ import annotations

import os
import tempfile

from cuadra.sources.schemas import SCHEMAS

# A minimal code book: one unit, positions, insurers with their health systems, a
# specialty, occupations and branches. Made-up names for the tests.
CODE_BOOK = [
    (11, "unit", "U01", "unidad de atención ambulatoria", None),
    (100, "position", "C1", "Médico general", None),
    (200, "position", "C2", "Atención primaria", None),
    (300, "position", "C3", "JEFE DE ATENCIÓN", None),
    (400, "position", "C4", "Atencion domiciliaria", None),
    (1001, "specialty", "E01", "cardiología", None),
    (1002, "specialty", "E02", "pediatría", None),
    (2001, "insurer", "S01", "Salud Uno", "I"),
    (2002, "insurer", "S02", "Salud Dos", "F"),
    (3001, "health_system", "I", "Isapre", None),
    (3002, "health_system", "F", "Fondo", None),
    (4001, "occupation", "O01", "Ingeniero civil", None),
    (4002, "occupation", "O02", "Ingeniera comercial", None),
    (4003, "occupation", "O03", "Abogado", None),
    (5001, "branch", "B001", "av.sur 100, centro", None),
    (5002, "branch", "B002", "calle norte 5", None),
    (5003, "branch", "B003", "a" * 201, None),
]


def write_tables(spark, **tables) -> str:
    """Write each given table (rows in declared column order) plus the defaults; returns the folder."""
    folder = tempfile.mkdtemp(prefix="cuadra-tables-")
    tables.setdefault("code_book", CODE_BOOK)
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
