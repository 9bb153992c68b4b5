"""Generate a small dataset in which nearly every value is an edge case.

All data is synthetic, and much of it is deliberately malformed.
"""

import json
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql.types import StructType

from fieldgrant.sources.feeds import FEEDS
from tests.tables import DEFAULTS, arrow_schema, csv_record, write_tables

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
PADDINGS = ["", "", "", "", " ", "\t", NO_BREAK_SPACE, "\N{IDEOGRAPHIC SPACE}", "\n"]
NULL_LIKE_VALUES = [None, "", " ", "nan", "NaN", "None", "NONE", "null"]

# Value pools keyed by a substring of the column name. The first matching key is used.
TEXTS = {
    "cedula": """
        0912345675 0912345675 0102030400 1710034065 9999999999 9999999999 912345675 012345675
        0912345675.0 O912345675 09-1234-5675 0912345675001 09123456751 0012345678 2512345678
        3112345678 9512345678 0972345678 0912345678 TEMP_7 s/n 7 ０９１２３４５６７５ ANA""".split(),
    "nombres": [
        "ANA",
        "ana",
        "Ana  Paz",
        "ANA PAZ",
        "ANÁ PAZ",
        "LUIS",
        "ÑAÑO",
        "EVA",
        "ROSA",
        "IVO",
    ],
    "telefono": [
        "0991234567",
        "991234567",
        "099123456",
        "1991234567",
        "099-123 / 4567",
        "no tiene",
    ],
    "genero": [
        "M",
        "f",
        "Masculino",
        "FEMENINO",
        "hombre",
        "MUJER",
        "masc",
        "FEM",
        "NO ESPECIFICADO",
    ],
    "canton": [
        "DAULE",
        "DAULE",
        "daule",
        "BOLÍVAR",
        "BOLIVAR",
        "EL  EMPALME",
        "A|B",
        "N/A",
        "ÑAN",
    ],
    "coord": """
        -79.5 -82 -75 -5 2 -2.25 180 180.01 -90 500000 612345.678 800000 9700000 9876543.215
        10100000 6.123E5 6123459876543 61234567890.5 612345612345.25 6.12345987e12 604238.838E
        612345. .5 12.E 1e999 0e99 -0 999999999 1000000000 99999999999999 9999999999999.995 -.
        1.2.3 norte""".split()
    + ["-2.72, -79.94", "612345 9876543", "612345 m", "61 2E"],
    "cultivo": [
        "ARROZ",
        "ARROZ",
        "ARROZ",
        "arroz",
        "MAIZ",
        "maíz",
        "SOJA",
        "CAFE",
        "Plátano",
        "ROTO",
    ],
    "error_message": [
        "latitud y fecha",
        "CÉDULA repetida",
        "update failed",
        "tipo",
        "required",
        "?",
    ],
    "acion": [
        "Asoc. Coop Agricola",
        "ASOC. COOP AGRICOLA",
        "junta de mujeres",
        "SIN ORGANIZACIÓN",
        *(
            "UNIÓN GANADERIA",
            "grupo",
            "ENTREGADO",
            "en proceso",
            "ANULADO",
            'dijo "sí",\ny firmó',
        ),
    ],
    "": ["NORTE", "norte", "SUR", "B|C", "Río  Chico"],
}
INTEGERS = {
    "edad": [-8000, -1, 0, 17, 18, 40, 40, 100, 101, 120, 121, 2023, 2024, -(2**31)],
    "anio": [0, 1999, 2000, 2024, 2024, 2024, 2030, 2031, 2**31 - 1],
    "": [-3, 0, 1, 1, 2, 5, 6, 2**31 - 1],
}
DECIMALS = "-1 0 0.01 0.5 0.51 1 1 1.5 2 2.25 3 5 10 50 50.01 100.05 999999.99".split()
DATES = [
    *(
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2020, 1, 1),
        date(2021, 1, 3),
        date(2024, 2, 29),
    ),
    *(
        date(2024, 2, 29),
        date(2025, 8, 31),
        date(2025, 9, 1),
        date(2026, 8, 31),
        date(2026, 9, 1),
    ),
]
TIMESTAMPS = [
    datetime(2023, 12, 31, 23, 59, 59),
    datetime(2024, 1, 1),
    datetime(2025, 1, 1),
]

NUMBER_CELLS = """
    0 7 40 2024 2024.9 -3.7 +5 .5 5. 2.675 -2.675 0.0005 2.5E+00 1e3 0e99 1e-99999999 0,65 =M7*2
    12d Infinity ٣ 1_000 99999999.995 2147483647.9 2147483648 1e40""".split()
DATE_CELLS = [
    *"2024-02-13 2024-2-3 13/02/2024 02/13/2024 3/4/2024 2024-02-30 30/02/2024 0000-01-01".split(),
    *(
        "24-02-13",
        "2024-02-13 08:30:00",
        "3/4/2024 23:59:59",
        "2024-02-13 24:00:00",
        "2024-02-13T08",
    ),
]
LINE_CORRUPTIONS = [',"open', ",extra", 'in"side', "\n", ',"closed"late']

BUDGET_SIZES = [("ARROZ", 25), ("MAIZ", 25), ("PAPAYA", 0)]

# Sparse, negative and very large ids, to catch code that assumes sequential ids.
IDS = [*range(-40, 200), *range(2**22 - 20, 2**22 + 20), *range(2**50, 2**50 + 400, 5)]


def write_edge_case_data(output_dir: Path, seed: int) -> str:
    """Write all input tables. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    row_counts = {
        "stg_semilla": 300,
        "stg_fertilizante": 200,
        "stg_plantas": 80,
        "stg_mecanizacion": 80,
    }
    row_counts |= {"direccion": 60, "beneficiario": 30, "beneficio": 350}
    tables = {
        table: _random_rows(rng, table, num_rows)
        for table, num_rows in row_counts.items()
    }

    address_ids = [row["id"] for row in tables["direccion"]]
    recipient_ids = [row["id"] for row in tables["beneficiario"]] + [987_654]
    for recipient in tables["beneficiario"]:
        recipient["cedula"] = recipient["cedula"] or f"TEMP_{recipient['id']}"
        recipient["direccion_id"] = rng.choice([*address_ids[:12], None, 987_654])
        recipient["fecha_nacimiento"] = rng.choice(
            [
                None,
                *(
                    date(2025 - age, 1, 1)
                    for age in (-1, 17, 18, 25, 26, 30, 50, 65, 75, 76)
                ),
            ]
        )
    program_tags = "SEMILLAS SEMILLAS semillas FERTILIZANTES fertilizantes MECANIZACION PLANTAS ARROZ TOTAL"
    crops = (
        ["ARROZ"] * 4
        + ["MAIZ"] * 3
        + [" maiz", "MAÍZ", "PAPAYA", "NO_ESPECIFICADO", "", None]
    )
    for grant in tables["beneficio"]:
        grant["beneficiario_id"] = rng.choice(
            recipient_ids[3:] + recipient_ids[-2:] * 5
        )
        grant["tipo_beneficio"] = rng.choice([*program_tags.split(), " SEMILLAS"])
        grant["tipo_cultivo"] = rng.choice(crops)
    for delivery, address in zip(
        tables["stg_fertilizante"], tables["direccion"], strict=False
    ):
        address_columns = ("canton", "parroquia", "recinto", "coord_x", "coord_y")
        delivery |= dict(zip(address_columns, list(address.values())[1:], strict=True))
    memberships = {
        (rng.choice(recipient_ids), rng.choice([*TEXTS["acion"], "", "nan"]))
        for _ in range(35)
    }

    return write_tables(
        output_dir,
        **tables,
        beneficiario_asociacion=[
            {"beneficiario_id": i, "asociacion": a} for i, a in sorted(memberships)
        ],
        feed_records=_random_feed_records(rng),
        canton_provincia=[
            {"orden": 7, "canton": "BOLÍVAR", "provincia": "MANABÍ", "region": "COSTA"},
            {"orden": -2, "canton": "BOLÍVAR", "provincia": "CARCHI"},
            {
                "orden": 3,
                "canton": "DAULE",
                "provincia": "GUAYAS",
                "zona": "URBANA",
                "region": "COSTA",
            },
            {"orden": 4, "canton": "ÑAN", "provincia": "NO ESPECIFICADO"},
        ],
        catalogo_cultivos=[
            {
                "codigo": "ARROZ",
                "atributos": json.dumps({"nombre_cultivo": "Arroz", "genero": None}),
            },
            {
                "codigo": "MAIZ",
                "atributos": '{"clasificacion_economica": "X", "duracion_ciclo_dias": 9}',
            },
            {
                "codigo": "ROTO",
                "atributos": '{"nombre_cultivo": "Roto", "tipo_ciclo": "CORTO", ',
            },
            {
                "codigo": "SOYA",
                "atributos": '{"clasificacion_economica": "X"} and more',
            },
            {"codigo": "OTRO", "atributos": "null"},
            {"codigo": "cafe", "atributos": ""},
        ],
        matriz_costos=[
            _random_budget(rng, crop, num_items)
            for crop, num_items in rng.sample(BUDGET_SIZES, 3 - seed % 2)
        ],
    )


def _pool_for_column(pools: dict[str, list], column: str) -> list:
    return next(pool for substring, pool in pools.items() if substring in column)


def _add_random_padding(rng: random.Random, text: str) -> str:
    if rng.random() < 0.3:
        return rng.choice(PADDINGS) + text + rng.choice(PADDINGS)
    return text


def _random_value(rng: random.Random, field: pa.Field) -> object:
    if pa.types.is_string(field.type):
        text = rng.choice(
            NULL_LIKE_VALUES
            if rng.random() < 0.2
            else _pool_for_column(TEXTS, field.name)
        )
        return text and _add_random_padding(rng, text)
    if rng.random() < 0.15:
        return None
    if pa.types.is_boolean(field.type):
        return rng.random() < 0.4
    if pa.types.is_integer(field.type):
        return rng.choice(_pool_for_column(INTEGERS, field.name))
    if pa.types.is_decimal(field.type):
        return rng.choice(DECIMALS + ["0.125", "-0.125"] * (field.type.scale > 2))
    return rng.choice(DATES if pa.types.is_date(field.type) else TIMESTAMPS)


def _random_rows(rng: random.Random, table: str, num_rows: int) -> list[dict]:
    required_columns = set(DEFAULTS.get(table, ())) - {"processed"}
    rows = []
    for row_id in rng.sample(IDS, num_rows):
        row = {field.name: _random_value(rng, field) for field in arrow_schema(table)}
        overrides = {
            name: value
            for name, value in row.items()
            if value is not None or name not in required_columns
        }
        rows.append(overrides | {"id": row_id})
    return rows


def _random_feed_records(rng: random.Random) -> list[dict]:
    records = []
    for feed in FEEDS:
        column_types = {
            field.name: field.dataType.typeName()
            for field in StructType.fromDDL(feed.schema)
        }
        for file_index in range(4):
            columns = rng.sample(list(feed.headers), len(feed.headers) - 2 * file_index)
            columns += columns[:file_index]
            header = csv_record(
                [_add_random_padding(rng, feed.headers[column]) for column in columns]
            )
            for _ in range(25):
                line = csv_record(
                    [
                        _random_cell(rng, column, column_types[column])
                        for column in columns
                    ]
                )
                blank_line = ",".join(
                    rng.choice(["", " ", '""', f'"{NO_BREAK_SPACE}"']) for _ in columns
                )
                malformed_lines = [
                    blank_line,
                    line + rng.choice(LINE_CORRUPTIONS),
                    line[: len(line) // 2],
                    "",
                ]
                records.append(
                    {
                        "feed": feed.name,
                        "file_name": f"{file_index}.csv",
                        "received_at": rng.choice(TIMESTAMPS),
                        "header": header + '"' * (rng.random() < 0.03),
                        "line": (
                            rng.choice(malformed_lines) if rng.random() < 0.2 else line
                        ),
                    }
                )
    return [*records, {"feed": "semillas", "header": ",A,A", "line": "1,x,2"}]


def _random_cell(rng: random.Random, column: str, type_name: str) -> str:
    if rng.random() < 0.1:
        return _add_random_padding(rng, rng.choice([*NULL_LIKE_VALUES[1:], "=A1"]))
    if type_name == "string":
        return _add_random_padding(rng, rng.choice(_pool_for_column(TEXTS, column)))
    pool = NUMBER_CELLS if type_name in ("integer", "decimal") else DATE_CELLS
    return _add_random_padding(
        rng, rng.choice(pool if rng.random() < 0.4 else pool[:5])
    )


def _random_budget(rng: random.Random, crop: str, num_items: int) -> dict:
    def random_decimal() -> Decimal | None:
        return rng.choice([None, *map(Decimal, DECIMALS[:-1])])

    def random_line_item() -> dict:
        return {
            "concepto": rng.choice(
                ["Arado y rastra", "Segundo Arado", "arado", "Riego", None]
            ),
            "cantidad": random_decimal(),
            "precio_unitario": random_decimal(),
            "categoria": rng.choice(
                ["SEMILLA", "FERTILIZANTE", "FITOSANITARIO", "MANO_OBRA", None]
            ),
            "tipo_costo": rng.choice(["DIRECTO", "DIRECTO", "INDIRECTO", None]),
            "subsidiable": rng.choice([True, True, False, None]),
        }

    return {
        "cultivo": crop,
        "rendimiento": rng.choice([0, 60, 2000]),
        "precio_venta": "35.50",
        "tolerancia": "0.01",
        "rubros": [random_line_item() for _ in range(num_items)]
        + [None] * bool(num_items),
    }
