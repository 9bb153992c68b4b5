"""Boundary tests for jobs on staging data. All people, IDs and data errors are synthetic."""

from datetime import date

import pytest

from fieldgrant.plans import operational, quality, staging, transform, upsert
from tests.tables import make_feed_record
from tests.worked_cases import Case, table

VALID_ID, MISTYPED = "0912345675", "0912345670"

# The first row passes every strict rule at its boundary value; the next two narrowly fail.
VALIDATION_TABLES = {
    "stg_semilla": [
        *table(
            "cedula nombres_apellidos hectarias_beneficiadas hectarias_totales precio_unitario "
            "inversion cultivo coordenada_x coordenada_y fecha_retiro anio",
            (
                f" {VALID_ID}",
                "ANA",
                2,
                2,
                10,
                20.01,
                "arroz",
                "-82",
                "1.01e7",
                None,
                2024,
            ),
            (
                MISTYPED,
                "EVA",
                2,
                1.99,
                10,
                20.02,
                "nan",
                "-82.01",
                "",
                date(2023, 1, 1),
                2024,
            ),
        ),
        {
            "organizacion": "COOP",
            "nombres_apellidos": "None",
            "coordenada_y": "2 N",
            "anio": 2024,
        },
        {"cedula": VALID_ID, "coordenada_x": "None", "canton": "DAULE", "anio": 2024},
    ],
    "stg_plantas": table(
        "nombres apellidos canton", ("ANA", "PAZ", "BABA"), ("ANA", " ", "nan")
    ),
}

PEOPLE = {
    "stg_semilla": table(
        "cedula nombres_apellidos hectarias_totales numero_acta canton",
        (None, "ana", 0, "1", "BABA"),
        (VALID_ID, "NULL", 9, "None", "BABA"),
        (VALID_ID, "ANA", 0.01, "2", "baba"),
        (VALID_ID, "ANA", None, "3", None),
        ("None", " Ana", 9, "4", ""),
        ("2512345675", "", None, None, None),
        ("0972345675", None, None, None, None),
        ("O9", None, None, None, None),
    ),
    "stg_fertilizante": table(
        "cedula nombres_apellidos canton parroquia recinto coord_x coord_y precio_kit",
        (VALID_ID, "eva", "daule", None, "el salto", "1-2", "9800000N", 10),
        ("None", " ana", " Daule", "nan", "EL SALTO", "612345612345.5", "1", -2),
        (VALID_ID + " ", "", "DAULE", "NORTE", None, "1000000000", None, None),
        (None, "none", None, "NORTE", None, "-75", "2", 10),
    ),
    "beneficiario": table(
        "cedula nombres_completos",
        ("X", "Ana "),
        ("Y", "ANA"),
        (VALID_ID, "LUZ"),
        ("Z", "EVA"),
    ),
    "direccion": table(
        "canton parroquia recinto_comuna_sector",
        ("DAULE", None, None),
        ("Daule", "SUR", "EL SALTO"),
        ("DAULE", "SUR", "EL SALTO"),
    ),
}

NAME = "APELLIDOS Y NOMBRES"
EXPORT = "FERTILIZANTES_CSV"
FEEDS = {
    "feed_records": [
        make_feed_record(
            "MECANIZACION",
            {NAME: " PAZ ", "CU-HA": "1.005", "EDAD": "-3.9", "X": " =A1"},
        ),
        make_feed_record("MECANIZACION", {NAME: "=B2", "EDAD": "nan"}),
        make_feed_record("MECANIZACION", {NAME: "PAZ", "AÑO": "soon"}),
        make_feed_record(
            EXPORT, {"hactarias": "2.345", "fecha_entrega": "13/2/2023", "acta": " a"}
        ),
        make_feed_record(EXPORT, {"hactarias": "", "fecha_entrega": "3/2/2023"}),
        make_feed_record(EXPORT, {"hactarias": " "}),
    ]
}

CASES = [
    Case(
        transform.strict_validation,
        VALIDATION_TABLES,
        "id es_valido errors",
        [
            (1, True, []),
            (
                2,
                False,
                ["CEDULA", "ANIO", "INVERSION", "HECTAREAS", "COORD_X", "SIN_CULTIVO"],
            ),
            (3, False, ["COORD_Y", "SIN_BENEFICIARIO"]),
            (4, True, []),
        ],
    ),
    Case(
        transform.validation_error_report,
        VALIDATION_TABLES,
        "label row_count pct_of_invalid",
        [("2", 1, 50), ("6", 1, 50), ("ANIO", 1, 50)],
        "kind = 'errors_per_row' OR label = 'ANIO'",
    ),
    Case(
        transform.validation_recovery,
        VALIDATION_TABLES,
        "year strictly_valid leniently_valid recovered newly_rejected lenient_pct",
        [(2024, 2, 3, 2, 1, 75)],
    ),
    Case(
        quality.pending_readiness,
        VALIDATION_TABLES,
        "source no_name no_canton association_without_name area_without_crop bad_coordinates",
        [("stg_plantas", 1, 1, 0, 0, 0), ("stg_semilla", 2, 3, 1, 1, 2)],
    ),
    Case(
        transform.cleaning_statistics,
        {
            "stg_semilla": table(
                "edad numero_acta hectarias_beneficiadas hectarias_totales fecha_retiro",
                (18, "a", 2.5, 2, date(2026, 8, 31)),
                (101, " A", 2, 2, date(2026, 9, 1)),
                (None, "nan", 1, -1, None),
            )
        },
        "rule rows_affected hectares_cut",
        [
            ("age_range", 1, None),
            ("area_cap", 2, 2.5),
            ("date_range", 1, None),
            ("missing_acta", 1, None),
            ("negative_number", 1, None),
            ("repeated_acta", 1, None),
        ],
        "rows_affected IN (1, 2)",
    ),
    Case(
        transform.seed_standardization,
        {
            "stg_semilla": table(
                "genero telefono cultivo canton observacion",
                ("mujer ", "09-1111-2222", "soja", " el  Triunfó", "anulado"),
                ("x", "12 34", "maíz duro", "Cañar", "None"),
                ("nan", "none", "plátano", "", "otro"),
            )
        },
        "id genero telefono tipo_cultivo canton estado",
        [
            (1, "F", "+593911112222", "SOYA", "EL TRIUNFO", "CANCELADO"),
            (2, "O", "1234", "OTRO", "CANAR", "SIN ESTADO"),
            (3, None, None, "PLATANO", None, "OTRO"),
        ],
    ),
    Case(
        transform.coordinate_repair,
        {
            "stg_semilla": table(
                "coordenada_x coordenada_y",
                ("61234598765", " 1.99"),
                ("500000", "2"),
                ("612345E", "9.8e6"),
            )
        },
        "id x y",
        [(1, 612345.98, 1.99), (2, None, None), (3, None, 9_800_000)],
    ),
    Case(
        transform.crop_enrichment,
        {
            "stg_semilla": table("cultivo", (" arroz",), ("none",), (" ",), ("soya",)),
            "catalogo_cultivos": table(
                "codigo atributos",
                ("ARROZ", '{"clasificacion_economica": "BASICO", "tipo_ciclo": null}'),
                ("SOYA", '{"clasificacion_economica": "CUT'),
            ),
        },
        "codigo_cultivo clasificacion_economica",
        [(None, None), ("ARROZ", "BASICO"), ("NONE", "NO_CLASIFICADO"), ("SOYA", None)],
    ),
    Case(
        transform.person_extraction,
        PEOPLE,
        "persona_id person_key first_id is_seed_recipient deliveries",
        [(1, "ANA", 1, False, 2), (2, VALID_ID, 3, True, 2)],
    ),
    Case(
        transform.place_extraction,
        PEOPLE,
        "parroquia recinto x y deliveries",
        [(None, "EL SALTO", 612345.5, 9_800_000, 2), ("NORTE", None, None, None, 1)],
    ),
    Case(
        upsert.benefit_key_lookup,
        PEOPLE,
        "id beneficiario_id matched_by direccion_id",
        [
            (1, 3, "cedula", 2),
            (2, 1, "name", 2),
            (3, 3, "cedula", None),
            (4, None, "none", None),
        ],
    ),
    Case(
        quality.national_id_failure_profile,
        PEOPLE,
        "reason pairs pct examples",
        [
            ("LONGITUD", 1, 20, ["O9"]),
            ("OK", 2, 40, [VALID_ID]),
            ("PROVINCIA", 1, 20, ["2512345675"]),
            ("TERCER_DIGITO", 1, 20, ["0972345675"]),
        ],
    ),
    Case(
        quality.national_id_province_distribution,
        PEOPLE,
        "prefix pairs status",
        [("09", 3, "ok"), ("25", 1, "out_of_range"), ("O9", 1, "non_numeric")],
    ),
    Case(
        quality.person_loss_funnel,
        PEOPLE,
        "total distinct_names distinct_ids distinct_persons invalid_names incomplete persons_lost",
        [(8, 4, 4, 6, 4, 6, 4)],
    ),
    Case(
        quality.coordinate_issue_profile,
        PEOPLE,
        "x_status y_status row_count",
        [
            ("non_numeric", "non_numeric", 1),
            ("out_of_range", "missing", 1),
            ("out_of_range", "valid", 1),
            ("valid", "valid", 1),
        ],
        "source = 'stg_fertilizante'",
    ),
    Case(
        quality.staging_value_distribution,
        PEOPLE,
        "position value row_count pct",
        [(1, "BABA", 2, 25), (2, "", 1, 12.5), (3, "baba", 1, 12.5)],
        "source = 'stg_semilla' AND field = 'canton'",
    ),
    Case(
        quality.fertilizer_feed_profile,
        PEOPLE,
        "total rows_with_id distinct_ids places cantons prices mean_price min_price max_npk",
        [(4, 2, 2, 4, 3, 2, 6, -2, None)],
    ),
    Case(
        quality.cross_feed_overlap,
        PEOPLE,
        "source_a rows_a rows_b ids_a ids_b ids_in_both",
        [("stg_fertilizante", 2, 6, 2, 4, 1), ("stg_plantas", 0, 6, 0, 4, 0)],
        "source_b = 'stg_semilla' AND source_a <> 'stg_mecanizacion'",
    ),
    Case(
        quality.load_error_categories,
        {
            "stg_plantas": table(
                "error_message",
                ("Missing CÉDULA",),
                ("cannot update",),
                ("",),
                (None,),
                ("cedula",),
            )
        },
        "category errors first_id",
        [
            ("Cédula Validation", 2, 1),
            ("Date Validation", 1, 2),
            ("Other Validation", 1, 3),
        ],
    ),
    Case(
        staging.mechanization_sheet_to_staging,
        FEEDS,
        "id nombres_apellidos cu_ha edad coord_x anio",
        [(1, "PAZ", 1.01, -3, None, 2024)],
    ),
    Case(
        staging.fertilizer_csv_to_staging,
        FEEDS,
        "id numero_acta hectarias_totales fecha_entrega",
        [(4, " a", 2.35, date(2023, 2, 13)), (5, None, None, date(2023, 3, 2))],
    ),
    Case(
        staging.approx_feed_column_profile,
        FEEDS,
        "column_name cells filled inferred_type approx_distinct",
        [(NAME, 3, 3, "text", 2), ("EDAD", 2, 1, "number", 1)],
        "feed = 'MECANIZACION' AND cells > 1",
    ),
    Case(
        operational.mechanization_staging_to_operational,
        {
            "stg_mecanizacion": table(
                "cedula nombres_apellidos edad inversion coord_x",
                (" ", " ", 2023, 5, "1e2"),
                ("None", "FAILS", 2024, 6, None),
                ("None", " ANA ", 0, None, "5E"),
                (" A", "OTHER", None, -1, None),
            ),
            "beneficiario": [{"cedula": "A"}],
        },
        "id status cedula is_new_recipient nombres_completos monto x fecha_entrega",
        [
            (1, "ok", "TEMP_1", True, "NO_ESPECIFICADO", 5, 100, None),
            (2, "error", None, None, None, None, None, None),
            (3, "ok", "None", True, "ANA", None, None, None),
            (4, "ok", "A", False, "STORED NAME", -1, None, None),
        ],
    ),
]


@pytest.mark.parametrize("case", CASES, ids=str)
def test_job_matches_expected_output(spark, make_data, case):
    assert case.result(spark, make_data(**case.tables)) == case.expected
