"""Report and indicator tests on synthetic data with ties, nulls, bad labels and half cents."""

from datetime import date

import pytest

from fieldgrant.plans import indicators, operational, reports, star
from tests.tables import collect_sorted_rows
from tests.test_reports import RICE_BUDGET
from tests.worked_cases import Case, table

SEED = "SEMILLAS"
KIT = "FERTILIZANTES"
TRACTOR = "MECANIZACION"

# Recipients 1 and 2 tie at 100.01. Recipient 4 has no grants, and 9 is missing from beneficiario.
STORE = {
    "beneficio": table(
        "beneficiario_id tipo_beneficio tipo_cultivo fecha_entrega monto hectareas_beneficiadas",
        (1, SEED, "ARROZ", date(2021, 3, 1), 100, 1),
        (1, "semillas", "MAIZ", date(2024, 3, 31), 0.01, None),
        (2, SEED, "ARROZ", date(2024, 3, 1), 50, 2),
        (1, "fertilizantes", "ARROZ", None, None, 1),
        (2, KIT, None, date(2024, 1, 1), 50.01, 0),
        (3, TRACTOR, "MAIZ", None, 999, 4),
        (9, "ARROZ", "ARROZ", date(2024, 5, 5), -10, None),
    ),
    "beneficiario": table(
        "cedula direccion_id genero telefono hectarias_totales",
        ("A", 1, " m", "", 5),
        ("B", 2, "FEMENINO", None, None),
        ("C", 3, None, None, None),
        ("D", None, "HOMBRE", None, None),
    ),
    "direccion": table("canton", ("daule",), ("BABA",), (" ",)),
    "beneficiario_asociacion": table(
        "beneficiario_id asociacion", (1, "ZETA"), (1, "ALFA"), (2, "BETA")
    ),
    "canton_provincia": table(
        "canton provincia",
        ("DAULE", "GUAYAS"),
        ("DAULE", "AZUAY"),
        ("BABA", "LOS RIOS"),
    ),
    "catalogo_cultivos": table(
        "codigo atributos", ("ARROZ", '{"nombre_cultivo": "Arroz"}')
    ),
    "matriz_costos": [RICE_BUDGET | {"total_declarado": 995, "tolerancia": 5}],
}

# Seeds: 5 sacks for 80 at a mean price of 15. Fertilizer: 1 kit for 100. Mechanization: 1.5 ha.
RICE = {
    "stg_semilla": table(
        "processed cultivo precio_unitario entrega hectarias_beneficiadas",
        (True, " arroz ", 10, 2, 1),
        (True, "ARROZ", 20, 3, None),
        (True, "ARROZ", 0, 3, 3),
        (True, "\tARROZ", 10, None, 9),
        (False, "ARROZ", 10, 9, 9),
    ),
    "stg_fertilizante": table(
        "processed cultivo precio_kit hectareas",
        (True, "ARROZ", 100, 2),
        (True, "ARROZ", None, 9),
    ),
    "stg_mecanizacion": table(
        "processed cultivo hectareas_beneficiadas inversion",
        (True, "arroz", 1.5, 30),
        (True, "ARROZ ", None, None),
        (True, "", 1, -5),
    ),
    "matriz_costos": [RICE_BUDGET],
}

CASES = [
    Case(
        reports.program_totals,
        STORE,
        "program grants recipients amount per_grant per_recipient",
        [
            ("ARROZ", 1, 1, -10, -10, -10),
            (KIT, 2, 2, 50.01, 25.01, 25.01),
            (TRACTOR, 1, 1, 999, 999, 999),
            (SEED, 3, 2, 150.01, 50, 75.01),
            ("TOTAL", 7, 6, 1189.02, 169.86, 198.17),
        ],
    ),
    Case(
        reports.crop_share_by_program,
        STORE,
        "program crop crop_name amount pct_of_program",
        [
            (KIT, "ARROZ", "Arroz", None, None),
            (KIT, "NO_ESPECIFICADO", None, 50.01, 100),
            (SEED, "ARROZ", "Arroz", 150, 99.99),
            (SEED, "MAIZ", None, 0.01, 0.01),
        ],
        f"program IN ('{SEED}', '{KIT}')",
    ),
    Case(
        reports.program_amount_statistics,
        STORE,
        "program grants stddev_amount p10 p50 p99",
        [(KIT, 2, None, 50.01, 50.01, 50.01), (SEED, 3, 49.995, 10.008, 50, 99)],
        "grants > 1",
    ),
    Case(
        reports.program_area_statistics,
        STORE,
        "grants_with_area hectares amount_per_hectare",
        [(0, None, None), (1, 4, 249.75), (2, 1, 50.01), (2, 3, 50.0033)],
    ),
    Case(
        reports.seed_fertilizer_comparison,
        STORE,
        "scope grants recipients mean_amount pct_of_amount addresses organizations",
        [
            ("BOTH", 5, 2, 50.01, 100, 2, 3),
            (KIT, 2, 2, 50.01, 25, 2, 3),
            (SEED, 3, 2, 50, 75, 2, 3),
        ],
    ),
    Case(
        reports.monthly_trend,
        STORE,
        "month program grants mean_amount",
        [
            (None, KIT, 1, None),
            ("2021-03", SEED, 1, 100),
            ("2024-01", KIT, 1, 50.01),
            ("2024-03", SEED, 2, 25.01),
        ],
    ),
    Case(
        reports.yearly_growth,
        STORE,
        "program year previous_amount growth_pct",
        [(KIT, 2024, None, None), (SEED, 2021, None, None), (SEED, 2024, 100, -49.99)],
    ),
    Case(
        reports.approx_recipient_reach,
        STORE,
        "year grants approx_recipients",
        [("all", 7, 4), ("unknown", 7, 4)],
        "program = 'all'",
    ),
    Case(
        reports.recipient_program_totals,
        STORE,
        "beneficiario_id program mean_amount",
        [
            (1, KIT, None),
            (1, SEED, 50.01),
            (2, KIT, 50.01),
            (2, SEED, 50),
            (3, TRACTOR, 999),
        ],
    ),
    Case(
        reports.top_recipients,
        STORE,
        "scope position cedula per_grant programs",
        [
            (KIT, 1, "B", 50.01, KIT),
            (KIT, 2, "A", None, KIT),
            ("combined", 1, "A", 33.34, f"{KIT}, {SEED}"),
            ("combined", 2, "B", 50.01, f"{KIT}, {SEED}"),
        ],
        f"scope IN ('combined', '{KIT}', 'ARROZ')",
    ),
    Case(
        reports.dual_program_recipients,
        STORE,
        "position beneficiario_id seed_amount fertilizer_amount per_grant",
        [(1, 1, 100.01, 0, 33.34), (2, 2, 50, 50.01, 50.01)],
    ),
    Case(
        reports.gender_distribution,
        STORE,
        "gender persons seed_recipients pct",
        [
            ("Femenino", 1, 1, 25),
            ("Masculino", 1, 1, 25),
            ("No especificado", 2, 0, 50),
        ],
    ),
    Case(
        reports.province_distribution,
        STORE,
        "provincia program grants province_position",
        [
            ("GUAYAS", SEED, 2, 1),
            ("LOS RIOS", SEED, 1, 2),
            ("NO ESPECIFICADO", TRACTOR, 1, None),
        ],
        f"program <> '{KIT}'",
    ),
    Case(
        reports.canton_distribution,
        STORE,
        "canton grants pct_of_grants recipients position",
        [("BABA", 2, 33.33, 1, 1), ("N/A", 1, 16.67, 0, 3), ("daule", 3, 50, 1, 2)],
    ),
    Case(
        reports.organization_distribution,
        STORE,
        "organization grants top_position",
        [("ALFA", 2, 1), ("BETA", 1, 2), ("SIN ORGANIZACIÓN", 1, None)],
        f"program IN ('{SEED}', 'ARROZ')",
    ),
    Case(
        star.crop_category_totals,
        STORE,
        "category grants recipients amount hectares",
        [
            ("ARROZ", 4, 3, 140, 4),
            ("MAIZ", 2, 2, 999.01, 4),
            ("OTROS CULTIVOS", 1, 1, 50.01, 0),
        ],
    ),
    Case(
        star.person_summary_table,
        STORE,
        "cedula provincia grants years mean_amount crops",
        [
            ("A", "GUAYAS", 2, 2, 50.005, "ARROZ, MAIZ"),
            ("B", "LOS RIOS", 2, 1, 50.005, "ARROZ, NO_ESPECIFICADO"),
        ],
    ),
    Case(
        star.star_kpis,
        STORE,
        "persons repeat_recipients mean_positive_amount provinces "
        "pct_phone pct_gender pct_with_area",
        [(4, 2, 239.804, 2, 25, 75, 50)],
    ),
    Case(
        operational.repeated_grant_audit,
        {
            "beneficio": table(
                "tipo_beneficio monto", *[(SEED, 5)] * 2, ("semillas", 5), (SEED, 6)
            )
        },
        "grants repeated_deliveries surplus_grants surplus_amount surplus_pct",
        [(4, 1, 2, 10, 50)],
    ),
    Case(
        indicators.subsidy_reach_summary,
        STORE,
        "program recipients grants amount",
        [
            (KIT, 1, 1, 0),
            (TRACTOR, 1, 1, 70),
            (SEED, 2, 3, 150.01),
            ("TOTAL", 4, 6, 220.01),
        ],
    ),
    Case(
        indicators.programs_per_recipient,
        STORE,
        "programs recipients",
        [(1, 3), (2, 1), (3, 0)],
    ),
    Case(
        indicators.recipient_saving_detail,
        STORE,
        "cedula received cost net_cost reduction_pct",
        [
            ("A", 100.01, 2000, 1899.99, 5.0005),
            ("B", 50, 2000, 1950, 2.5),
            ("C", 70, 0, -70, 0),
        ],
    ),
    Case(
        indicators.crop_cost_reduction,
        STORE,
        "crop hectares cost_with reduction_pct breakdown",
        [
            ("ARROZ", 4, 3860, 3.5, [("ARROZ", -10), (KIT, 0), (SEED, 150)]),
            ("MAIZ", 4, -999.01, 0, [(TRACTOR, 999), (SEED, 0.01)]),
        ],
    ),
    Case(
        indicators.crop_program_options,
        STORE,
        "crop program",
        [("ARROZ", KIT), ("ARROZ", SEED), ("MAIZ", TRACTOR), ("MAIZ", SEED)],
    ),
    Case(
        indicators.crop_cost_summary,
        STORE,
        "direct_cost subsidizable_cost matches_declared profit benefit_cost_ratio area_cost",
        [(800, 200, False, 500, 1.5, 4000)],
    ),
    Case(
        indicators.cost_item_breakdown,
        STORE,
        "line pct_of_budget area_cost",
        [(1, 20, 800), (2, 60, 2400), (3, 20, 800)],
    ),
    Case(
        indicators.recipient_scenario_savings,
        STORE,
        "beneficiario_id cost_with saving saving_pct",
        [(1, 723, 277, 27.7), (2, 1446, 554, 27.7)],
        "scenario IN ('solo_semillas', 'solo_fertilizantes')",
    ),
    Case(
        indicators.rice_program_savings,
        RICE,
        "program deliveries units investment market_price saving contribution_pct coverage_pct",
        [
            (KIT, 1, 1, 100, 115, 15, 4.5455, 50),
            (TRACTOR, 2, 1.5, 300, 200, 300, 90.9091, 37.5),
            (SEED, 2, 5, 80, 18, 15, 4.5455, 25),
        ],
    ),
    Case(
        indicators.rice_program_savings,
        {},
        "program market_price saving coverage_pct",
        [(KIT, 0, 0, None), (TRACTOR, 200, 0, None), (SEED, 0, 0, None)],
    ),
    Case(
        indicators.rice_investment_efficiency,
        RICE,
        "investment saving efficiency grade profit_with_ha improvement_pct",
        [
            (180, 30, 0.1667, "DEFICIENTE", 507.5, 1.5),
            (480, 330, 0.6875, "BUENA", 582.5, 16.5),
        ],
    ),
    Case(
        reports.delivery_size_value,
        RICE,
        "position entrega deliveries cost cost_per_unit",
        [(1, 3, 2, 60, 10), (2, 2, 1, 20, 10)],
    ),
    Case(
        reports.mechanization_by_crop,
        RICE,
        "crop services mean_hectares mean_investment",
        [("ARROZ", 2, 0.75, 15), ("SIN CULTIVO", 1, 1, -5)],
    ),
    Case(
        reports.canton_program_totals,
        STORE,
        "canton grants recipients amount mean_amount",
        [("BABA", 1, 1, 50, 50), ("daule", 2, 1, 100.01, 50.01)],
        f"program = '{SEED}'",
    ),
    Case(
        reports.plant_deliveries_by_canton,
        {
            "stg_plantas": table(
                "processed canton asociaciones entrega",
                (True, "baba", "coop", 10),
                (True, " BABA", "COOP ", None),
                (True, "nan", None, None),
                (False, "BABA", "OTHER", 99),
            )
        },
        "canton associations plants mean_plants pct_of_deliveries",
        [("BABA", 1, 10, 10, 66.6667), ("NO ESPECIFICADO", 0, 0, None, 33.3333)],
    ),
    Case(
        star.recipient_band_distribution,
        STORE,
        "farm_band persons recipients grants amount",
        [("NO ESPECIFICADO", 3, 2, 3, 1099.01), ("PEQUEÑO (1-5 ha)", 1, 1, 3, 100.01)],
    ),
    Case(
        indicators.grower_saving_overview,
        STORE,
        "growers grants received fully_covered best_saver_id best_saving_pct",
        [(3, 5, 220.01, 0, 1, 3.143)],
    ),
    Case(
        indicators.staple_subsidy_totals,
        STORE,
        "crop grants amount pct_of_hectares",
        [("ARROZ", 4, 140, 50), ("MAIZ", 2, 999.01, 50), ("all", 6, 1139.01, 100)],
        "program = 'all'",
    ),
    Case(
        indicators.scenario_cost_structure,
        STORE,
        "direct_with indirect_without indirect_with profit_with added_profit",
        [(600, 200, 123, 777, 831)],
        "scenario = 'solo_semillas'",
    ),
    Case(
        indicators.scenario_item_savings,
        STORE,
        "line paid_share saving_ha public_cost",
        [(1, 1, 200, 600)],
        "scenario = 'programa_completo'",
    ),
    Case(
        indicators.rice_chart_series,
        RICE,
        "series value",
        [("investment", 80), ("market_price", 18), ("paid_price", 15), ("saving", 15)],
        f"program = '{SEED}' AND series <> 'coverage_pct'",
    ),
    Case(
        indicators.rice_executive_summary,
        RICE,
        "grade mechanization_saving mechanization_gain_pct",
        [("BUENA", 300, 312.5)],
    ),
    Case(
        indicators.costliest_rice_deliveries,
        RICE,
        "program position id cost",
        [(KIT, 1, 1, 100), (SEED, 1, 2, 60), (SEED, 2, 1, 20)],
        f"program <> '{TRACTOR}'",
    ),
]


@pytest.mark.parametrize("case", CASES, ids=str)
def test_job_matches_expected_output(spark, make_data, case):
    assert case.result(spark, make_data(**case.tables)) == case.expected


def test_crop_program_subsidies_accepts_every_filter_option(spark, make_data):
    data_dir = make_data(**STORE)
    for option in collect_sorted_rows(indicators.crop_program_options(spark, data_dir)):
        report_df = indicators.crop_program_subsidies(spark, data_dir, *option)
        assert collect_sorted_rows(report_df, "crop", "program") == [option]


def test_crop_cost_summary_filters_by_crop(spark, make_data):
    data_dir = make_data(matriz_costos=[RICE_BUDGET, RICE_BUDGET | {"cultivo": "MAIZ"}])
    assert collect_sorted_rows(
        indicators.crop_cost_summary(spark, data_dir, "maiz"), "cultivo"
    ) == [("MAIZ",)]
