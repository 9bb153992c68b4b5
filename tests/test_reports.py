"""Tests for reports and indicators, using cases small enough to verify by hand."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from decimal import Decimal

import pytest

from fieldgrant.plans import indicators, reports
from fieldgrant.plans.indicators.scenarios import Scenario
from fieldgrant.sources.store import read_grants
from tests.tables import collect_sorted_rows


def make_budget_item(category: str, cost: int, cost_type: str = "DIRECTO") -> dict:
    return {
        "categoria": category,
        "cantidad": Decimal(1),
        "precio_unitario": Decimal(cost),
        "tipo_costo": cost_type,
        "subsidiable": category == "SEMILLA",
    }


# A hectare of rice costs 1,000 and generates 1,500 in revenue.
RICE_BUDGET = {
    "cultivo": "ARROZ",
    "rendimiento": 50,
    "precio_venta": 30,
    "rubros": [
        make_budget_item("SEMILLA", 200),
        make_budget_item("MANO_OBRA", 600),
        make_budget_item("ADMINISTRATIVO", 200, "INDIRECTO"),
    ],
}


def make_rice_grant(
    recipient_id: int, hectares: float, amount: float, program: str = "SEMILLAS"
) -> dict:
    return {
        "beneficiario_id": recipient_id,
        "tipo_beneficio": program,
        "tipo_cultivo": "ARROZ",
        "hectareas_beneficiadas": hectares,
        "monto": amount,
    }


def test_cost_reduction_weights_recipients_by_area_and_amount(spark, make_data):
    grants = [make_rice_grant(1, 1, 100), make_rice_grant(2, 3, 999, "mecanizacion")]
    excluded = [
        make_rice_grant(1, 0, 500),
        make_rice_grant(3, 1, 500, "PLANTAS"),
        make_rice_grant(9, 1, 500),
    ]
    recipients = [{"cedula": cedula} for cedula in "ABC"]
    data_dir = make_data(
        beneficio=grants + excluded,
        beneficiario=recipients,
        matriz_costos=[RICE_BUDGET],
    )
    result = indicators.weighted_cost_reduction(spark, data_dir).first()
    assert (result.recipients, result.amount) == (2, 700)
    assert (result.cost, result.profit_with) == (4000, 2700)
    assert result.weighted_pct == pytest.approx((10 * 100 + 20 * 1800) / 1900)
    assert (result.simple_pct, result.increase_pct, result.impact) == (
        17.5,
        35,
        "BUENO",
    )


def test_fine_grades_adds_separate_grade_for_lowest_impact(spark, empty_data):
    result = indicators.weighted_cost_reduction(spark, empty_data, fine_grades=True)
    assert result.first().impact == "BAJO"


def test_top_savers_breaks_ties_by_amount_received(spark, make_data):
    areas = [0.07, 0.03, 0.11, 0.49, 0.01, 0.49]
    grants = [
        make_rice_grant(n, area, round(area * 100))
        for n, area in enumerate(areas, start=1)
    ]
    data_dir = make_data(
        beneficio=grants, beneficiario=[{"cedula": cedula} for cedula in "ABCDEF"]
    )
    savers = indicators.top_savers(spark, data_dir).filter("ranking = 'saving'")
    assert [
        recipient_id
        for _, recipient_id in collect_sorted_rows(
            savers, "position", "beneficiario_id"
        )
    ] == [4, 6, 3, 1, 2]


def test_computes_savings_for_custom_scenario(spark, make_data):
    data_dir = make_data(
        beneficio=[make_rice_grant(1, 10, 0)], matriz_costos=[RICE_BUDGET]
    )
    scenario = Scenario("half", {"SEMILLA": 0.5, "MANO_OBRA": 1.0})
    result = indicators.subsidy_scenarios(spark, data_dir, [scenario]).first()
    assert (result.scenario, result.direct_saving) == ("half", 100)
    assert result.total_saving == pytest.approx(10 * (1000 - 700 * 1.205))


def test_filters_return_rows_unchanged_and_reject_unknown_values(spark, awkward_data):
    unfiltered = indicators.crop_program_subsidies(spark, awkward_data)
    filtered = indicators.crop_program_subsidies(
        spark, awkward_data, crop="maiz", program="Plantas"
    )
    (expected,) = collect_sorted_rows(
        unfiltered.filter("crop = 'MAIZ' AND program = 'PLANTAS'")
    )
    assert collect_sorted_rows(filtered) == [expected]
    with pytest.raises(ValueError, match="unknown crop"):
        indicators.crop_program_subsidies(spark, awkward_data, crop="TRIGO")
    with pytest.raises(ValueError, match="unknown program"):
        indicators.crop_program_subsidies(spark, awkward_data, program="RIEGO")


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_data
):
    amounts_by_group = defaultdict(list)
    grants = read_grants(spark, sample_data).dropna(subset="monto")
    for amount, program, crop in collect_sorted_rows(
        grants, "monto", "program", "tipo_cultivo"
    ):
        amounts_by_group[program, crop or "NO_ESPECIFICADO"].append(amount)
    previous = {}
    estimates = reports.approx_amount_percentiles(spark, sample_data)
    for program, crop, percentile, n, amount in collect_sorted_rows(estimates):
        amounts = amounts_by_group[program, crop]
        assert amount in amounts and amount >= previous.get((program, crop), amount)
        assert bisect_left(amounts, amount) <= (percentile / 100 + 0.005) * n + 1
        assert bisect_right(amounts, amount) >= (percentile / 100 - 0.005) * n - 1
        previous[program, crop] = amount
