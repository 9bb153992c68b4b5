"""Grower-level subsidy indicators for rice and maize."""

from decimal import Decimal
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from fieldgrant.functions.numbers import (
    TOTAL,
    bucketize,
    safe_percent,
    safe_divide,
    ratio_sort_key,
    sum_or_zero,
    total_or_zero,
)
from fieldgrant.functions.text import fill_null
from fieldgrant.operators.joins import skew_join
from fieldgrant.operators.ordering import top_n_per_group
from fieldgrant.operators.reshape import explode_named_rows, alias_columns
from fieldgrant.plans.indicators.budgets import COST_TYPE, read_budgets
from fieldgrant.plans.reports.measures import is_input_program, value_for_program
from fieldgrant.programs import FERTILIZER, MAIZE, MECHANIZATION, RICE, SEEDS
from fieldgrant.sources.store import read_grants, read_recipients

# Fixed dollar value of mechanization, used instead of the grant's recorded amount.
MECHANIZATION_RATES = {RICE: 200, MAIZE: 70}

# Published production cost per hectare, used to rank growers.
PUBLISHED_COSTS = {RICE: Decimal("1590.99"), MAIZE: Decimal("1835.30")}

# Inclusive upper bound on the mean cost reduction (%) for each grade below EXCELENTE.
IMPACT_GRADES = {"MODERADO": 10, "BUENO": 20}
FINE_IMPACT_GRADES = {"BAJO": 5, **IMPACT_GRADES}


def read_staple_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rice and maize grants, with `crop` and `hectares` columns."""
    grants = read_grants(spark, data_dir).filter(col("tipo_cultivo").isin(RICE, MAIZE))
    return grants.withColumnsRenamed(
        {"tipo_cultivo": "crop", "hectareas_beneficiadas": "hectares"}
    )


def _value_for_crop(values_by_crop: dict[str, int | Decimal]) -> Column:
    return when(col("crop") == RICE, values_by_crop[RICE]).otherwise(
        values_by_crop[MAIZE]
    )


def _read_grants_with_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read staple grants and add `value`: the amount, or a flat rate per mechanization service."""
    is_mechanization = col("program") == MECHANIZATION.tag
    value = when(is_mechanization, _value_for_crop(MECHANIZATION_RATES)).otherwise(
        fill_null("monto", 0)
    )
    return read_staple_grants(spark, data_dir).withColumn("value", value)


def subsidy_reach_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recipients, grants and subsidy value for seeds, fertilizer and mechanization.

    The TOTAL row counts growers and grants across all programs, but sums only these three amounts.
    """
    tags = (SEEDS.tag, FERTILIZER.tag, MECHANIZATION.tag)
    by_grower = _read_grants_with_value(spark, data_dir).groupBy("beneficiario_id")
    subtotals = by_grower.agg(
        count("*").alias("grants"),
        *(
            count(value_for_program(tag, "value")).alias(f"grants_{tag}")
            for tag in tags
        ),
        *(F.sum(value_for_program(tag, "value")).alias(f"value_{tag}") for tag in tags),
    )

    def build_metrics(grants_col: str, amount: Column) -> dict[str, Column]:
        recipient_count = count_if(col(grants_col) > 0)
        return {
            "recipients": recipient_count,
            "grants": sum_or_zero(grants_col),
            "amount": amount.cast(TOTAL),
            "grants_per_recipient": fill_null(
                safe_divide(F.sum(grants_col), recipient_count), 0.0
            ),
        }

    amounts = {tag: sum_or_zero(f"value_{tag}") for tag in tags}
    metrics = {
        tag: build_metrics(f"grants_{tag}", amount) for tag, amount in amounts.items()
    }
    metrics["TOTAL"] = build_metrics("grants", reduce(add, amounts.values()))
    return subtotals.select(explode_named_rows("program", metrics))


def programs_per_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the growers with grants from exactly one, two and three programs."""
    grower_programs = (
        read_staple_grants(spark, data_dir)
        .select("beneficiario_id", "program")
        .distinct()
    )
    metrics = {n: {"recipients": count_if(col("count") == n)} for n in (1, 2, 3)}
    return (
        grower_programs.groupBy("beneficiario_id")
        .count()
        .select(explode_named_rows("programs", metrics))
    )


def _grower_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum production `cost` and subsidies `received` per registered grower with a positive cost."""
    cost = F.sum(col("hectares") * _value_for_crop(PUBLISHED_COSTS))
    balances = (
        _read_grants_with_value(spark, data_dir)
        .groupBy("beneficiario_id")
        .agg(*alias_columns(grants=count("*"), received=F.sum("value"), cost=cost))
        .filter(col("cost") > 0)
    )
    return balances.join(
        read_recipients(spark, data_dir), "beneficiario_id", "left_semi"
    )


def top_savers(spark: SparkSession, data_dir: str, top: int = 5) -> DataFrame:
    """Rank growers by the share of their production cost that subsidies cover, and by grant count.

    `ranking` is "saving" or "grants". Ties are broken by highest cost coverage, then by highest
    amount received, then by lowest recipient ID.
    """
    received, cost = col("received"), col("cost")
    sort_keys = {
        "saving": {"lead": lit(0).cast("bigint")},
        "grants": {"lead": col("grants")},
    }
    candidates = (
        _grower_balances(spark, data_dir)
        .withColumn("covered", ratio_sort_key(received, cost))
        .select("*", explode_named_rows("ranking", sort_keys))
    )
    order_by = [desc("lead"), desc("covered"), desc("received"), "beneficiario_id"]
    # Broadcast the 2 * top ranked rows to look up names without shuffling all recipients.
    top_growers = broadcast(
        top_n_per_group(candidates, top, order_by, within=["ranking"])
    )
    return (
        read_recipients(spark, data_dir)
        .join(top_growers, "beneficiario_id")
        .select(
            "ranking",
            "position",
            "beneficiario_id",
            "cedula",
            "nombres_completos",
            "grants",
            *alias_columns(
                received=received.cast(TOTAL),
                cost=cost.cast(COST_TYPE),
                net_cost=(cost - received).cast(COST_TYPE),
                saving_pct=safe_percent(received, cost),
            ),
        )
    )


def grower_saving_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize growers with a positive cost in one row: totals, means and the top saver."""
    received, cost = col("received"), col("cost")
    sort_key = struct(
        ratio_sort_key(received, cost), received, bitwise_not("beneficiario_id")
    )
    return _grower_balances(spark, data_dir).agg(
        *alias_columns(
            growers=count("*"),
            grants=sum_or_zero("grants"),
            received=total_or_zero(received),
            grants_per_grower=avg("grants"),
            mean_received=safe_divide(F.sum(received), count("*")),
            mean_net_cost=safe_divide(F.sum(cost - received), count("*")),
            fully_covered=count_if(received >= cost),
            best_saver_id=max_by("beneficiario_id", sort_key),
            best_saving_pct=F.max(safe_percent(received, cost)),
        )
    )


def recipient_saving_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subsidies received with production cost for each registered grower.

    `subsidies` has one entry per crop and program, so its size is bounded for any number of grants.
    """
    subtotals = (
        _read_grants_with_value(spark, data_dir)
        .groupBy("beneficiario_id", "crop", "program")
        .agg(
            *alias_columns(
                grants=count("*"),
                hectares=sum_or_zero("hectares"),
                value=F.sum("value"),
            )
        )
    )
    rates = read_budgets(spark, data_dir).select("crop", "cost_ha")
    sums = (col(name).cast(TOTAL).alias(name) for name in ("hectares", "value"))
    received = F.sum("value")
    cost = sum_or_zero(col("hectares") * col("cost_ha"))
    metrics = {
        "subsidies": sort_array(
            collect_list(struct("crop", "program", "grants", *sums))
        ),
        "received": received.cast(TOTAL),
        "cost": cost.cast("double"),
        "net_cost": (cost - received).cast("double"),
        "reduction_pct": when(cost > 0, safe_percent(received, cost)).otherwise(0.0),
    }
    with_rates = skew_join(subtotals, rates, "crop", spread_by="beneficiario_id")
    grower_totals = with_rates.groupBy("beneficiario_id").agg(*alias_columns(**metrics))
    return grower_totals.join(
        read_recipients(spark, data_dir), "beneficiario_id"
    ).select("beneficiario_id", "cedula", *metrics)


def weighted_cost_reduction(
    spark: SparkSession, data_dir: str, fine_grades: bool = False
) -> DataFrame:
    """Compute the main indicator: growers' cost reduction and profit increase from subsidies.

    `weighted_pct` averages each grower's reduction, weighted by area times amount received;
    `simple_pct` is the ratio of the totals. Mechanization is valued per hectare here.
    With `fine_grades`, the lowest reductions are graded BAJO instead of MODERADO.
    """
    area = col("hectares")
    value = when(is_input_program(), col("monto")).when(
        col("program") == MECHANIZATION.tag, area * _value_for_crop(MECHANIZATION_RATES)
    )
    rates = read_budgets(spark, data_dir).select("crop", "cost_ha", "profit_ha")
    aggs = alias_columns(
        hectares=F.sum(area),
        value=F.sum(value),
        cost=F.sum(area * col("cost_ha")),
        profit=F.sum(area * col("profit_ha")),
    )
    grower_totals = (
        skew_join(
            read_staple_grants(spark, data_dir).filter(area > 0), rates, "crop", "inner"
        )
        .groupBy("beneficiario_id")
        .agg(*aggs)
        .filter((col("value") > 0) & (col("cost") > 0))
        .join(read_recipients(spark, data_dir), "beneficiario_id", "left_semi")
    )

    # SQL strings need one JVM call per expression instead of one per operand.
    totals = grower_totals.selectExpr(
        "count(*) AS recipients",
        *(
            f"ifnull(sum({name}), 0) AS {name}"
            for name in ("hectares", "value", "cost", "profit")
        ),
        "sum(double(hectares) * value) AS weight",
        "sum(double(hectares) * value * (double(100 * value) / double(cost))) AS weighted",
    )
    metrics = totals.selectExpr(
        "recipients",
        f"CAST(hectares AS {TOTAL}) AS hectares",
        f"CAST(value AS {TOTAL}) AS amount",
        "double(cost) AS cost",
        "double(profit) AS profit_without",
        "double(profit + value) AS profit_with",
        "if(weight > 0, weighted / weight, 0) AS weighted_pct",
        "if(cost > 0, double(100 * value) / double(cost), 0) AS simple_pct",
        "if(profit > 0, double(100 * value) / double(profit), 0) AS increase_pct",
    )
    grades = FINE_IMPACT_GRADES if fine_grades else IMPACT_GRADES
    return metrics.withColumn(
        "impact", bucketize(col("weighted_pct"), grades, "EXCELENTE")
    )
