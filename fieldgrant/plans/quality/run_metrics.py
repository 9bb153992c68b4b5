"""Track the store's totals across runs to help detect sudden spikes or drops."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from fieldgrant.functions.numbers import TOTAL, safe_percent, sum_or_zero
from fieldgrant.operators.reshape import explode_named_rows, alias_columns, union_all
from fieldgrant.programs import SEEDS
from fieldgrant.sources.store import read_grants
from fieldgrant.sources.warehouse import Warehouse

RUN_METRICS = "run_metrics"

# If there is no previous run, the baseline is computed from grants created before this date.
BASELINE_DATE = date(2025, 1, 1)


def compute_grant_metrics(grants: DataFrame) -> DataFrame:
    """Return five summary metrics for the grants as (`metric`, `value`) rows."""
    is_seed = col("program") == SEEDS.tag
    person_totals = grants.groupBy("beneficiario_id").agg(
        *alias_columns(
            grants=count_if(is_seed),
            amount=F.sum(when(is_seed, col("monto"))),
            hectares=F.sum(when(is_seed, col("hectareas_beneficiadas"))),
        )
    )
    metrics = {
        "persons": count("*"),
        "seed_recipients": count_if(col("grants") > 0),
        **{
            f"seed_{name}": sum_or_zero(name)
            for name in ("grants", "amount", "hectares")
        },
    }
    metric_rows = {
        metric: {"value": value.cast(TOTAL)} for metric, value in metrics.items()
    }
    return person_totals.select(explode_named_rows("metric", metric_rows))


def run_over_run_metrics(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    baseline_date: date = BASELINE_DATE,
) -> DataFrame:
    """Append the current totals to `run_metrics` and compare them with the previous run.

    The first run in a warehouse also writes a baseline from grants created before `baseline_date`.
    """
    grants = read_grants(spark, data_dir)
    with Warehouse(spark, warehouse_dir).update() as txn:
        run = max(txn.last_batch(RUN_METRICS), 0) + 1
        snapshots = {run: grants}
        if not txn.has(RUN_METRICS):
            snapshots[run - 1] = grants.filter(col("created_at") < baseline_date)
        metric_dfs = (
            compute_grant_metrics(df).withColumn("run", lit(n))
            for n, df in snapshots.items()
        )
        txn.append(RUN_METRICS, union_all(metric_dfs))
        txn.finish_batch(RUN_METRICS, run)

    baseline, current = (
        F.max(when(col("run") == n, col("value"))) for n in (run - 1, run)
    )
    delta = (current - baseline).cast(TOTAL)
    comparison_cols = alias_columns(
        baseline_value=baseline,
        current_value=current,
        delta=delta,
        delta_pct=safe_percent(delta, baseline),
    )
    return txn.read(RUN_METRICS).groupBy("metric").agg(*comparison_cols)
