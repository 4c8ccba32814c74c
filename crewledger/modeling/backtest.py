"""Walk-forward backtesting of the exit risk model, with and without survey features."""

from collections.abc import Collection
from datetime import date
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, try_divide, when

from crewledger.datatypes import BIGINT, DATE, STRING, build_schema
from crewledger.features.snapshots import resolve_snapshot_date
from crewledger.features.store import FeatureStore
from crewledger.modeling.exit_risk import ExitRiskModel, probability
from crewledger.operators.frames import alias_columns, union_all
from crewledger.operators.ranks import running_sum
from crewledger.session import run_concurrently
from crewledger.sources.literals import create_literal_df
from crewledger.sources.table import Table

# Maps each feature set to the features it excludes.
FEATURE_SETS = {
    "hybrid": (),
    "hr_only": ("enps", "engagement_score", "manager_relationship_score"),
}
_TRIAL_KEYS = ["test_date", "feature_set"]
_LABEL_COLUMN = "voluntary_exit_label"


def backtest(
    store: FeatureStore, test_dates: Collection[date], predictions: Table
) -> DataFrame:
    """Return training counts and evaluation metrics for each test date and feature set.

    Each model is trained on all snapshots whose labels were known on its test date, i.e. those at
    least twelve months older. ``predictions`` is overwritten with the risk of every test row, and
    ``mean_risk``, ``brier`` and ``auc`` are computed from that table. They are null unless the
    training and test sets each contain both leavers and stayers.
    """
    if not test_dates:
        raise ValueError("a backtest needs a test date")
    spark = predictions.spark
    snapshot_dates = store.dates()
    test_dfs = {day: store.read([day]) for day in sorted(set(test_dates))}
    train_dates = {
        day: [d for d in snapshot_dates if d <= resolve_snapshot_date(None, day)]
        for day in test_dfs
    }

    def train_model(trial: tuple[date, str]) -> ExitRiskModel:
        day, feature_set = trial
        return ExitRiskModel.train(
            store.read(train_dates[day]), without=FEATURE_SETS[feature_set]
        )

    def score_snapshot(day: date) -> DataFrame:
        risks = alias_columns(
            **{name: probability(models[day, name].log_odds()) for name in FEATURE_SETS}
        )
        scored_df = test_dfs[day].select(
            "employee_id", lit(day).alias("test_date"), _LABEL_COLUMN, *risks
        )
        return scored_df.unpivot(
            ["employee_id", "test_date", _LABEL_COLUMN], None, "feature_set", "risk"
        )

    models = run_concurrently(spark, train_model, product(test_dfs, FEATURE_SETS))
    predictions.replace(union_all(map(score_snapshot, test_dfs)))
    predictions.free_own_folders()

    by_snapshot = store.read(train_dates[max(test_dfs)]).groupBy("snapshot_date")
    sizes = by_snapshot.agg(
        *alias_columns(rows=count("*"), leavers=count_if(_LABEL_COLUMN))
    ).collect()
    trials = []
    for day, feature_set in models:
        train_sizes = [size for size in sizes if size.snapshot_date in train_dates[day]]
        trials.append(
            (
                day,
                feature_set,
                sum(s.rows for s in train_sizes),
                sum(s.leavers for s in train_sizes),
            )
        )
    schema = build_schema(
        test_date=DATE, feature_set=STRING, train_rows=BIGINT, train_leavers=BIGINT
    )
    report = create_literal_df(spark, trials, schema).join(
        measure(predictions.read()), _TRIAL_KEYS, "left"
    )
    has_both_classes = expr(
        "auc IS NOT NULL AND train_leavers BETWEEN 1 AND train_rows - 1"
    )
    metrics = {
        name: when(has_both_classes, col(name))
        for name in ("mean_risk", "brier", "auc")
    }
    return report.withColumns(metrics).fillna(0, ["test_rows", "test_leavers"])


def measure(predictions: DataFrame) -> DataFrame:
    """Compute counts, mean risk, Brier score and exact AUC per test date and feature set.

    The AUC uses a running sum to avoid a pairwise join: leavers at each distinct risk outrank all
    stayers with a lower risk and tie with stayers at the same risk.
    """
    counts = alias_columns(
        leavers=count_if(_LABEL_COLUMN), stayers=count_if(~col(_LABEL_COLUMN))
    )
    counts_by_risk = predictions.groupBy(*_TRIAL_KEYS, "risk").agg(*counts)
    risk = col("risk")
    leavers = col("leavers")
    stayers = col("stayers")
    row_count = F.sum(leavers + stayers)
    pair_count = F.sum(leavers).cast("double") * F.sum(stayers)
    metrics = alias_columns(
        test_rows=row_count,
        test_leavers=F.sum(leavers),
        mean_risk=F.sum(risk * (leavers + stayers)) / row_count,
        brier=F.sum(leavers * (1 - risk) ** 2 + stayers * risk**2) / row_count,
        auc=try_divide(F.sum(leavers * (col("before") + stayers / 2)), pair_count),
    )
    return (
        running_sum(counts_by_risk, _TRIAL_KEYS, ["risk"], "stayers")
        .groupBy(*_TRIAL_KEYS)
        .agg(*metrics)
    )
