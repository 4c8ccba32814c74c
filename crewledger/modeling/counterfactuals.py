"""Counterfactual explanations: feature changes that would lower an employee's predicted exit risk.

The results reflect the model's associations, not causal effects. They can inform a retention
conversation, but do not prove that making the change would retain the employee.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    from_json,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
    transform,
    when,
)

from crewledger.modeling.exit_risk import ExitRiskModel, probability
from crewledger.operators.frames import alias_columns, with_columns_no_inline
from crewledger.operators.tags import MUTABLE, get_tagged_columns

HIGH_RISK_THRESHOLD = 0.30


@dataclass(frozen=True)
class ActionableFeature:
    """A feature that can be increased by up to ``most_steps`` steps, capped at ``ceiling``."""

    column: str
    step: float
    most_steps: int
    ceiling: float

    def change(self, steps: Column) -> Column:
        """Return the capped increase from ``steps`` steps, or 0 if the feature is null."""
        headroom = greatest(self.ceiling - col(self.column), lit(0.0))
        return least(steps * self.step, headroom)

    def effects(self, model: ExitRiskModel) -> Column:
        """Return an array of the change in log-odds for 0 to ``most_steps`` steps."""
        current_value = col(self.column)
        baseline = model.contribution(self.column, current_value)
        return transform(
            sequence(lit(0), lit(self.most_steps)),
            lambda steps: model.contribution(
                self.column, current_value + self.change(steps)
            )
            - baseline,
        )


ACTIONABLE_FEATURES = (
    ActionableFeature("compa_ratio", step=0.025, most_steps=4, ceiling=1.4),
    ActionableFeature("engagement_score", step=0.125, most_steps=4, ceiling=5.0),
    ActionableFeature(
        "manager_relationship_score", step=0.25, most_steps=4, ceiling=5.0
    ),
)


def find_retention_plans(
    features: DataFrame,
    model: ExitRiskModel,
    high_risk: float = HIGH_RISK_THRESHOLD,
    levers: Sequence[ActionableFeature] = ACTIONABLE_FEATURES,
) -> DataFrame:
    """For each row at or above ``high_risk``, find the fewest steps that bring it below that threshold.

    If no plan does, return the one with the lowest risk and set ``reaches_target`` to false.
    Every column in ``levers`` must be tagged as mutable. All plans are evaluated within each row,
    so the search is exhaustive and needs no shuffle.
    """
    if immutable := {lever.column for lever in levers} - set(
        get_tagged_columns(features, [MUTABLE])
    ):
        raise ValueError(f"not tagged as mutable: {', '.join(sorted(immutable))}")
    logit_threshold = log(high_risk / (1 - high_risk))
    plans = product(*[range(lever.most_steps + 1) for lever in levers])
    all_plans = from_json(lit(json.dumps(list(plans))), "array<array<long>>")

    def evaluate_plan(plan: Column) -> Column:
        """Return the plan's outcome as a struct, with fields ordered so that better plans sort first."""
        steps = [plan[i] for i in range(len(levers))]
        new_log_odds = col("log_odds") + sum(
            col("effects")[i][n] for i, n in enumerate(steps)
        )
        shortfall = when(new_log_odds >= logit_threshold, new_log_odds)
        return struct(
            *alias_columns(
                shortfall=shortfall, steps=sum(steps), after=new_log_odds, plan=plan
            )
        )

    at_risk_df = with_columns_no_inline(features, log_odds=model.log_odds()).filter(
        f"log_odds >= {logit_threshold}D"
    )
    effects_df = with_columns_no_inline(
        at_risk_df, effects=array(*[lever.effects(model) for lever in levers])
    )
    best_plan_df = with_columns_no_inline(
        effects_df, best=array_min(transform(all_plans, evaluate_plan))
    )
    best_plan = col("best.plan")
    return best_plan_df.select(
        "employee_id",
        *alias_columns(
            risk=probability(col("log_odds")),
            risk_after=probability(col("best.after")),
            reaches_target=isnull("best.shortfall"),
        ),
        "best.steps",
        *[lever.column for lever in levers],
        *[
            lever.change(best_plan[i]).alias(f"{lever.column}_change")
            for i, lever in enumerate(levers)
        ],
    )
