"""Validation of a dataset's metrics, distributions and correlations against workforce benchmarks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    stddev_samp,
    try_divide,
    when,
    zeroifnull,
)

from crewledger.datatypes import BIGINT, DOUBLE, STRING, build_schema
from crewledger.functions.statistics import (
    correlation_is_significant,
    normal_bin_masses,
)
from crewledger.functions.workforce import (
    net_promoter_score,
    regrettable_share,
    is_detractor_score,
    is_promoter_score,
)
from crewledger.operators.distributions import with_jensen_shannon
from crewledger.operators.frames import alias_columns, total, union_all
from crewledger.operators.ranks import spearman
from crewledger.reports.organisation import direct_reports
from crewledger.reports.pay import COMPA_RATIO_BIN_EDGES, build_compa_ratio_histogram
from crewledger.reports.reviews import compute_score_shares
from crewledger.schemas import ENPS_SCALE, RATING_SCALE
from crewledger.sources.literals import create_literal_df

# The (target, tolerance) for each metric. A metric without a tolerance is informational only.
BENCHMARKS = {
    "annual_attrition": (0.145, 0.03),
    "regrettable_share": (0.30, 0.05),
    "enps": (34.0, 5.0),
    "compa_mean": (1.0, 0.05),
    "compa_std": (0.1, 0.03),
    "span_of_control": (6.5, None),
}
WARN_TOLERANCE_FRACTION = 0.8
YEARS_COVERED = 3

# The expected weight of each rating, eNPS score and compa-ratio bin.
EXPECTED_DISTRIBUTIONS = {
    "modal_rating": dict(zip(RATING_SCALE, (0.05, 0.15, 0.40, 0.30, 0.10))),
    "enps_score": dict(
        zip(ENPS_SCALE, [0.15 / 7] * 7 + [0.40 / 2] * 2 + [0.45 / 2] * 2)
    ),
    "compa_ratio": dict(
        enumerate(normal_bin_masses(COMPA_RATIO_BIN_EDGES, 1.0, 0.1), start=1)
    ),
}
MAX_DISTANCE = 0.12

# The expected sign of each correlation with the modal rating.
EXPECTED_SIGNS = {
    "rating_vs_exit": -1,
    "rating_vs_compa": 1,
    "rating_vs_regrettable": 1,
}
MIN_CORRELATION = 0.05
MIN_OBSERVATIONS = 10


def compute_workforce_metrics(
    employees: DataFrame,
    events: DataFrame,
    compa_ratios: DataFrame,
    enps_counts: DataFrame,
    years: float = YEARS_COVERED,
) -> DataFrame:
    """Compute the ``value`` of each benchmarked ``metric``.

    ``compa_ratios`` holds the latest compa-ratios, and ``enps_counts`` the number of responses per
    eNPS score.
    """
    exit_rate = try_divide("exits", employees.agg(count("*")).scalar())
    regrettable_rate = when(count_if("is_voluntary_term") == 0, 0.0).otherwise(
        regrettable_share()
    )
    promoters = total(when(is_promoter_score(), col("responses")))
    detractors = total(when(is_detractor_score(), col("responses")))
    enps = net_promoter_score(promoters, detractors, total("responses"))
    ratio_col = "latest_compa_ratio"
    mean_span = zeroifnull(avg("direct_reports"))
    summaries = [
        events.agg(
            *alias_columns(
                exits=count_if("is_any_term"), regrettable_share=regrettable_rate
            )
        ).select((exit_rate / years).alias("annual_attrition"), "regrettable_share"),
        enps_counts.agg(enps.alias("enps")),
        compa_ratios.agg(
            *alias_columns(compa_mean=avg(ratio_col), compa_std=stddev_samp(ratio_col))
        ),
        direct_reports(employees).agg(mean_span.alias("span_of_control")),
    ]
    return union_all(
        summary.unpivot([], None, "metric", "value") for summary in summaries
    )


def grade_metrics(
    metrics: DataFrame,
    benchmarks: Mapping[str, tuple[float, float | None]] = BENCHMARKS,
) -> DataFrame:
    """Return each benchmark with its value and verdict. A null value fails unless informational."""
    targets = create_literal_df(
        metrics.sparkSession,
        [(metric, *bounds) for metric, bounds in benchmarks.items()],
        build_schema(metric=STRING, target=DOUBLE, allowed=DOUBLE),
    )
    deviation = F.abs(col("value") - col("target"))
    tolerance = col("allowed")
    verdict = (
        when(tolerance.isNull(), "INFO")
        .when(deviation <= WARN_TOLERANCE_FRACTION * tolerance, "PASS")
        .when(deviation <= tolerance, "WARN")
        .otherwise("FAIL")
    )
    joined = targets.join(metrics, "metric", "left")
    return joined.select(
        "metric", "value", "target", "allowed", verdict.alias("verdict")
    )


def check_distributions(
    modal_ratings: DataFrame,
    compa_ratios: DataFrame,
    enps_counts: DataFrame,
    distributions: Mapping[str, Mapping[int, float]] = EXPECTED_DISTRIBUTIONS,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Grade each measure by its Jensen-Shannon distance from the expected distribution."""
    ratio_bins = build_compa_ratio_histogram(compa_ratios).selectExpr(
        "'compa_ratio' AS measure", "bin AS score", "employees AS observations"
    )
    observed = union_all([compute_score_shares(modal_ratings, enps_counts), ratio_bins])
    expected = create_literal_df(
        modal_ratings.sparkSession,
        [
            (measure, *score_weight)
            for measure, weights in distributions.items()
            for score_weight in weights.items()
        ],
        build_schema(measure=STRING, score=BIGINT, expected=DOUBLE),
    )
    bins = observed.withColumn("weight", coalesce("share", "observations")).join(
        expected, ["measure", "score"]
    )
    observations = F.sum("observations")
    distance = col("distance")
    verdict = when(distance.isNull(), "SKIP").when(distance < max_distance, "PASS")
    return (
        with_jensen_shannon(bins, ["measure"], "weight", "expected")
        .groupBy("measure")
        .agg(
            *alias_columns(
                observations=observations,
                distance=when(observations > 0, F.max(distance)),
            )
        )
        .withColumn("verdict", verdict.otherwise("FAIL"))
    )


def check_correlations(employee_analysis: DataFrame, events: DataFrame) -> DataFrame:
    """Check that higher ratings correlate with fewer exits, higher pay and more regrettable exits.

    ``employee_analysis`` is the employee analysis DataFrame. Statistical significance is reported
    but does not affect the verdict.
    """
    resignations = (
        events.filter("is_voluntary_term")
        .groupBy("employee_id")
        .agg(
            *alias_columns(
                regretted=count_if("is_regrettable"), marked=count("is_regrettable")
            )
        )
    )
    observations = (
        employee_analysis.join(resignations, "employee_id", "left")
        .selectExpr(
            "modal_rating",
            """stack(4,
            'rating_vs_exit', double(is_terminated), 1L,
            'rating_vs_compa', latest_compa_ratio, 1L,
            'rating_vs_regrettable', 1D, regretted,
            'rating_vs_regrettable', 0D, marked - regretted
        ) AS (pair, outcome, times)""",
        )
        .filter("times > 0")
    )
    correlations = spearman(observations, ["pair"], "modal_rating", "outcome", "times")
    expected = create_literal_df(
        employee_analysis.sparkSession,
        EXPECTED_SIGNS.items(),
        build_schema(pair=STRING, sign=BIGINT),
    )
    n = zeroifnull("n")
    rho = when(n >= MIN_OBSERVATIONS, col("rho"))
    meets_threshold = rho * col("sign") > MIN_CORRELATION
    verdict = when(n < MIN_OBSERVATIONS, "SKIP").when(meets_threshold, "PASS")
    return expected.join(correlations, "pair", "left").select(
        "pair",
        *alias_columns(
            n=n,
            rho=rho,
            significant=correlation_is_significant(rho, n),
            verdict=verdict.otherwise("FAIL"),
        ),
    )
