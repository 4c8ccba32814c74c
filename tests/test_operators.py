"""Validate generic operators against brute-force results and manually computed values."""

import math
import random
import statistics
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, spark_partition_id

from crewledger.functions.statistics import (
    bin_number,
    correlation_is_significant,
    round_half_away_from_zero,
    t_critical_value,
)
from crewledger.operators.asof import join_as_of
from crewledger.operators.distributions import count_frequencies, with_jensen_shannon
from crewledger.operators.latest import (
    get_latest_records,
    get_latest_non_null_values,
    get_mode_by_key,
    smallest,
)
from crewledger.operators.ranks import mean_and_median, running_sum, spearman
from crewledger.operators.skew import HotKeys, lookup
from crewledger.operators.spans import count_by_month, sum_by_month
from crewledger.operators.survival import kaplan_meier, summarize_survival_curve
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def max_partition_fraction(df):
    sizes = [count for _, count in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
def test_lookup_distributes_hot_key_and_preserves_rows(spark, as_if_large, hot_value):
    df = spark.range(60_000, numPartitions=16).selectExpr(
        f"if(id % 2 = 0, {hot_value}, id) AS key"
    )
    lookup_df = spark.range(50_000).selectExpr("id AS key", "id * 2 AS doubled")
    joined_df = lookup(df, lookup_df, "key")
    assert (
        max_partition_fraction(joined_df)
        < 0.33
        < max_partition_fraction(df.join(lookup_df, "key", "left"))
    )
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", "left").collect()
    )


def test_salted_lookup_is_deterministic_after_partial_shuffle_loss(spark, as_if_large):
    df = (
        spark.range(20_000)
        .repartition("id")
        .selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    )
    joined_df = lookup(
        df, spark.range(20_000).selectExpr("id AS key", "-id AS negated"), "key"
    )
    baseline = Counter(joined_df.collect())
    assert "salt" in get_physical_plan(joined_df) and len(baseline) == 20_000

    spark_env = spark.sparkContext._jsc.sc().env()
    map_output_tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()
    shuffles = map_output_tracker.shuffleStatuses().valuesIterator()
    while shuffles.hasNext():
        shuffle = shuffles.next()
        for map_index in range(0, shuffle.numAvailableMapOutputs(), 2):
            shuffle.removeMapOutput(map_index, block_manager_id)
    assert Counter(joined_df.collect()) == baseline


def test_lookup_salts_consistently_across_join_key_types(spark, as_if_large):
    df = spark.range(5_000, numPartitions=8).selectExpr("int(1) AS key")
    lookup_df = spark.range(3).selectExpr("id AS key", "'found' AS mark")
    assert lookup(df, lookup_df, "key").where("mark = 'found'").count() == 5_000


def test_lookup_uses_broadcast_join_for_small_table(spark):
    joined_df = lookup(
        spark.range(10**9), spark.range(5).selectExpr("id", "1 AS one"), "id"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        joined_df
    ) and "salt" not in get_physical_plan(joined_df)


def test_uniform_distribution_has_no_hot_keys(spark, as_if_large):
    assert not HotKeys.find(spark.range(100_000).selectExpr("id % 1000 AS key"), "key")


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_matches_brute_force_with_a_hot_key_on_both_sides(spark, inclusive):
    rng = random.Random(1)

    def sample_key_and_time():
        key = rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"])
        return key, rng.choice([None, *range(30)])

    probes = [(number, *sample_key_and_time()) for number in range(1500)]
    records = [
        (*sample_key_and_time(), number, rng.choice([None, "x", "y"]))
        for number in range(1500)
    ]

    def find_latest(key, time):
        candidates = [
            r[1:] for r in records if None not in (key, time, r[1]) and r[0] == key
        ]
        return max(
            (r for r in candidates if r[0] < time + inclusive),
            default=(None, None, None),
        )

    probes_df = spark.createDataFrame(probes, "probe int, key string, asked int")
    records_df = spark.createDataFrame(
        records, "key string, at int, id int, value string"
    )
    joined_df = join_as_of(
        probes_df, records_df, "key", col("asked"), ["at", "id"], inclusive
    )
    assert "salt" in get_physical_plan(joined_df) and "Join" not in get_physical_plan(
        joined_df
    )
    assert_same_rows(
        joined_df.collect(), [(*probe, *find_latest(*probe[1:])) for probe in probes]
    )


def test_latest_records_keep_nulls_and_latest_non_null_values_skip_them(spark):
    df = spark.createDataFrame(
        [
            ("a", None, 9, "undated"),
            ("a", 1, 1, "old"),
            ("a", 2, 2, "beaten"),
            ("a", 2, 3, None),
        ],
        "key string, day int, id int, value string",
    )
    assert collect_sorted(get_latest_records(df, ["key"], ["day", "id"])) == [
        ("a", 2, 3, None)
    ]
    assert collect_sorted(get_latest_non_null_values(df, ["key"], ["day", "id"])) == [
        ("a", 2, 3, "beaten")
    ]


def test_mode_ignores_nulls_and_breaks_ties_by_lowest_value(spark):
    values = [
        ("a", 5),
        ("a", 5),
        ("a", 2),
        ("a", 2),
        ("a", 1),
        *[("a", None)] * 3,
        ("b", None),
    ]
    df = spark.createDataFrame(values, "key string, value int")
    assert collect_sorted(get_mode_by_key(df, "key", "value")) == [("a", 2)]


def test_smallest_applies_group_limit_before_shuffle(spark):
    top_df = smallest(
        spark.range(1000).selectExpr("id % 2 AS key", "id"), ["key"], "id", 2, "place"
    )
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)
    assert collect_sorted(top_df) == [(0, 0, 1), (0, 2, 2), (1, 1, 1), (1, 3, 2)]


def test_monthly_totals_match_brute_force(spark):
    rng = random.Random(2)
    spans = [
        (rng.choice(["a", None]), *sorted(rng.sample(range(12), 2)), 1)
        for _ in range(15)
    ]
    expected = Counter(
        (month + 1, group)
        for group, start, stop, _ in spans
        for month in range(start, stop)
    )
    spans_df = spark.createDataFrame(
        spans, "grp string, from_month int, to_month int, n int"
    )
    for result_df in (
        count_by_month(spans_df, ["grp"], "n"),
        sum_by_month(spans_df, ["grp"], ["n"]),
    ):
        assert {
            (day.month, group): n for day, group, n in result_df.collect()
        } == expected


def test_large_amount_does_not_cause_precision_loss_in_later_months(spark):
    spans_df = spark.createDataFrame(
        [(0, 1, 1e300), (0, 2, 0.1)], "from_month int, to_month int, pay double"
    )
    assert [pay for _, pay in collect_sorted(sum_by_month(spans_df, [], ["pay"]))] == [
        1e300,
        0.1,
    ]


def test_running_sum_accumulates_across_blocks(spark, either_size):
    df = spark.range(500).selectExpr("nullif(id % 2, 0) AS key", "id", "1L AS one")
    result_df = running_sum(df, ["key"], ["id"], "one").select(
        "id", "before", "overall"
    )
    assert_same_rows(
        result_df.collect(), [(number, number // 2, 250) for number in range(500)]
    )


def test_median_is_exact(spark, either_size):
    rng = random.Random(3)
    groups = {"one": [2.0], "two": [1.0, 4.0], None: [1.0, 1.0, 1.0, 9.0]}
    groups |= {
        f"n{size}": [round(rng.random(), 2) for _ in range(size)] for size in (300, 301)
    }
    values = [
        (key, value) for key, members in groups.items() for value in [*members, None]
    ]
    result_df = mean_and_median(
        spark.createDataFrame(values, "key string, v double"), ["key"], "v"
    )
    expected = [
        (k, len(v), statistics.mean(v), statistics.median(v)) for k, v in groups.items()
    ]
    assert_same_rows(result_df.collect(), expected)


def test_spearman_averages_tied_ranks(spark, either_size):
    rng = random.Random(4)
    noisy_pairs = [
        (float(x), x + rng.gauss(0, 2)) for x in rng.choices(range(5), k=300)
    ]
    pairs = [("tied", float(i // 2), float(i < 5)) for i in range(10)]
    pairs += [("flat", float(i), 1.0) for i in range(4)] + [("flat", None, 2.0)]
    pairs += [(None, x, y) for x, y in noisy_pairs]
    result_df = spearman(
        spark.createDataFrame(pairs, "key string, a double, b double"),
        ["key"],
        "a",
        "b",
    )
    pandas_rho = float(pd.DataFrame(noisy_pairs).rank().corr().iloc[0, 1])
    expected = [
        ("tied", 10, -math.sqrt(0.72)),
        ("flat", 4, None),
        (None, 300, pandas_rho),
    ]
    assert_same_rows(result_df.collect(), expected)


def test_t_critical_values_match_published_tables(spark):
    published = {8: 2.306004, 10: 2.228139, 30: 2.042272, 120: 1.979930}
    actual = (
        spark.range(1)
        .select(
            *[
                t_critical_value(lit(degrees_of_freedom))
                for degrees_of_freedom in published
            ]
        )
        .first()
    )
    assert list(actual) == pytest.approx(list(published.values()), abs=5e-6)
    significance_exprs = [
        correlation_is_significant(lit(rho), lit(10)) for rho in (0.631, 0.633, -1.0)
    ]
    assert list(spark.range(1).select(*significance_exprs).first()) == [
        False,
        True,
        True,
    ]


def test_round_half_away_from_zero_matches_spark_round(spark):
    midpoints = [sign * (n + 0.5) for n in (0, 1, 2, 57) for sign in (1, -1)]
    values = [
        math.nextafter(midpoint, toward)
        for midpoint in midpoints
        for toward in (-99, midpoint, 99)
    ]
    df = spark.range(1).select(explode(lit([*values, None])).alias("v"))
    assert df.where(
        ~round_half_away_from_zero(col("v")).eqNullSafe(F.round("v"))
    ).isEmpty()


def test_kaplan_meier_counts_censored_rows_as_at_risk_on_last_day(spark):
    observations = [(1, True), (2, False), (3, True), (3, False), (4, True), (5, False)]
    curve_df = kaplan_meier(
        spark.createDataFrame(observations, "t int, left boolean"), [], "t", "left"
    )
    steps = curve_df.where("exits > 0").select("t", "at_risk", "survival").collect()
    assert_same_rows(steps, [(1, 6, 5 / 6), (3, 4, 0.625), (4, 2, 0.3125)])
    assert_same_rows(
        summarize_survival_curve(curve_df, [], "t", [0, 3]).collect(),
        [(6, 3, 4, 1.0, 0.625)],
    )


def test_bins_include_lower_edge_and_clamp_out_of_range_values(spark):
    df = spark.createDataFrame(
        [(v,) for v in (0.5, 0.7, 0.77, 0.91, 2.0, None)], "v double"
    )
    binned_df = df.select(bin_number(col("v"), [0.7, 0.77, 0.84, 0.91]).alias("bin"))
    frequencies = count_frequencies(binned_df, "bin", [1, 2, 3, 4]).collect()
    assert_same_rows(
        frequencies, [(1, 2, 2 / 6), (2, 1, 1 / 6), (3, 2, 2 / 6), (4, 0, 0.0)]
    )


def test_count_frequencies_weights_rows_by_count_column(spark):
    counts_df = spark.createDataFrame(
        [(1, 5), (1, 1), (3, 2), (7, 1), (None, 1)], "v int, n long"
    )
    frequencies = count_frequencies(counts_df, "v", [1, 2, 3], times="n").collect()
    assert_same_rows(frequencies, [(1, 6, 0.6), (2, 0, 0.0), (3, 2, 0.2)])
    assert count_frequencies(
        counts_df.where("n < 0"), "v", [1], times="n"
    ).collect() == [(1, 0, None)]


def test_jensen_shannon_distance(spark):
    bins = [
        ("apart", 1, 0),
        ("apart", 0, 1),
        ("near", 2, 1),
        ("near", 2, 3),
        ("same", 1, 1),
    ]
    df = spark.createDataFrame(bins, "key string, p int, q int")
    distances_df = (
        with_jensen_shannon(df, ["key"], "p", "q").select("key", "distance").distinct()
    )
    expected = [("apart", 0.832555), ("near", 0.183908), ("same", 0.0)]
    assert_same_rows(distances_df.collect(), expected, tolerance=1e-6)
