"""Test the ML jobs for holdout accuracy, data leakage and output validity."""

import math
from collections import Counter
from datetime import date, datetime, time, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import line, sku, values, write_sources
from tests.duck import assert_matches, fetch
from tests.work import counted_work
from tillbook import Sources
from tillbook.models import observed_sql
from tillbook.models.baskets import basket_recommendations, basket_segments
from tillbook.models.forecast import store_traffic_forecast
from tillbook.models.imputation import channel_imputation, universe_imputation
from tillbook.models.promotions import promotion_uplift
from tillbook.models.returns import return_propensity
from tillbook.plans.lines_sql import ACTIVE_LINES


@pytest.fixture(scope="module", params=["awkward", "empty"])
def tables(request):
    """Use only the edge-case and empty datasets; the accuracy tests cover typical data."""
    return request.getfixturevalue(request.param)


def assert_between(df, column: str, lower: float, upper: float) -> None:
    assert df.filter(~F.col(column).between(lower, upper).eqNullSafe(True)).isEmpty()


def assert_same_scores(left, right, *columns: str) -> None:
    expected = values(left, *columns)
    actual = values(right, *columns)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-6
    )


def test_forecast_has_valid_value_for_every_store_and_day(spark, tables):
    forecast = store_traffic_forecast(spark, tables)
    assert_matches(forecast.drop("forecast"), observed_sql.STORE_TRAFFIC, tables)
    assert_between(forecast, "forecast", 0, 1e6)


@pytest.mark.parametrize(("data", "ratio"), [("sample", 1.05), ("large_sample", 0.9)])
def test_forecast_mse_against_mean_baseline(spark, request, data, ratio):
    forecast = store_traffic_forecast(spark, request.getfixturevalue(data))
    mse_exprs = [
        F.avg((F.col(name) - F.col("tickets")) ** 2)
        for name in ("forecast", "baseline")
    ]
    forecast_mse, baseline_mse = forecast.agg(*mse_exprs).first()
    assert forecast_mse <= ratio * baseline_mse


def test_forecast_has_no_leakage_from_forecast_period(spark, sample):
    lines = Sources.from_folder(spark, sample).ticket_line
    train = Sources.from_frames(ticket_line=lines.filter("year(ticket_ts) < 2023"))
    forecasts = store_traffic_forecast(spark, sample), store_traffic_forecast(
        spark, train
    )
    assert_same_scores(*forecasts, "store_id", "sale_date", "forecast")


def test_return_propensity_labels_match_reference_sql(spark, tables):
    sales = return_propensity(spark, tables)
    assert_matches(sales.drop("probability"), observed_sql.RETURNED_SALES, tables)
    assert_between(sales, "probability", 0, 1)


def test_return_propensity_holdout_auc(spark, large_sample):
    matured_sql = (
        f"SELECT ticket_id, line_no FROM {ACTIVE_LINES} WHERE sold_on < '2023-03-01'"
    )
    keys = set(fetch(large_sample, matured_sql))
    sales = [
        row[2:]
        for row in values(return_propensity(spark, large_sample))
        if row[:2] in keys
    ]
    assert brute_force.roc_auc(*zip(*sales)) >= 0.7


def test_return_propensity_has_no_leakage_from_future_returns(spark, sample):
    sources = Sources.from_folder(spark, sample)
    censored_lines = sources.ticket_line.filter(
        "line_type = 'sale' OR ticket_ts < '2022-10-01'"
    )
    assert_same_scores(
        return_propensity(spark, sources),
        return_propensity(spark, sources.with_tables(ticket_line=censored_lines)),
        *("ticket_id", "line_no", "probability"),
    )


def test_channel_imputation_scores_all_tickets_outside_training_set(spark, tables):
    tickets = channel_imputation(spark, tables)
    assert_matches(
        tickets.drop("outstore_probability"), observed_sql.KNOWN_CHANNELS, tables
    )
    assert_between(tickets, "outstore_probability", 0, 1)


def test_channel_imputation_holdout_auc(spark, large_sample):
    labeled = channel_imputation(spark, large_sample).dropna()
    label_scores = [
        (channel == "OUTSTORE", score) for _, channel, score in values(labeled)
    ]
    assert brute_force.roc_auc(*zip(*label_scores)) >= 0.9


def test_channel_imputation_has_no_leakage_from_holdout_deliveries(spark, sample):
    sources = Sources.from_folder(spark, sample)
    scored = channel_imputation(spark, sources)
    masked = sources.with_tables(
        delivery=sources.delivery.join(scored, "ticket_id", "left_anti")
    )
    rescored = channel_imputation(spark, masked)
    assert_same_scores(scored, rescored, "ticket_id", "outstore_probability")


def test_channel_imputation_with_single_class_predicts_constant(spark, sample):
    sources = Sources.from_folder(spark, sample)
    in_store = sources.with_tables(
        delivery=sources.delivery.filter("delivery_code = 0")
    )
    [(probability,)] = set(
        values(channel_imputation(spark, in_store), "outstore_probability")
    )
    assert 0 < probability < 0.01


def test_universe_imputation_holdout_accuracy(spark, large_sample):
    holdout = universe_imputation(spark, large_sample).dropna(subset="universe_no")
    is_correct = F.col("universe_no") == F.col("predicted_universe_no")
    assert holdout.filter(is_correct).count() >= 0.9 * holdout.count() > 900


def test_universe_imputation_ignores_case_and_surrounding_spaces(spark, tmp_path):
    labels = ["red bike", "  RED Bike ", "blue tent", None, ""]
    skus = [
        sku(1, model_label="Tent", universe_no=2**60 + 1),
        sku(2, model_label="Big tent", universe_no=2**60 + 1, model_no=None),
        sku(3, model_label="Bike", universe_no=-4),
        *(
            sku(10 + n, model_label=label, universe_no=None)
            for n, label in enumerate(labels)
        ),
    ]
    predictions = values(universe_imputation(spark, write_sources(tmp_path, sku=skus)))
    assert [row[2] for row in predictions] == [-4, -4, *[2**60 + 1] * 3]


def test_universe_imputation_with_single_class_predicts_that_class(spark, tmp_path):
    source_dir = write_sources(
        tmp_path, sku=[sku(1, model_label=None), sku(2, universe_no=None)]
    )
    assert values(universe_imputation(spark, source_dir)) == [(2, None, 1)]


def test_universe_imputation_without_training_data_predicts_null(spark, tmp_path):
    source_dir = write_sources(tmp_path, sku=[sku(1, universe_no=None), sku(5)])
    assert values(universe_imputation(spark, source_dir)) == [
        (1, None, None),
        (5, 1, None),
    ]


def test_basket_segments_cover_every_ticket(spark, tables):
    tickets = basket_segments(spark, tables)
    assert_matches(tickets.drop("segment"), observed_sql.TICKET_PROFILES, tables)
    assert_between(tickets, "segment", 0, 5)
    profiles = tickets.drop("ticket_id").distinct()
    assert profiles.count() == profiles.drop("segment").distinct().count()


def test_basket_segments_handle_single_ticket(spark, tmp_path):
    source_dir = write_sources(tmp_path, ticket_line=[line("t")])
    assert values(basket_segments(spark, source_dir), "ticket_id", "segment") == [
        ("t", 0)
    ]


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_basket_segments_explain_most_of_the_variance(spark, request, data):
    rows = np.array(
        values(basket_segments(spark, request.getfixturevalue(data)).drop("ticket_id"))
    )
    features, segments = rows[:, :-1], rows[:, -1]

    def get_sse(points):
        return ((points - points.mean(axis=0)) ** 2).sum()

    assert (
        sum(get_sse(features[segments == s]) for s in set(segments))
        <= get_sse(features) / 2
    )


def split_baskets_by_time(tables) -> tuple[list[set], list[set]]:
    baskets = fetch(tables, observed_sql.DATED_BASKETS)
    return tuple(
        [set(models) for models, is_train in baskets if is_train == flag]
        for flag in (True, False)
    )


def test_recommendations_return_five_other_models_from_training_set(spark, tables):
    models = set().union(*split_baskets_by_time(tables)[0])
    suggestions = values(basket_recommendations(spark, tables))
    assert [row[:2] for row in suggestions] == [
        (model, rank) for model in sorted(models) for rank in range(1, 6)
    ]
    for model, others in brute_force.group_by_key(
        (row[0], row[2]) for row in suggestions
    ).items():
        assert len(others) == 5 and others <= models - {model}


@pytest.mark.parametrize("data", ["sample", "large_sample"])
def test_recommendations_outperform_popularity_baseline_on_holdout(
    spark, request, data
):
    tables = request.getfixturevalue(data)
    train, holdout = split_baskets_by_time(tables)
    pair_counts = brute_force.count_pairs(holdout)
    popularity = Counter(model for basket in train for model in basket)
    top_models = sorted(popularity, key=lambda model: (-popularity[model], model))[:6]
    baseline = [
        (a, b) for a in popularity for b in [m for m in top_models if m != a][:5]
    ]
    suggested = values(
        basket_recommendations(spark, tables), "model_no", "suggested_model_no"
    )

    def count_hits(pairs):
        return sum(pair_counts[min(pair), max(pair)] for pair in pairs)

    assert count_hits(suggested) >= 1.1 * count_hits(baseline)


def test_recommendations_have_no_leakage_from_holdout_baskets(spark, sample):
    sources = Sources.from_folder(spark, sample)
    train_tickets = sources.ticket_line.filter("year(ticket_ts) < 2023").select(
        "ticket_id"
    )
    train_lines = sources.ticket_line.join(train_tickets, "ticket_id", "left_semi")
    train_only_result = basket_recommendations(
        spark, sources.with_tables(ticket_line=train_lines)
    )
    assert values(train_only_result) == values(basket_recommendations(spark, sources))


def test_recommendations_shuffle_scales_linearly_with_basket_size(spark, tmp_path):
    def count_shuffled_rows(num_models: int) -> int:
        source_dir = write_sources(
            tmp_path / str(num_models),
            sku=[sku(n, family_id=n % 5) for n in range(num_models)],
            ticket_line=[
                line(ticket, n, sku_id=n, ticket_ts=datetime(2022, 5, 5))
                for ticket in "ab"
                for n in range(num_models)
            ],
        )
        with counted_work(spark) as metrics:
            assert (
                len(basket_recommendations(spark, source_dir).collect())
                == 5 * num_models
            )
        return metrics.rows_shuffled

    assert count_shuffled_rows(3000) <= 11 * count_shuffled_rows(300)


def test_promotion_uplift_recovers_synthetic_campaign(spark, tmp_path):
    """Simulate a two-week 20% discount on tents in July, when seasonality doubles all sales.

    Of the 40 tents sold per day, 20 are baseline demand and 5 are cannibalized from sleeping bags.
    Two price outliers are injected, one of them within the campaign.
    """
    tents, bags, bikes = 1, 2, 3
    start, end = date(2022, 7, 4), date(2022, 7, 17)
    lines = []
    for day in (date(2022, 3, 1) + timedelta(days=offset) for offset in range(270)):
        baseline_units = 20 if day.month == 7 else 10
        in_campaign = start <= day <= end
        campaign_units = {tents: 40, bags: 15} if in_campaign else {}
        for sku_id in (tents, bags, bikes):
            for line_no in range(campaign_units.get(sku_id, baseline_units)):
                is_promo = in_campaign and sku_id == tents
                amounts = (
                    {"net": 8, "discount": 2}
                    if is_promo
                    else {"discount": int(line_no == 0)}
                )
                sale = {"sku_id": sku_id, "ticket_ts": datetime.combine(day, time(12))}
                lines.append(line(f"{day}-{sku_id}", line_no, **sale, **amounts))
    lines[0]["net"] = 2_000_000_000
    next(row for row in lines if row["net"] == 8)["net"] += 3_000_000_000
    skus = [sku(n, family_id=n, universe_no=n // 3) for n in (1, 2, 3)]
    source_dir = write_sources(tmp_path, ticket_line=lines, sku=skus)

    [uplift] = promotion_uplift(spark, source_dir).collect()

    assert (uplift.family_id, uplift.first_date, uplift.last_date) == (
        tents,
        start,
        end,
    )
    assert (uplift.units, uplift.net, uplift.has_control) == (
        14 * 40,
        3_000_000_000 + 14 * 320,
        True,
    )
    assert uplift.outlier_net == pytest.approx(3_000_000_000)
    assert uplift.expected_units == pytest.approx(14 * 20, rel=0.05)
    assert uplift.diverted_units == pytest.approx(14 * 5, rel=0.2)
    assert uplift.extra_units == pytest.approx(14 * 15, rel=0.1)
    assert uplift.extra_net == pytest.approx(14 * (40 * 8 - 25 * 10), rel=0.25)


def test_promotion_uplift_recovers_chain_wide_sale_after_run_date(spark, tmp_path):
    """Simulate a two-week discount on three families. Sales double, even for undiscounted bags."""
    bags = 4
    start = date(2023, 5, 8)
    end = date(2023, 5, 21)
    lines = [line("reset clock", ticket_ts=datetime(2000, 1, 1))]
    for day in (date(2023, 2, 1) + timedelta(days=offset) for offset in range(200)):
        in_campaign = start <= day <= end
        for sku_id in (1, 2, 3, bags):
            for line_no in range(20 if in_campaign else 10):
                discount = int(sku_id != bags and (in_campaign or line_no == 0))
                sale = {"sku_id": sku_id, "ticket_ts": datetime.combine(day, time(12))}
                lines.append(
                    line(f"{day}-{sku_id}", line_no, discount=discount, **sale)
                )
    skus = [sku(n, family_id=n, universe_no=n // 2) for n in (1, 2, 3, bags)]

    uplift = promotion_uplift(
        spark, write_sources(tmp_path, ticket_line=lines, sku=skus)
    )

    assert values(
        uplift, "family_id", "first_date", "last_date", "has_control", "extra_units"
    ) == [
        (family, start, end, False, pytest.approx(14 * 10, rel=0.05))
        for family in (1, 2, 3)
    ]


def test_promotion_uplift_detects_winter_sale_for_most_families(spark, large_sample):
    campaigns = promotion_uplift(spark, large_sample).collect()
    winter = [
        row for row in campaigns if row.first_date <= date(2022, 1, 22) <= row.last_date
    ]
    assert len({row.family_id for row in winter}) >= 30
    assert all(math.isfinite(row.extra_units + row.extra_net) for row in campaigns)


def test_promotion_uplift_without_campaigns_is_empty(spark, tables):
    assert promotion_uplift(spark, tables).isEmpty()
