"""Tests for physical plan properties that affect scalability: pushdown, shuffles and skew joins."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import values
from tests.duck import assert_matches
from tests.work import counted_work
from tillbook import Mode, ReportConfig, Sources
from tillbook.analytics.growth import multi_year_comparables, price_volume_bridge
from tillbook.analytics.products import top_models
from tillbook.analytics.returns import return_matching
from tillbook.analytics.turnover import payment_mix, sales_rollup
from tillbook.analytics.turnover_sql import PAYMENT_MIX
from tillbook.config import DEFAULT_CONFIG
from tillbook.plans.ledger import build_ledger
from tillbook.plans.ledger_sql import TICKET_LEDGER
from tillbook.plans.lines import resolved_lines, scoped_lines
from tillbook.plans.performance import SPINE_ORDER, aggregate_by_period
from tillbook.plans.report import reporting_spine, ticket_ledger
from tillbook.plans.steps.grouping import sort_multi_key
from tillbook.sources.schemas import SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    # AQE splits a skewed partition by map task, so the map tasks must not be coalesced into one.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
}


@pytest.fixture(autouse=True)
def full_plan_text(set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "9999"})
    set_conf({"spark.sql.debug.maxToStringFields": "99"})


def get_executed_plan(df: DataFrame) -> str:
    """Return the final physical plan, or the initial plan if the query has not run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_line_scan_pushdown(df: DataFrame) -> tuple[str, str]:
    """Return the pushed filters and read schema of the `ticket_line` scan."""
    [scan] = [
        node
        for node in get_executed_plan(df).splitlines()
        if "ticket_line.parquet" in node
    ]
    return re.search(r"PushedFilters: (.*), ReadSchema: (.*)", scan).groups()


def test_scoped_lines_pushes_down_filters_and_prunes_columns(spark, sample):
    filters, read_schema = get_line_scan_pushdown(scoped_lines(spark, sample))
    assert "GreaterThanOrEqual(ticket_ts,2021-01-01T00:00)" in filters
    assert "LessThan(ticket_ts,2023-04-01T00:00)" in filters
    assert "Not(EqualTo(status,canceled))" in filters
    assert "decimal" not in read_schema


def test_price_volume_bridge_skips_dates_between_periods(spark, sample):
    filters, _ = get_line_scan_pushdown(price_volume_bridge(spark, sample))
    assert "LessThan(ticket_ts,2022-04-02T00:00)" in filters
    assert "GreaterThanOrEqual(ticket_ts,2023-01-01T00:00)" in filters


def test_period_aggregation_reads_only_compared_months(spark, sample):
    ledger_df = ticket_ledger(spark, sample)
    calendar_df = Sources.open(spark, sample).calendar
    totals_df = aggregate_by_period(ledger_df, calendar_df, DEFAULT_CONFIG)
    with counted_work(spark) as metrics:
        totals_df.collect()
    compared_count = ledger_df.filter(
        "year = 2023 OR year = 2022 AND month <= 4"
    ).count()
    assert (
        compared_count
        <= metrics.rows_read
        <= compared_count + calendar_df.count()
        < ledger_df.count() / 2
    )


def test_multi_year_comparables_pushes_down_period_filters(spark, sample):
    filters, _ = get_line_scan_pushdown(multi_year_comparables(spark, sample))
    assert re.search(r"LessThan\(ticket_ts,2022-04-\d\dT00:00\)", filters)
    assert re.search(r"GreaterThanOrEqual\(ticket_ts,2022-12-\d\dT00:00\)", filters)


def test_return_matching_does_not_sort_tags_without_returns(spark, sample):
    ordered_df = spark.read.parquet(*return_matching(spark, sample).inputFiles())
    returns_df = ordered_df.filter("line_type = 'return'")
    assert (
        not returns_df.isEmpty()
        and ordered_df.join(returns_df, "rfid", "left_anti").isEmpty()
    )


@pytest.mark.parametrize("job", [reporting_spine, sort_multi_key])
def test_spine_is_sorted_in_report_order(spark, awkward, job):
    spine_df = job(spark, awkward).select(*SPINE_ORDER)
    assert [tuple(row) for row in spine_df.collect()] == values(spine_df)


@pytest.mark.parametrize("mode", Mode)
def test_ledger_aggregation_adds_no_shuffle(spark, sample, set_conf, mode):
    set_conf(NO_BROADCAST)
    plan = get_executed_plan(
        build_ledger(Sources.open(spark, sample), ReportConfig(mode=mode))
    )
    above_joins, *_ = plan.split("SortMergeJoin")
    assert "HashAggregate" in above_joins and "Exchange" not in above_joins
    assert plan.count("ticket_line.parquet") == 1


def test_resolved_lines_aggregates_before_sku_join(spark, awkward, set_conf):
    set_conf(NO_BROADCAST)
    above_join, below_join = get_executed_plan(resolved_lines(spark, awkward)).split(
        "SortMergeJoin"
    )
    assert "Aggregate" not in above_join and "Aggregate" in below_join


def test_top_models_applies_group_limit_before_shuffle(spark, sample):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", get_executed_plan(top_models(spark, sample))
    )


def test_rollup_explodes_only_aggregated_rows(spark, sample):
    plan = get_executed_plan(sales_rollup(spark, sample))
    assert "Expand" not in plan and "ticket_id" not in plan[: plan.rindex("Generate")]


@pytest.fixture(scope="module")
def one_hot_ticket(spark, sample, tmp_path_factory):
    """Write the sample as eight files per table, with a third of lines on one ticket and SKU."""
    source_dir = tmp_path_factory.mktemp("hot")
    sources = Sources.open(spark, sample)
    payments_df = sources.tender.join(sources.tender_type, "tender_type_id")
    (hot_ticket_id,) = (
        payments_df.join(sources.delivery, "ticket_id").agg(F.min("ticket_id")).first()
    )
    (hot_sku_id,) = sources.sku.agg(F.max("sku_id")).first()
    is_reassigned = F.pmod(F.hash("ticket_id"), 3) == 0
    unique_line_no = F.shiftright(F.xxhash64("ticket_id"), 1) + F.col("line_no")
    skewed_keys = {
        "ticket_id": F.when(is_reassigned, hot_ticket_id).otherwise(F.col("ticket_id")),
        "line_no": F.when(is_reassigned, unique_line_no).otherwise(F.col("line_no")),
    }
    for name in SCHEMAS:
        df = sources.table(name)
        if name == "ticket_line":
            df = df.withColumn(
                "sku_id", F.when(is_reassigned, hot_sku_id).otherwise(F.col("sku_id"))
            )
        df = df.withColumns(skewed_keys) if "line_no" in df.columns else df
        df.repartition(8).write.parquet(str(source_dir / f"{name}.parquet"))
    return source_dir


def test_hot_ticket_uses_skew_join_and_matches_sql(spark, one_hot_ticket, set_conf):
    set_conf(NO_BROADCAST | TINY_PARTITIONS)
    results = {
        TICKET_LEDGER: build_ledger(
            Sources.open(spark, one_hot_ticket), DEFAULT_CONFIG
        ),
        PAYMENT_MIX: payment_mix(spark, one_hot_ticket),
    }
    for reference_sql, result_df in results.items():
        assert_matches(result_df, reference_sql, one_hot_ticket)
        join_flags = re.findall(
            r"SortMergeJoin(\S*) \[ticket_id#\d+\],", get_executed_plan(result_df)
        )
        assert set(join_flags) == {"(skew=true)"}


def test_hot_sku_uses_skew_join_and_matches_sql(spark, one_hot_ticket, set_conf):
    set_conf(NO_BROADCAST | TINY_PARTITIONS)
    ledger_df = build_ledger(Sources.open(spark, one_hot_ticket), DEFAULT_CONFIG)
    assert_matches(ledger_df, TICKET_LEDGER, one_hot_ticket)
    assert re.findall(
        r"SortMergeJoin(\S*) \[sku_id#", get_executed_plan(ledger_df)
    ) == ["(skew=true)"]
