"""Basket segmentation and cross-sell recommendations."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillbook.analytics.baskets import get_sales_with_attribute
from tillbook.config import DEFAULT_CONFIG, ReportConfig
from tillbook.functions.dates import day_of, year_start
from tillbook.functions.measures import zero_if_null
from tillbook.functions.predicates import is_nonzero, is_online, is_return, is_tagged
from tillbook.operators.grid import cross_join_axes
from tillbook.operators.joins import join_summary
from tillbook.operators.lines import (
    deduplicate_lines,
    filter_active_lines,
    filter_not_null,
)
from tillbook.sources import Source, Sources, materialize

# K-means can converge to a poor local optimum, so keep the best of several initializations.
CLUSTERING_STARTS = 3
ROWS_PER_PROFILE = 10

# Pseudo-count that smooths a product model's affinities toward its family's, and a family's toward
# the global average, so that recommendations for rarely sold models rely more on the prior.
PRIOR_BASKETS = 50


def basket_segments(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    num_segments: int = 6,
) -> DataFrame:
    """Cluster all tickets by size and by their shares of returns, discounts, tags and online lines.

    Most tickets share a few distinct feature profiles. K-means therefore runs on those profiles,
    weighted by ticket count, which has the same optimum as running it on the tickets.
    """
    line_flags = {
        "return_share": is_return(),
        "discount_share": is_nonzero("discount"),
        "tagged_share": is_tagged(),
        "online_share": is_online(),
    }
    lines = filter_active_lines(Sources.open(spark, source).ticket_line, config)
    tickets = materialize(
        deduplicate_lines(lines.withColumns(line_flags), *line_flags)
        .groupBy("ticket_id")
        .agg(
            F.log(F.count("*")).alias("log_lines"),
            *((F.count_if(name) / F.count("*")).alias(name) for name in line_flags),
        )
    )
    feature_columns = ("log_lines", *line_flags)
    profiles = materialize(tickets.groupBy(*feature_columns).count())
    (mean_count,) = profiles.agg(F.avg("count")).first()
    if mean_count is None:
        return tickets.withColumn("segment", F.lit(0))

    # Initialization ignores weights, so replicate common profiles to sample them more often.
    num_copies = F.ceil(F.col("count") / mean_count * ROWS_PER_PROFILE).cast("int")
    features = array_to_vector(F.array(*feature_columns)).alias("features")
    weight = F.explode(F.array_repeat(F.col("count") / num_copies, num_copies)).alias(
        "weight"
    )
    kmeans = KMeans(
        k=num_segments, weightCol="weight", predictionCol="segment", tol=1e-2
    )
    fitted_models = (
        kmeans.fit(profiles.select(features, weight), {kmeans.seed: seed})
        for seed in range(CLUSTERING_STARTS)
    )
    best_model = min(fitted_models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(tickets.select("*", features)).drop("features")


def basket_recommendations(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    top_n: int = 5,
) -> DataFrame:
    """Recommend `top_n` add-ons per product model, using baskets from before the run date's year.

    A candidate's score is the expected number of models from its family bought with the given
    model, times its share of that family's sales. Only each family's best sellers can qualify.
    Co-occurrence is counted per model and family rather than per model pair, so the cost is linear
    in basket size.
    """
    sources = Sources.open(spark, source)
    family = F.struct(F.mode("family_id", deterministic=True).alias("id")).alias(
        "family"
    )
    families = sources.sku.groupBy("model_no").agg(family)
    basket_items = materialize(
        join_summary(_get_past_purchases(sources, config), families, ["model_no"])
    )
    model_counts = materialize(
        basket_items.groupBy("model_no", "family").agg(F.count("*").alias("baskets"))
    )

    rank = F.row_number().over(
        Window.partitionBy("other").orderBy(F.desc("sold"), "suggested")
    )
    candidates = model_counts.toDF("suggested", "other", "sold").withColumn(
        "rank", rank
    )
    self_count = F.when(F.col("family") == F.col("other"), F.col("baskets")).otherwise(
        0
    )
    score = F.col("affinity") * F.try_divide(
        "sold", F.col("other_baskets") - self_count
    )
    score_window = Window.partitionBy("model_no").orderBy(score.desc(), "suggested")
    return (
        _compute_family_affinities(basket_items, model_counts)
        .join(materialize(candidates.filter(F.col("rank") <= top_n + 1)), "other")
        .filter(F.col("model_no") != F.col("suggested"))
        .withColumn("place", F.row_number().over(score_window))
        .filter(F.col("place") <= top_n)
        .select("model_no", "place", F.col("suggested").alias("suggested_model_no"))
    )


def _get_past_purchases(sources: Sources, config: ReportConfig) -> DataFrame:
    """Return the distinct product models of each ticket that began before the run date's year."""
    sales = filter_not_null(
        get_sales_with_attribute(sources, config, "model_no"), "ticket_ts"
    )
    first_ts = F.min("ticket_ts").alias("ticket_ts")
    purchases = materialize(sales.groupBy("ticket_id", "model_no").agg(first_ts))
    tickets = purchases.groupBy("ticket_id").agg(first_ts)
    past_tickets = tickets.filter(
        day_of("ticket_ts") < year_start(F.lit(config.run_date))
    )
    return join_summary(purchases, past_tickets, ["ticket_id"], "left_semi").drop(
        "ticket_ts"
    )


def _compute_family_affinities(
    basket_items: DataFrame, model_counts: DataFrame
) -> DataFrame:
    """Compute the smoothed co-purchases per basket for each product model and `other` family."""
    basket_family_counts = basket_items.groupBy(
        "ticket_id", F.col("family").alias("other")
    ).count()
    count_excluding_self = F.col("count") - (F.col("family") == F.col("other")).cast(
        "int"
    )
    cooccurrences = materialize(
        join_summary(basket_items, basket_family_counts, ["ticket_id"])
        .groupBy("model_no", "family", "other")
        .agg(F.sum(count_excluding_self).alias("along"))
    )
    family_counts = materialize(
        model_counts.groupBy("family").agg(F.sum("baskets").alias("family_baskets"))
    )
    total_baskets = max(basket_items.select("ticket_id").distinct().count(), 1)

    def smoothed_affinity(count_column: str, prior: Column) -> Column:
        return (zero_if_null("along") + PRIOR_BASKETS * prior) / (
            F.col(count_column) + PRIOR_BASKETS
        )

    pair_keys = ["family", "other"]
    family_affinities = (
        cross_join_axes(family_counts, family_counts.toDF("other", "other_baskets"))
        .join(
            cooccurrences.groupBy(pair_keys).agg(F.sum("along").alias("along")),
            pair_keys,
            "left",
        )
        .withColumn(
            "affinity",
            smoothed_affinity("family_baskets", F.col("other_baskets") / total_baskets),
        )
    )
    return (
        model_counts.join(materialize(family_affinities.drop("along")), "family")
        .join(cooccurrences, ["model_no", *pair_keys], "left")
        .withColumn("affinity", smoothed_affinity("baskets", F.col("affinity")))
    )
