"""Impute missing channel and universe keys, without which sales are excluded from the report."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.turnover import channel_flags
from tillbook.config import DEFAULT_CONFIG, INSTORE, OUTSTORE, ReportConfig
from tillbook.functions.dates import day_of, seconds_between
from tillbook.functions.item_rules import is_service, item_number
from tillbook.functions.predicates import is_online
from tillbook.models.classifier import Classifier
from tillbook.operators.lines import filter_active_lines
from tillbook.sources import Source, Sources, materialize


def channel_imputation(
    spark: SparkSession,
    source: Source,
    config: ReportConfig = DEFAULT_CONFIG,
    train_cutoff: date = date(2022, 10, 1),
) -> DataFrame:
    """Predict each ticket's probability of out-of-store fulfillment from its lines alone.

    The report drops tickets with missing or unmapped deliveries and double-counts those with both
    channels. The model is trained on single-channel tickets from before `train_cutoff`. All other
    tickets are scored, and those with a known channel serve as a holdout set.
    """
    sources = Sources.open(spark, source)
    wait_seconds = seconds_between(F.col("ordered_ts"), F.col("ticket_ts")).cast(
        "double"
    )
    tickets = (
        filter_active_lines(sources.ticket_line, config)
        .groupBy("ticket_id")
        .agg(
            F.min(day_of("ticket_ts")).alias("first_date"),
            F.bool_or(is_online().eqNullSafe(True)).alias("is_online"),
            F.bool_or(F.isnull("cashier_id")).alias("is_unstaffed"),
            F.min(F.when(is_service(config), item_number())).alias("service_item"),
            F.max(wait_seconds / 3600).alias("wait_hours"),
        )
    )
    in_store = F.col("in_store")
    out_of_store = F.col("out_of_store")
    known_channel = F.when(in_store & ~out_of_store, INSTORE).when(
        out_of_store & ~in_store, OUTSTORE
    )
    tickets = tickets.join(channel_flags(sources.delivery, config), "ticket_id", "left")
    tickets = materialize(tickets.withColumn("known_channel", known_channel))

    wait_bucket = F.floor(F.log2(F.greatest("wait_hours", F.lit(0)) + 1))
    features = {
        "online": F.col("is_online"),
        "unstaffed": F.col("is_unstaffed"),
        "service": F.col("service_item"),
        "wait": F.struct("is_online", wait_bucket),
    }
    is_before_cutoff = (F.col("first_date") < train_cutoff).eqNullSafe(True)
    is_train = is_before_cutoff & F.isnotnull("known_channel")
    is_outstore = F.col("known_channel") == OUTSTORE
    classifier = Classifier.fit(tickets.filter(is_train), features, is_outstore)
    scored = classifier.score(tickets.filter(~is_train), "outstore_probability")
    return scored.select("ticket_id", "known_channel", "outstore_probability")


def universe_imputation(
    spark: SparkSession, source: Source, hold_out_every: int = 5
) -> DataFrame:
    """Predict a universe for each unclassified SKU using naive Bayes on its tokenized label.

    By default, every fifth product model is held out of training and also scored for evaluation.
    """
    sku = Sources.open(spark, source).sku.fillna({"model_label": ""})
    is_held_out = (F.col("model_no") % hold_out_every).eqNullSafe(0)
    is_train = F.isnotnull("universe_no") & ~is_held_out
    train_df = sku.filter(is_train)
    scoring_df = sku.filter(~is_train)
    if train_df.isEmpty():
        predicted_universe = F.lit(None)
    else:
        indexer = StringIndexer(inputCol="universe_no", outputCol="label").fit(train_df)
        stages = [
            RegexTokenizer(
                inputCol="model_label", outputCol="words", pattern=r"\P{L}+"
            ),
            HashingTF(
                inputCol="words", outputCol="features", numFeatures=2**16, binary=True
            ),
            NaiveBayes(smoothing=0.01),
        ]
        scoring_df = (
            Pipeline(stages=stages)
            .fit(indexer.transform(train_df))
            .transform(scoring_df)
        )
        predicted_universe = F.lit(indexer.labels)[F.col("prediction").cast("int")]
    return scoring_df.select(
        "sku_id",
        "universe_no",
        predicted_universe.cast("bigint").alias("predicted_universe_no"),
    )
