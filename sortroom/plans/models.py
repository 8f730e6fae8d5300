"""Jobs that model historical data to produce forecasts and suggest feed and column mappings."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    date_add,
    datediff,
    expr,
    flatten,
    floor,
    greatest,
    lit,
    lower,
    map_from_entries,
    percentile,
    pmod,
    regexp_extract_all,
    struct,
    transform,
    when,
    zeroifnull,
)

from sortroom.functions.links import extract_link_tokens
from sortroom.functions.text import safe_divide
from sortroom.operators.matching import match_mail
from sortroom.operators.messages import with_mime_parts
from sortroom.operators.renames import suggest_renames
from sortroom.operators.sizing import broadcast_if_small
from sortroom.plans.campaigns import VARIANT_DAY_KEYS
from sortroom.plans.quality import inspect_archive
from sortroom.sources.feeds import read_feeds
from sortroom.sources.mail import read_mail
from sortroom.sources.stats import EMAIL, read_facts
from sortroom.sources.tables import read_table
from sortroom.sources.web import WebClient
from sortroom.storage import staged

SEASON_DECAY_PER_DAY = 0.98
LEVEL_DECAY_PER_DAY = 0.85
PRIOR_CLICKS = 20
WORD_BUCKETS = 1 << 14
# Term frequency weight per source. File names and links identify a report better than body text does.
WORD_WEIGHTS = {"body": 1, "links": 3, "files": 6}


def forecast_daily_sends(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2023, 12, 27),
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast each journey's email sends and spend from ``first_day`` on, alongside the actual sends.

    The forecast is a weighted level times a day-of-week seasonal index, computed as a weighted median
    to be robust to spikes. All earlier days are used, with exponentially decaying weights.
    """
    day_offset = datediff("report_date", lit(first_day))
    facts = (
        read_facts(spark, data_dir, EMAIL)
        .withColumn("day", day_offset)
        .where(col("day") < horizon_days)
    )
    daily_sends = (
        facts.groupBy("journey", "day")
        .agg(F.sum("volume").alias("sent"))
        .groupBy("journey")
        .agg(
            map_from_entries(collect_list(struct("day", "sent"))).alias("sends"),
            F.min("day").alias("since"),
        )
        .where("since < 0")
        .selectExpr(
            "journey", "sends", f"explode(sequence(since, {horizon_days - 1})) AS day"
        )
        .selectExpr(
            "journey", "day", "coalesce(try_element_at(sends, day), 0) AS actual_sent"
        )
    )

    by_journey = Window.partitionBy("journey")
    past_sends = when(col("day") < 0, greatest("actual_sent", lit(0)))
    weekly_mean = avg(past_sends).over(
        Window.partitionBy("journey", floor(col("day") / 7))
    )
    frequency = ceil(1000 * F.pow(SEASON_DECAY_PER_DAY, F.abs("day")))
    seasonal_index = percentile("share", 0.5, frequency).over(
        Window.partitionBy("journey", pmod("day", lit(7)))
    )
    weight = when(col("day") < 0, F.pow(LEVEL_DECAY_PER_DAY, -col("day")))
    level = safe_divide(
        F.sum(weight * past_sends).over(by_journey),
        F.sum(weight * col("season")).over(by_journey),
    )
    forecast = (
        daily_sends.withColumn("share", safe_divide(past_sends, weekly_mean))
        .withColumn("season", coalesce(seasonal_index, lit(1.0)))
        .withColumn("forecast_sent", zeroifnull(level) * col("season"))
    )
    return forecast.where("day >= 0").select(
        "journey",
        date_add(lit(first_day), "day").alias("report_date"),
        "actual_sent",
        "forecast_sent",
        (col("forecast_sent") * float(EMAIL.unit_cost)).alias("forecast_spend"),
    )


def predict_conversions(
    spark: SparkSession, data_dir: str, first_day: date = date(2023, 12, 1)
) -> DataFrame:
    """Predict each email variant's daily conversions from ``first_day`` on, whether or not actuals were reported.

    The prediction is the day's clicks times the campaign's historical conversion rate. To handle sparse
    history, campaign rates are shrunk toward the journey rate, and journey rates toward the global rate.
    """
    campaign_keys = ["journey", "campaign_name"]
    stats = read_table(spark, data_dir, EMAIL.table).where(
        "campaign_name IS NOT NULL AND variant_id IS NOT NULL"
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        return df.groupBy(*VARIANT_DAY_KEYS).agg(
            greatest(F.sum("total_clicks"), lit(0)).alias("clicks"),
            F.sum(EMAIL.columns[-1]).alias("actual_conversions"),
        )

    def smooth_rate(prior_rate: Column) -> Column:
        return (col("conversions") + PRIOR_CLICKS * prior_rate) / (
            col("clicks") + PRIOR_CLICKS
        )

    training = aggregate_daily(stats.where(col("report_date") < lit(first_day))).where(
        "actual_conversions IS NOT NULL"
    )
    sums = F.sum("clicks").alias("clicks"), F.sum("conversions").alias("conversions")
    clipped = training.withColumn(
        "conversions", expr("least(greatest(actual_conversions, 0), clicks)")
    )
    campaigns = staged(clipped.groupBy(*campaign_keys).agg(*sums), "conversion-rates")
    global_rate = lit(
        campaigns.agg(
            zeroifnull(safe_divide(F.sum("conversions"), F.sum("clicks")))
        ).first()[0]
    )
    journeys = (
        campaigns.groupBy("journey")
        .agg(*sums)
        .select("journey", smooth_rate(global_rate).alias("journey_rate"))
    )

    scoring_input = (
        aggregate_daily(stats.where(col("report_date") >= lit(first_day)))
        .withColumnRenamed("clicks", "new_clicks")
        .join(broadcast_if_small(journeys), "journey", "left")
        .join(broadcast_if_small(campaigns), campaign_keys, "left")
    )
    rate = coalesce(smooth_rate(col("journey_rate")), "journey_rate", global_rate)
    return scoring_input.select(
        *VARIANT_DAY_KEYS,
        "actual_conversions",
        (col("new_clicks") * rate).alias("predicted_conversions"),
    )


def suggest_feed_for_mail(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2023, 12, 1, tzinfo=UTC),
) -> DataFrame:
    """Suggest a feed for each message from ``since`` on, to recover mail that stopped matching.

    A Naive Bayes classifier is trained on earlier matched mail. Features come only from bodies and file
    names, because the sender and subject are the fields that may have changed.
    """
    mail = read_mail(spark, data_dir)
    matches = match_mail(mail, read_feeds(spark, data_dir), sent_time=False)
    matched_feeds = matches.groupBy("message_id").agg(
        F.min("feed_id").alias("matched_feed_id")
    )
    is_past = (col("received_at") < lit(since)).alias("is_past")
    tokenized = with_mime_parts(mail.drop("mailbox"), content=False).select(
        "message_id", is_past, *_words()
    )
    messages = staged(tokenized.join(matched_feeds, "message_id", "left"), "words")

    weighted_tokens = (
        flatten(array_repeat(source, weight)) for source, weight in WORD_WEIGHTS.items()
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_BUCKETS
    )
    messages = hashing_tf.transform(
        messages.withColumn("words", concat(*weighted_tokens))
    )
    training = messages.where("is_past AND matched_feed_id IS NOT NULL")
    recent = messages.where("NOT is_past")
    training_feeds = training.select("matched_feed_id").distinct().collect()
    if not training_feeds:
        return recent.selectExpr(
            "message_id",
            "matched_feed_id",
            "bigint(NULL) suggested_feed_id",
            "0D confidence",
        )

    feed_ids = lit(sorted(row.matched_feed_id for row in training_feeds)).cast(
        "array<bigint>"
    )
    label = array_position(feed_ids, col("matched_feed_id")) - 1
    model = NaiveBayes(smoothing=0.01).fit(training.withColumn("label", label))
    # Scale scores down by the maximum weight so that repeated tokens do not count as independent evidence.
    odds = f"exp((score - scores[int(prediction)]) / {max(WORD_WEIGHTS.values())})"
    predictions = model.transform(recent).withColumn(
        "scores", vector_to_array(col("rawPrediction"))
    )
    return predictions.select(
        "message_id",
        "matched_feed_id",
        feed_ids[col("prediction").cast("int")].alias("suggested_feed_id"),
        expr(
            f"1 / aggregate(scores, 0D, (total, score) -> total + {odds}) AS confidence"
        ),
    )


def _words() -> list[Column]:
    """Extract the distinct tokens of each ``WORD_WEIGHTS`` source from ``parts``, prefixed with the source name."""
    body = array_join("parts.body_text", " ")
    texts = {
        "body": body,
        "links": array_join(extract_link_tokens(body), " "),
        "files": array_join("parts.file_name", " "),
    }

    def tokenize(source: str) -> Column:
        tokens = array_distinct(
            regexp_extract_all(lower(texts[source]), lit(r"\p{L}{3,}"), 0)
        )
        return transform(tokens, lambda token: concat(lit(f"{source}:"), token)).alias(
            source
        )

    return [tokenize(source) for source in WORD_WEIGHTS]


def suggest_column_mapping(
    spark: SparkSession, data_dir: str, web: WebClient | None = None
) -> DataFrame:
    """For each configured column missing from a file, suggest the unmapped header it was likely renamed to.

    Returns the ``suggested_header`` (null if none matches), its ``confidence`` from 0 to 1, and the
    component scores.
    """
    return suggest_renames(inspect_archive(spark, data_dir, web))
