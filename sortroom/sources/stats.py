"""Daily campaign statistics, with the measures and unit cost of each channel."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, when, zeroifnull

from sortroom.sources.tables import read_table

UNIT_COST_TYPE = "decimal(12,6)"


@dataclass(frozen=True)
class Measure:
    """An additive count, defined by its source column and its report labels."""

    column: str
    cell_prefix: str
    total: str
    cohort_total: str | None = None


@dataclass(frozen=True)
class Channel:
    """A messaging channel. The first measure is its volume and the last is its conversions."""

    name: str
    measures: tuple[Measure, ...]
    unit_cost: Decimal | None = None

    @property
    def table(self) -> str:
        return f"{self.name}_stats"

    @property
    def columns(self) -> list[str]:
        return [measure.column for measure in self.measures]


# Each channel's measures in report order, and its cost per message.
EMAIL = Channel(
    "email",
    (
        Measure("total_sent", "Total_Sent", "Sent_Total"),
        Measure("total_open", "Total_Open", "Open_Total"),
        Measure("total_clicks", "Total_clicks", "Clicks_Total"),
        Measure("goal_1_click_through_converted_users", "CTCR", "CTR_Total"),
    ),
    unit_cost=Decimal("0.02"),
)
PUSH = Channel(
    "push",
    (
        Measure(
            "all_platform_impressions", "All_Platform_Impressions", "Total_Impressions"
        ),
        Measure("all_platform_clicks", "All_Platform_Clicks", "Total_Clicks"),
        Measure(
            "goal_1_click_through_converted_users_all_platform", "CTR", "Total_CTR"
        ),
    ),
)
SMS = Channel(
    "sms",
    (
        Measure("sent", "Sent", "Total_Sent"),
        Measure(
            "goal_1_conversions",
            "Goal_1_Conversions",
            "Total_Conversions",
            "Total_Goal_1_Conversions",
        ),
    ),
    unit_cost=Decimal("0.14"),
)
CHANNELS = (EMAIL, PUSH, SMS)


def filter_reportable(stats: DataFrame) -> DataFrame:
    """Keep rows with a non-null report date and campaign name."""
    return stats.where("report_date IS NOT NULL AND campaign_name IS NOT NULL")


def to_facts(stats: DataFrame, channel: Channel) -> DataFrame:
    """Project a channel's reportable rows onto the common fact schema, replacing null measures with 0."""
    return filter_reportable(stats).select(
        lit(channel.name).alias("channel"),
        "journey",
        "campaign_name",
        "report_date",
        zeroifnull(channel.columns[0]).alias("volume"),
        zeroifnull(channel.columns[-1]).alias("conversions"),
    )


def read_facts(spark: SparkSession, data_dir: str, *channels: Channel) -> DataFrame:
    facts = (
        to_facts(read_table(spark, data_dir, channel.table), channel)
        for channel in channels
    )
    return reduce(DataFrame.unionByName, facts)


def get_unit_cost(channel_name: Column) -> Column:
    """Return the cost per message for each row's channel, or null if the channel is free."""
    costs = (
        when(channel_name == channel.name, channel.unit_cost)
        for channel in CHANNELS
        if channel.unit_cost
    )
    return coalesce(*costs).cast(UNIT_COST_TYPE)
