"""Topics whose share of a country's mentions grows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from meetflow.plans.rolling import topic_rows

# Exact products of two counts fit a decimal of 38 digits.
COUNT = "decimal(18,0)"


def rising_topics(feed: DataFrame, top: int = 10, days: int = 7) -> DataFrame:
    """Per day and country, the ``top`` topics that gained most against the ``days`` before.

    The gain is the topic's share of the country's mentions that day less its share
    in the days before. A country without mentions in those days has no row. Gains
    compare exactly; ties go to the greatest name.
    """
    day = F.to_date("timestamp").alias("day")
    daily = topic_rows(feed).where("topic is not null").groupBy(day, "country_name", "topic").agg(F.count(F.lit(1)).alias("mentions"))

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-days, -1)

    totals = daily.groupBy("day", "country_name").agg(F.sum("mentions").alias("total"))
    totals = totals.withColumn("earlier_total", F.sum("total").over(before("country_name"))).where("earlier_total > 0")
    earlier = F.coalesce(F.sum("mentions").over(before("country_name", "topic")), F.lit(0))
    both = daily.withColumn("earlier_mentions", earlier).join(totals, ["day", "country_name"])
    # shares of one day and country have the same denominators, so these products order them
    gain = F.col("mentions").cast(COUNT) * F.col("earlier_total").cast(COUNT) - F.col("earlier_mentions").cast(COUNT) * F.col("total").cast(COUNT)
    order = Window.partitionBy("day", "country_name").orderBy(F.desc("gain"), F.desc("topic"))
    ranked = both.withColumn("gain", gain).where("gain > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        "day", "country_name", "rank", "topic", "mentions", "earlier_mentions",
        (F.col("mentions") / F.col("total")).alias("share"),
        (F.col("earlier_mentions") / F.col("earlier_total")).alias("earlier_share"),
    )
