"""Data quality audit of the click match keys used for attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapledger.domain import ADDRESS_KEY
from tapledger.functions.identifiers import coalesce_organic, classify_match_key
from tapledger.functions.measures import safe_divide
from tapledger.operators.attribution import DEFAULT_RULE
from tapledger.sources.tables import Tables

_IDENTIFIER_FORMATS = ("clean", "void", "macro", "raw", "upper_case", "chain")


def audit_click_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks by value format for each platform, channel and match key.

    A value that is not clean is classified as void, an unexpanded tracking link macro, an unhashed identifier,
    an upper-case hash, or a proxy IP chain. All of these except void values must be fixed by the channel.
    """
    key_values = (
        Tables(spark, data_dir)
        .clicks()
        .select(
            "os",
            "channel_id",
            F.posexplode(DEFAULT_RULE.key_values()).alias("priority", "key_value"),
        )
    )
    key_name = DEFAULT_RULE.key_name()
    return (
        key_values.withColumn(
            "form", classify_match_key(F.col("key_value"), key_name == ADDRESS_KEY)
        )
        .groupBy(
            "os",
            coalesce_organic("channel_id").alias("channel_id"),
            key_name.alias("match_key"),
        )
        .agg(
            F.count("*").alias("click_count"),
            *(
                F.count_if(F.col("form") == fmt).alias(f"{fmt}_count")
                for fmt in _IDENTIFIER_FORMATS
            ),
        )
        .withColumn("clean_share", safe_divide("clean_count", "click_count"))
    )
