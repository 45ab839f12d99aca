"""Validate and normalize device identifiers, and build device keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapledger.domain import ANDROID, IOS, ORGANIC_ID

# Phones that withhold an identifier report a placeholder containing only these characters,
# such as 00:00:00:00:00:00 or 0.0.0.0. These values are classified as "void".
_PLACEHOLDER_CHARACTERS = "0-:. "

_MD5_DIGITS = 32

# A tracking link macro that the channel left unexpanded, such as __IMEI__ or {idfa}.
_MACRO_PATTERN = r"\A(__\w+__|\{\w+\})\z"


def is_usable(value: Column | str) -> Column:
    """Check that an identifier or IP address is not void. Null input returns null, which filters treat as false."""
    return F.ltrim(value, F.lit(_PLACEHOLDER_CHARACTERS)) != ""


def device_id(os: Column, android_identifier: Column, ios_identifier: Column) -> Column:
    """The identifier that stands for a phone on its platform; null if void or on another platform."""
    identifier = F.when(os == ANDROID, android_identifier).when(
        os == IOS, ios_identifier
    )
    return F.when(is_usable(identifier), identifier)


def advertising_id() -> Column:
    """Return the advertising id (``oaid`` or ``idfa``) of a click or log row, or null if it is void."""
    return device_id(F.col("os"), F.col("oaid"), F.col("idfa"))


def device_key(appid: Column | str, phone_id: Column | str) -> Column:
    """Build the composite key for an app on a phone; return null if either part is null."""
    return F.concat(appid, F.lit("-"), phone_id)


def coalesce_organic(plan_or_channel: Column | str) -> Column:
    """Replace a null plan or channel id with the organic id."""
    return F.coalesce(plan_or_channel, F.lit(ORGANIC_ID))


def is_unhashed(value: Column | str) -> Column:
    """Check whether an identifier is usable and not yet an MD5 digest. The result is never null."""
    return F.coalesce(is_usable(value) & ~_is_digest(value), F.lit(False))


def normalize_to_md5(value: Column | str) -> Column:
    """Normalize an identifier to a lowercase MD5 digest, hashing only raw values; return null if it is void."""
    return F.when(
        is_usable(value),
        F.when(_is_digest(value), F.lower(value)).otherwise(F.md5(value)),
    )


def clean_match_key(value: Column, is_address: Column) -> Column:
    """Normalize a match key to an MD5 digest or the first IP in a proxy chain; unexpanded macros become null."""
    normalized = F.when(is_address, F.trim(F.substring_index(value, ",", 1))).otherwise(
        normalize_to_md5(value)
    )
    return F.when(~value.rlike(_MACRO_PATTERN), normalized)


def classify_match_key(value: Column, is_address: Column) -> Column:
    """Classify a match key's data quality as void, macro, chain, raw, upper_case or clean."""
    return (
        F.when(~is_usable(value).eqNullSafe(True), "void")
        .when(value.rlike(_MACRO_PATTERN), "macro")
        .when(is_address, F.when(value.contains(","), "chain").otherwise("clean"))
        .when(~_is_digest(value), "raw")
        .when(value != F.lower(value), "upper_case")
        .otherwise("clean")
    )


def _is_digest(value: Column | str) -> Column:
    return (F.octet_length(value) == _MD5_DIGITS) & F.unhex(value).isNotNull()
