"""Domain constants: platforms, topics, log kinds and identifiers."""

ANDROID = 1
IOS = 2
PLATFORM_NAMES = {ANDROID: "android", IOS: "ios"}

# Broker topics. An event's kind is its source topic.
TOPICS = ("launch", "reg", "pay")

# Every event is logged under its kind; a device's first launch is also logged as "active".
LOG_KINDS = ("active", *TOPICS)

# Hardware and advertising identifiers. Logs and click tables store them in "<name>_md5" columns.
IDENTIFIERS = ("imei", "oaid", "androidid", "mac", "uuid", "idfa")

# Join keys for matching a device to ad clicks, in priority order.
MATCH_KEYS = {
    ANDROID: ("imei", "oaid", "androidid", "mac", "external_ip"),
    IOS: ("external_ip", "idfa"),
}

# The only match key that is an IP address rather than a device identifier.
ADDRESS_KEY = "external_ip"

# Plan/channel id and match key reported for organic devices (those not attributed to an ad).
ORGANIC_ID = "0"
ORGANIC_KEY = "organic"
