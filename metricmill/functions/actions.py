"""Action labels and expressions for the feed and message logs.

Labels are matched exactly: ``View`` or ``like `` is an unrecognized action, not a view or a like.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEED_LOG = "feed"
MESSAGE_LOG = "message"

VIEW = "view"
LIKE = "like"

# Action labels for messages with and without a valid receiver.
MESSAGE = "message"
NO_RECEIVER = "n"

# Audience segments for reports and dashboards, each defined by a (column, value) filter.
AUDIENCES = {
    "ads_users": ("source", "ads"),
    "organic_users": ("source", "organic"),
    "ios_users": ("os", "iOS"),
    "android_users": ("os", "Android"),
}


def count_views() -> Column:
    """Return an aggregate that counts views."""
    return F.count_if(F.col("action") == VIEW).alias("views")


def count_likes() -> Column:
    """Return an aggregate that counts likes."""
    return F.count_if(F.col("action") == LIKE).alias("likes")


def message_action() -> Column:
    """Return a message's action label; a null, zero or negative ``receiver_id`` is invalid."""
    return F.when(F.col("receiver_id") > 0, MESSAGE).otherwise(NO_RECEIVER)
