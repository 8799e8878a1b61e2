"""Schemas for the input tables.

Readers use these instead of schema inference, which avoids reading file footers when opening a
table and prevents schema drift.
"""

from dataclasses import dataclass

from metricmill.functions.actions import FEED_LOG, MESSAGE_LOG


@dataclass(frozen=True)
class TableSchema:
    """A table's name and its schema as a Spark DDL string."""

    name: str
    ddl: str

    @property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type, in schema order."""
        return dict(column.split() for column in self.ddl.split(","))

    @property
    def file_name(self) -> str:
        """Name of the table's Parquet file or directory."""
        return f"{self.name}.parquet"

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.file_name}"


# One row per action on a post. ``time`` is the event time and ``loaded_at`` is the warehouse
# ingestion time. The device reports attributes with each event, so they can vary for the same user.
FEED = TableSchema(
    "feed_actions",
    "user_id bigint, time timestamp, action string, exp_group int, gender int, age int, "
    "os string, source string, country string, loaded_at timestamp",
)

# One row per message; ``user_id`` and the attributes describe the sender.
MESSAGES = TableSchema(
    "message_actions",
    "user_id bigint, receiver_id bigint, time timestamp, gender int, age int, os string, "
    "source string, loaded_at timestamp",
)

LOG_TABLES = {FEED_LOG: FEED, MESSAGE_LOG: MESSAGES}

# One row per registered experiment comparing two ``exp_group`` values; both dates are inclusive.
EXPERIMENTS = TableSchema(
    "experiments",
    "experiment_id bigint, title string, start_date date, end_date date, control_group int, "
    "treatment_group int",
)

TRACK_PLAYS = TableSchema(
    "track_plays",
    "listener_id bigint, played_at timestamp, city string, genre string, artist string, "
    "track string",
)

BANK_CUSTOMERS = TableSchema(
    "bank_customers",
    "customer_id bigint, city string, age int, children int, family_status string, "
    "education string, income double, balance double, credit_score int, products int, "
    "tenure_years int, is_active boolean, loan_purpose string, loan_overdue int, churned int",
)

# Rows with the same ``listing_id`` are exact duplicates.
PROPERTY_LISTINGS = TableSchema(
    "property_listings",
    "listing_id bigint, posted_on date, locality string, total_area double, kitchen_area double, "
    "rooms int, floor_no int, ceiling_height double, centre_km double, built_year int, "
    "description string, price double",
)

# Fees and prices are in cents.
MOBILE_PLANS = TableSchema(
    "mobile_plans",
    "plan_id bigint, plan_name string, monthly_fee bigint, included_minutes bigint, "
    "included_sms bigint, included_mb bigint, minute_price bigint, sms_price bigint, "
    "mb_price bigint",
)

MOBILE_SUBSCRIBERS = TableSchema(
    "mobile_subscribers",
    "subscriber_id bigint, plan_id bigint, city string, age int, joined_on date, left_on date",
)

# Rows with the same ``record_id`` are exact duplicates.
MOBILE_USAGE = TableSchema(
    "mobile_usage",
    "record_id bigint, subscriber_id bigint, used_at timestamp, kind string, quantity bigint",
)

WELL_SITES = TableSchema(
    "well_sites",
    "site_id bigint, oil_region string, porosity double, thickness double, pressure double, "
    "reserves double",
)

# Rows with the same ``order_id`` are exact duplicates.
TAXI_ORDERS = TableSchema(
    "taxi_orders",
    "order_id bigint, ordered_at timestamp, zone_id bigint, passengers int",
)

SHOP_COMMENTS = TableSchema(
    "shop_comments",
    "comment_id bigint, posted_at timestamp, body string, is_negative int",
)
