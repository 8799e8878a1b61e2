"""Helpers for building small test tables. All data is synthetic."""

import math
import random
from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from metricmill.sources import schemas
from metricmill.sources.schemas import TableSchema

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

ALL_TABLES = [
    value for value in vars(schemas).values() if isinstance(value, TableSchema)
]

NOT_FINITE = [None, math.nan, math.inf, -math.inf]


def at(text: str) -> datetime:
    """Parse an ISO timestamp as a timezone-aware UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def moment(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, the form used in row comparisons."""
    return datetime.fromisoformat(text)


def make_event(
    user: int, time: str | datetime, action: str | None = "view", **more
) -> dict:
    """Build a feed row. ``loaded_at`` defaults to the event time."""
    event_time = at(time) if isinstance(time, str) else time
    return {
        "user_id": user,
        "time": event_time,
        "action": action,
        "loaded_at": event_time,
    } | more


def make_message(
    sender: int, receiver: int | None, time: str | datetime, **more
) -> dict:
    return make_event(sender, time, receiver_id=receiver, **more)


def make_experiment(
    experiment_id: int, start: str, end: str, control: int, treatment: int
) -> dict:
    """Build an experiment registry row with a null title."""
    values = (
        experiment_id,
        None,
        date.fromisoformat(start),
        date.fromisoformat(end),
        control,
        treatment,
    )
    return dict(zip(schemas.EXPERIMENTS.types, values, strict=True))


def to_arrow_table(table: TableSchema, rows: Iterable[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the given schema, filling missing columns with nulls."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    return pa.Table.from_pylist(list(rows), schema)


def frame(
    spark: SparkSession, table: TableSchema, rows: Iterable[dict] = ()
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(table, rows), table.ddl)


def logs(spark: SparkSession, feed=(), messages=()) -> tuple[DataFrame, DataFrame]:
    return frame(spark, schemas.FEED, feed), frame(spark, schemas.MESSAGES, messages)


def write_part(data_dir: Path | str, table: TableSchema, rows: Iterable[dict]) -> None:
    """Atomically add a Parquet file to the table so running streams never read a partial file."""
    table_dir = Path(table.path(data_dir))
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_incoming"
    pq.write_table(to_arrow_table(table, rows), staging_path)
    staging_path.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def write_edge_case_tables(data_dir: Path, seed: int = 0, n_events: int = 4000) -> None:
    """Write every table, populated with schema-valid edge-case values."""
    generator = _EdgeCaseRowGenerator(seed)
    rows_by_table = {
        schemas.FEED: generator.repeated(generator.log_row() for _ in range(n_events)),
        schemas.MESSAGES: generator.repeated(
            generator.log_row() for _ in range(n_events // 2)
        ),
        schemas.EXPERIMENTS: _EXPERIMENTS,
        schemas.MOBILE_PLANS: _PLANS,
    }
    tables_with_duplicates = (
        schemas.TRACK_PLAYS,
        schemas.PROPERTY_LISTINGS,
        schemas.MOBILE_USAGE,
        schemas.TAXI_ORDERS,
    )
    for table in ALL_TABLES:
        if table not in rows_by_table:
            rows = [generator.study_row(key) for key in range(-5, n_events // 20)]
            rows_by_table[table] = (
                generator.repeated(rows) if table in tables_with_duplicates else rows
            )
        pq.write_table(
            to_arrow_table(table, rows_by_table[table]), table.path(data_dir)
        )


_EXPERIMENTS = [
    dict(zip(schemas.EXPERIMENTS.types, row))
    for row in (
        (1, "ordinary", date(2023, 3, 2), date(2023, 3, 8), 1, 2),
        (2, "an arm against itself", date(2023, 2, 23), date(2023, 3, 8), 2, 2),
        (3, "endless", date.min, date.max, 0, -1),
        (4, "ends before it starts", date(2023, 3, 8), date(2023, 3, 2), 0, 3),
        (5, None, date(2023, 3, 1), date(2023, 3, 1), 3, 99),
    )
]

_PLANS = [
    dict(zip(schemas.MOBILE_PLANS.types, row))
    for row in (
        (1, "Small", 500, 10, 2, 100, 7, 3, 1),
        (2, "Small", 0, 0, 0, 0, 11, 5, 2),
        (3, "Unused", 900, 40, 10, 0, 12, 7, 4),
    )
]


class _EdgeCaseRowGenerator(random.Random):
    # Generated timestamps cluster around the time boundaries used by the built-in queries.
    EDGES = [
        *(
            f"2023-{day}"
            for day in ("01-30", "02-06", "02-23", "03-02", "03-05", "03-09", "03-14")
        ),
        *(
            f"2023-{day}"
            for day in ("03-21", "03-22", "03-27", "04-03", "04-09", "04-10", "04-11")
        ),
        "2023-04-10 19:15",
        "1970-01-01",
    ]
    USERS = [0, -1, -(2**63), 2**63 - 1, *range(2, 60)]

    def repeated(self, rows: Iterable[dict]) -> list[dict]:
        rows = [row for row in rows for _ in range(self.choice([1, 1, 1, 2]))]
        self.shuffle(rows)
        return rows

    def moment(self) -> datetime:
        small_offset = self.uniform(-9e3, 9e3)
        large_offset = self.uniform(-3e5, 3e5)
        seconds = self.choice(
            [0, -1e-6, 900 * self.randint(-12, 12), small_offset, large_offset]
        )
        return at(self.choice(self.EDGES)) + timedelta(seconds=seconds)

    def user(self) -> int:
        return 1 if self.random() < 1 / 3 else self.choice(self.USERS)

    def number(self, low: float, high: float) -> float | None:
        if self.random() < 0.1:
            return self.choice([*NOT_FINITE, 0.0, -1.0])
        return self.uniform(low, high)

    def log_row(self) -> dict:
        event_time = self.moment()
        load_delay = self.choice(
            [0, 0, 0, 1, -0.5, 900, 35 * 3600, 47 * 3600, 2e6, -5e5]
        )
        return {
            "user_id": self.user(),
            "receiver_id": self.choice([None, self.user(), self.user(), self.user()]),
            "time": event_time,
            "loaded_at": event_time + timedelta(seconds=load_delay),
            "action": self.choice(
                ["view"] * 6 + ["like"] * 3 + [None, "View", "message", "n"]
            ),
            "exp_group": self.choice([0, 1, 2, 3, 0, 1, 2, 3, -1, None]),
            "gender": self.choice([0, 1, None]),
            "age": self.choice([-3, 9, 100, None]),
            "os": self.choice(
                ["iOS", "Android", "Android ", "", "all", "ｉ", "\U0001f4f1", None]
            ),
            "source": self.choice(["ads", "organic", "ads?" + "x" * 3000, None]),
            "country": self.choice(["Café", "Café", "null", None]),
        }

    def study_row(self, key: int) -> dict:
        """Generate a row with the columns of all study tables; each table selects its subset."""
        id_prefixes = ("customer", "listing", "record", "site", "order", "comment")
        category_cols = (
            "city",
            "genre",
            "family_status",
            "education",
            "loan_purpose",
            "locality",
        )
        integer_cols = (
            "age",
            "children",
            "credit_score",
            "products",
            "rooms",
            "floor_no",
            "quantity",
        )
        amount_cols = (
            "income",
            "balance",
            "total_area",
            "kitchen_area",
            "centre_km",
            "price",
        )
        measurement_cols = ("porosity", "thickness", "pressure", "reserves")
        category_values = ["Jazz", " jazz ", "jazz\t", "ЭХО", " ", None]
        words = [
            "Ёж",
            "ёж",
            "a",
            "a_1",
            "x²",
            "naïve",
            "naïve",
            "42",
            "漢字",
            "😀😀",
            "no\nway",
        ]
        return {
            **{f"{name}_id": key for name in id_prefixes},
            **{name: self.choice(category_values) for name in category_cols},
            **{name: self.choice([None, -1, *range(30)]) for name in integer_cols},
            **{name: self.number(1, 500) for name in (*amount_cols, *measurement_cols)},
            **{
                name: self.choice([0, 0, 1, 1, 2, None])
                for name in ("loan_overdue", "churned")
            },
            **{
                f"{name}_at": self.moment()
                for name in ("played", "used", "ordered", "posted")
            },
            "subscriber_id": key,
            "listener_id": self.user(),
            "ceiling_height": 2.7,
            "plan_id": self.choice([1, 2, 9, None]),
            "kind": self.choice(["call", "sms", "data", "CALL", None]),
            "oil_region": self.choice(["North", "North", "north", f"Tiny {key % 20}"]),
            "zone_id": self.choice([1, 1, -2, None]),
            "body": self.choice(
                [None, " ".join(self.choices(words, k=self.randint(0, 12)))]
            ),
            "is_negative": self.choice([0, 1, None]),
            "posted_on": date(2023, 3, 1),
            "joined_on": date(2023, 3, 1),
        }
