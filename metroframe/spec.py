"""Dataset registry and code sets.

Every raw feed is declared once here: its ordered columns with Spark types, its
natural key and the column that carries its month.  Ingestion conforms landed
records to these schemas, the quality gate and staging read the same
declarations, and table bootstrap creates empty typed tables from them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "date": T.DateType(),
    "string": T.StringType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}

LOADED_AT = "_loaded_at"


@dataclass(frozen=True)
class DatasetSpec:
    """One raw feed: ordered column -> type name, natural key, month column."""

    name: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...]
    date_column: str | None = "month"
    metric: str | None = None

    def __post_init__(self) -> None:
        names = self.column_names
        for col in self.key:
            if col not in names:
                raise ValueError(f"{self.name}: key column {col} not declared")
        if self.date_column is not None and self.date_column not in names:
            raise ValueError(f"{self.name}: date column {self.date_column} not declared")
        for _, type_name in self.columns:
            if type_name not in _TYPES:
                raise ValueError(f"{self.name}: unknown type {type_name}")

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def is_dimension(self) -> bool:
        """Dimensions have no month column and are replaced on every load."""
        return self.date_column is None

    def schema(self, with_loaded_at: bool = False) -> T.StructType:
        fields = [T.StructField(c, _TYPES[t], True) for c, t in self.columns]
        if with_loaded_at:
            fields.append(T.StructField(LOADED_AT, T.TimestampType(), True))
        return T.StructType(fields)

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]


# Column layout of the seven public monthly feeds (names and order as published).
DATASETS: dict[str, DatasetSpec] = {
    "terminal_otp": DatasetSpec(
        name="terminal_otp",
        columns=(
            ("month", "date"),
            ("division", "string"),
            ("line", "string"),
            ("day_type", "bigint"),
            ("num_on_time_trips", "double"),
            ("num_sched_trips", "double"),
            ("terminal_on_time_performance", "double"),
        ),
        key=("month", "line", "day_type"),
        metric="terminal_on_time_performance",
    ),
    "customer_journey": DatasetSpec(
        name="customer_journey",
        columns=(
            ("month", "date"),
            ("division", "string"),
            ("line", "string"),
            ("period", "string"),
            ("num_passengers", "double"),
            ("additional_platform_time", "double"),
            ("additional_train_time", "double"),
            ("total_apt", "double"),
            ("total_att", "double"),
            ("over_five_mins", "double"),
            ("over_five_mins_perc", "double"),
            ("customer_journey_time", "double"),
        ),
        key=("month", "line", "period"),
        metric="customer_journey_time",
    ),
    "trains_delayed": DatasetSpec(
        name="trains_delayed",
        columns=(
            ("month", "date"),
            ("division", "string"),
            ("line", "string"),
            ("day_type", "bigint"),
            ("reporting_category", "string"),
            ("delays", "double"),
        ),
        key=("month", "line", "day_type", "reporting_category"),
        metric="delays",
    ),
    "wait_assessment": DatasetSpec(
        name="wait_assessment",
        columns=(
            ("month", "date"),
            ("division", "string"),
            ("line", "string"),
            ("day_type", "bigint"),
            ("period", "string"),
            ("num_timepoints_passing_wait_assessment", "double"),
            ("num_sched_timepoints", "double"),
            ("wait_assessment", "double"),
        ),
        key=("month", "line", "day_type", "period"),
        metric="wait_assessment",
    ),
    "mdbf": DatasetSpec(
        name="mdbf",
        columns=(
            ("month", "date"),
            ("division", "string"),
            ("car_class", "string"),
            ("total_miles", "double"),
            ("number_of_failures", "double"),
            ("number_of_cars", "double"),
            ("mdbf", "double"),
            ("_12_month_average_mdbf", "double"),
        ),
        key=("month", "car_class"),
        metric="mdbf",
    ),
    "stations": DatasetSpec(
        name="stations",
        columns=(
            ("gtfs_stop_id", "string"),
            ("station_id", "bigint"),
            ("complex_id", "bigint"),
            ("division", "string"),
            ("line", "string"),
            ("stop_name", "string"),
            ("borough", "string"),
            ("cbd", "string"),
            ("daytime_routes", "string"),
            ("structure", "string"),
            ("gtfs_latitude", "double"),
            ("gtfs_longitude", "double"),
            ("north_direction_label", "string"),
            ("south_direction_label", "string"),
            ("ada", "string"),
        ),
        key=("gtfs_stop_id",),
        date_column=None,
    ),
    "station_ridership": DatasetSpec(
        name="station_ridership",
        columns=(
            ("month", "date"),
            ("station_complex_id", "string"),
            ("station_complex", "string"),
            ("borough", "string"),
            ("ridership", "double"),
            ("transfers", "double"),
            ("latitude", "double"),
            ("longitude", "double"),
        ),
        key=("month", "station_complex_id"),
        metric="ridership",
    ),
}

MONTH_KEYED = [name for name, spec in DATASETS.items() if not spec.is_dimension]

# Valid subway line codes (the published route list).
LINE_CODES = (
    "1", "2", "3", "4", "5", "6", "7", "A", "B", "C", "D", "E", "F", "FS", "G", "GS",
    "H", "J", "JZ", "L", "M", "N", "Q", "R", "S 42nd", "S Fkln", "S Rock", "W",
)

# Delay cause categories in their display order.
DELAY_CATEGORIES = (
    "Infrastructure & Equipment",
    "Police & Medical",
    "Planned ROW Work",
    "Crew Availability",
    "Operating Conditions",
    "External Factors",
)

# Line reliability tiers (best first) and the OTP percent floors of the first two.
RELIABILITY_TIERS = ("reliable", "at_risk", "poor")
STATION_TIERS = ("reliable", "at_risk", "poor", "unknown")
RELIABLE_FLOOR = 90.0
AT_RISK_FLOOR = 80.0

# Ridership recovery tiers (best first) and the recovery-ratio floors of the first three.
RECOVERY_TIERS = ("fully_recovered", "nearly_recovered", "lagging", "depressed")
RECOVERY_FLOORS = (1.0, 0.85, 0.70)

# Borough codes of the station feed and their names.
BOROUGHS = {"M": "Manhattan", "Bk": "Brooklyn", "Bx": "Bronx", "Q": "Queens", "SI": "Staten Island"}

# Weights of the blended line health score: OTP, wait assessment, journey time.
HEALTH_WEIGHTS = (0.5, 0.3, 0.2)

WEEKDAY = 1
WEEKEND = 2
