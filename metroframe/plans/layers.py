"""The layered model over one store of raw feeds: raw -> staging -> marts.

``Layers`` builds each staged table and mart lazily, once per instance, so a
job that needs several marts shares their common staged inputs in one plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from metroframe import spec
from metroframe.functions import exprs as X
from metroframe.operators import marts as M
from metroframe.operators import staging as S
from metroframe.session import work_root
from metroframe.sources.tables import TableStore, read_raw, read_table


class Layers:
    def __init__(self, spark: SparkSession, data_dir: str, share_staging: bool = False, grouped: bool = False):
        """``share_staging`` builds the marts from the full staged tables.

        Jobs that need both the staged tables and the marts (the model tests)
        then deduplicate each feed once; the marts are identical either way.
        ``grouped`` is for jobs that read few columns of the staged tables
        (see ``dedupe.keep_latest``); the tables are the same.
        """
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.share_staging = share_staging
        self.grouped = grouped

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        """Any table of the store as it is (e.g. service_events, landed_rows)."""
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def stg_terminal_otp(self) -> DataFrame:
        return S.stage_terminal_otp(self.raw("terminal_otp"), grouped=self.grouped)

    @cached_property
    def stg_customer_journey(self) -> DataFrame:
        return S.stage_customer_journey(self.raw("customer_journey"), grouped=self.grouped)

    @cached_property
    def stg_trains_delayed(self) -> DataFrame:
        return S.stage_trains_delayed(self.raw("trains_delayed"), grouped=self.grouped)

    @cached_property
    def stg_wait_assessment(self) -> DataFrame:
        return S.stage_wait_assessment(self.raw("wait_assessment"), grouped=self.grouped)

    @cached_property
    def stg_mdbf(self) -> DataFrame:
        return S.stage_mdbf(self.raw("mdbf"), grouped=self.grouped)

    @cached_property
    def stg_station_ridership(self) -> DataFrame:
        return S.stage_station_ridership(self.raw("station_ridership"), grouped=self.grouped)

    @cached_property
    def stg_stations(self) -> DataFrame:
        return S.stage_stations(self.raw("stations"), grouped=self.grouped)

    def mart_input(self, feed: str) -> DataFrame:
        """A staged feed as the marts read it.

        Load-time ties are settled on the columns the marts use only, so mart
        results repeat exactly while the raw scan reads just those columns.
        """
        if self.share_staging:
            return getattr(self, f"stg_{feed}")
        key = f"_mart_input_{feed}"
        if key not in self.__dict__:
            self.__dict__[key] = S.STAGERS[feed](self.raw(feed), rest=S.MART_COLUMNS[feed])
        return self.__dict__[key]

    @cached_property
    def mart_delay_analysis(self) -> DataFrame:
        return M.delay_analysis(self.mart_input("trains_delayed"))

    @cached_property
    def mart_delay_causes(self) -> DataFrame:
        return M.delay_causes(self.mart_input("trains_delayed"))

    @cached_property
    def mart_line_reliability(self) -> DataFrame:
        return M.line_reliability(self.mart_input("terminal_otp"), self.mart_input("wait_assessment"),
                                  self.mart_input("customer_journey"), self.mart_input("mdbf"))

    @cached_property
    def mart_time_trends(self) -> DataFrame:
        return M.time_trends(self.mart_input("terminal_otp"), self.mart_input("customer_journey"))

    def latest_month(self, feed: str):
        """Greatest staged period of a feed.

        It is read from the staged feed if that is cached.  Otherwise it comes from the
        raw table: staging keeps one row per key and never drops a month entirely, so
        the greatest staged period is the greatest month among raw rows whose
        measurement is present, a narrow scan instead of a second dedupe.
        """
        staged = self.__dict__.get(f"_mart_input_{feed}")
        if staged is not None and staged.is_cached:
            return M.latest_period(staged)
        ds = spec.DATASETS[feed]
        raw = self.raw(feed).select(ds.date_column, ds.metric)
        return M.latest_period(raw.where(~X.missing(ds.metric)), ds.date_column)

    @cached_property
    def mart_station_performance(self) -> DataFrame:
        return M.station_performance(self.mart_input("stations"), self.mart_input("terminal_otp"),
                                     self.mart_input("station_ridership"),
                                     latest_otp=self.latest_month("terminal_otp"),
                                     latest_ridership=self.latest_month("station_ridership"))

    @cached_property
    def mart_ridership_recovery(self) -> DataFrame:
        return M.ridership_recovery(self.mart_input("station_ridership"),
                                    latest=self.latest_month("station_ridership"))

    def materialise(self) -> "Layers":
        """Checkpoint every staged table, then every mart built on them.

        Reliable checkpoints in the shared work folder: each model is computed
        once and later readers (the model tests read each model several times)
        scan a lineage-free table.  Returns self.
        """
        work_root(self.spark)
        for name in STAGING_TABLES:
            self.__dict__[name] = getattr(self, name).checkpoint()
        for name in MART_TABLES:
            self.__dict__[name] = getattr(self, name).checkpoint()
        return self

    def get(self, name: str) -> DataFrame:
        """A staged table or mart by its name."""
        if name not in STAGED_AND_MARTS:
            raise KeyError(name)
        return getattr(self, name)


STAGING_TABLES = ("stg_terminal_otp", "stg_customer_journey", "stg_trains_delayed",
                  "stg_wait_assessment", "stg_mdbf", "stg_station_ridership", "stg_stations")
MART_TABLES = ("mart_delay_analysis", "mart_delay_causes", "mart_line_reliability",
               "mart_time_trends", "mart_station_performance", "mart_ridership_recovery")
STAGED_AND_MARTS = STAGING_TABLES + MART_TABLES
# Staged feeds that feed more than one mart.
SHARED_MART_INPUTS = ("terminal_otp", "customer_journey", "trains_delayed", "station_ridership")


def rebuild_marts(layers: Layers, marts: TableStore) -> None:
    """Replaces every mart; staged feeds that several marts read are computed once."""
    shared = [layers.mart_input(feed).persist(StorageLevel.MEMORY_AND_DISK) for feed in SHARED_MART_INPUTS]
    try:
        for name in MART_TABLES:
            marts.replace(layers.get(name), name)
    finally:
        for staged in shared:
            staged.unpersist()
