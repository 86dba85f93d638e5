"""The lake plan of one folder: raw sources -> rule-tagged rows -> clean, repaired detail -> panels.

Every method returns a lazy DataFrame; nothing runs until a caller acts. Plans are memoised per
instance so that one job reuses the same logical sub-plans (Spark then reuses their exchanges).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlytics.operators import panel as P
from gridlytics.operators import quality as Q
from gridlytics.session import shared_dir
from gridlytics.sources.tables import LAKE_TABLES, Tables


class Lake:
    SOURCES = list(LAKE_TABLES)

    def __init__(self, spark: SparkSession, folder: str, materialize: bool = False,
                 replaced: dict[str, DataFrame] | None = None, clean: dict[str, DataFrame] | None = None):
        """``replaced`` holds raw rows to use instead of the folder's table of a source, and ``clean`` the
        clean rows of sources that need no checking any more, such as written layers.

        ``materialize`` checkpoints the clean sources and the hourly panel to the shared
        checkpoint folder the first time they are used. Jobs that read them many times set it, so
        each is computed once; single-use jobs leave it off and stay one lazy plan."""
        self.spark = spark
        self.folder = folder
        self.materialize = materialize
        self.replaced = replaced or {}
        self.tables = Tables(spark, folder)
        self._tagged: dict[str, DataFrame] = {}
        self._clean: dict[str, DataFrame] = dict(clean or {})

    def raw(self, source: str) -> DataFrame:
        return self.replaced[source] if source in self.replaced else self.tables.source(source)

    def tagged(self, source: str) -> DataFrame:
        """Raw rows with what they refer to, ``quality_flags`` and ``error_rules``."""
        if source not in self._tagged:
            self._tagged[source] = Q.tag_rules(Q.attach_context(source, self.raw(source), self.raw), Q.rules_for(source))
        return self._tagged[source]

    def tagged_for_clean(self, source: str) -> DataFrame:
        """As :meth:`tagged`, but battery rows are checked against the clean sessions."""
        if source != "bms":
            return self.tagged(source)
        return Q.tag_rules(Q.attach_context(source, self.raw(source), self.clean), Q.rules_for(source))

    def quarantine(self, source: str) -> DataFrame:
        return Q.split_quarantine(self.tagged_for_clean(source))[1]

    def clean(self, source: str) -> DataFrame:
        """Clean, repaired detail rows of one source (no ERROR hit)."""
        if source in self._clean:
            return self._clean[source]
        good = Q.split_quarantine(self.tagged_for_clean(source))[0]
        out = self._keep(self.repaired(source, good))
        self._clean[source] = out
        return out

    def repaired(self, source: str, good: DataFrame) -> DataFrame:
        """Tagged rows without ERROR hits, with repaired values and derived measures."""
        return Q.drop_context(Q.REPAIRS.get(source, lambda rows: rows)(good))

    def use_clean(self, source: str, rows: DataFrame) -> None:
        """Take the clean rows of a source from here on, instead of deriving them from raw rows."""
        self._clean[source] = rows

    def _keep(self, df: DataFrame) -> DataFrame:
        if not self.materialize:
            return df
        shared_dir(self.spark)
        return df.checkpoint(eager=True)

    def rule_report(self) -> DataFrame:
        parts = [Q.rule_report(self.tagged(s), s, Q.rules_for(s)) for s in self.SOURCES]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    @cached_property
    def stations(self) -> DataFrame:
        return self.clean("station")

    @cached_property
    def sessions(self) -> DataFrame:
        return self.clean("session")

    @cached_property
    def snapshots(self) -> DataFrame:
        return self.clean("snapshot")

    @cached_property
    def weather(self) -> DataFrame:
        return self.clean("weather")

    @cached_property
    def hourly(self) -> DataFrame:
        """The station x hour panel (see :func:`gridlytics.operators.panel.station_hourly_panel`)."""
        return self._keep(P.station_hourly_panel(self.sessions, self.snapshots, self.stations, self.weather))

    @cached_property
    def data_day(self) -> DataFrame:
        """One row: the latest date of a clean snapshot."""
        return self.snapshots.agg(F.max(F.to_date("record_time")).alias("data_day"))
