"""The stage graph of the hourly-load pipeline, built lazily from the raw tables.

:class:`LoadStages` wires the operators together once per data folder.  Each
property is a lazy DataFrame, so asking for a late stage plans the whole
lineage in one Catalyst plan; Spark prunes columns and pushes filters across
stage boundaries, and nothing runs until an action.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadpanel.operators import cleaning, features, geo, ingest, weather
from loadpanel.sources.meter_files import meter_hours, meter_readings
from loadpanel.sources.tables import Tables
from loadpanel.session import save_stage

CLEAN_COLUMNS = ingest.HOURLY_COLUMNS + [
    "load_kwh_clean", "load_kwh_hourly_scaled", "partial_hour", "partial_hour_scaled",
    "imputed_ffill", "load_flag_negative_corrected", "load_flag_outlier",
    "load_flag_outlier_zscore", "load_flag_outlier_iqr", "exclude_from_baseline",
    "is_weekend", "is_holiday", "hour", "day_of_week", "month", "year", "season",
]


class LoadStages:
    """Lazy stage DataFrames of one data folder.

    ``threshold`` and ``short_days`` parameterise the station quality gate;
    ``exclude`` lists station ids removed from the clean table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        threshold: float = 0.70,
        short_days: int = 180,
        exclude: tuple[int, ...] = (),
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.tables = Tables(spark, data_dir)
        self.threshold = threshold
        self.short_days = short_days
        self.exclude = tuple(exclude)

    # ---- size-checked broadcasts ---------------------------------------
    @cached_property
    def station_bound(self) -> int:
        """Upper bound on the rows of any per-station table: the participant export's row count.

        A Parquet ``count()`` is answered from file footers, so the check costs
        no scan of the data.
        """
        return self.tables.participants.count()

    @cached_property
    def event_bound(self) -> int:
        """Upper bound on demand-response station-hours: the sheet record count."""
        return self.tables.dr_records.count()

    def _fits(self, rows: int, row_bytes: int) -> bool:
        limit = self.spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
        try:
            limit_bytes = int(str(limit).lower().rstrip("b"))
        except ValueError:
            limit_bytes = 10 * 1024 * 1024
        return limit_bytes > 0 and rows * row_bytes <= limit_bytes

    def per_station(self, df: DataFrame, row_bytes: int = 512) -> DataFrame:
        """Broadcast a per-station table when its proven size bound fits the threshold.

        Above the bound the join stays a shuffle join (and adaptive execution
        may still broadcast it after measuring the real size).
        """
        return F.broadcast(df) if self._fits(self.station_bound, row_bytes) else df

    def per_event(self, df: DataFrame, row_bytes: int = 64) -> DataFrame:
        return F.broadcast(df) if self._fits(self.event_bound, row_bytes) else df

    # ---- ingest -------------------------------------------------------
    @cached_property
    def readings(self) -> DataFrame:
        return meter_readings(self.tables.meter_lines)

    @cached_property
    def metadata(self) -> DataFrame:
        return ingest.station_metadata(self.tables.participants, self.tables.locations)

    @cached_property
    def quarantine(self) -> DataFrame:
        return ingest.station_quarantine(self.tables.participants, self.tables.locations)

    @cached_property
    def events(self) -> DataFrame:
        return ingest.dr_event_hours(self.tables.dr_records)

    @cached_property
    def reading_hours(self) -> DataFrame:
        """Readings rolled up per station-hour, saved once to the checkpoint folder.

        The hourly table, the station summary and everything downstream read
        this rollup; saving it means the meter files are parsed once per job
        and a lost executor re-reads saved hours instead of re-parsing files.
        """
        return save_stage(self.spark, meter_hours(self.tables.meter_lines), "reading-hours")

    @cached_property
    def hourly(self) -> DataFrame:
        return ingest.hourly_load(
            self.reading_hours, self.per_event(self.events), self.per_station(self.metadata)
        )

    @cached_property
    def summary(self) -> DataFrame:
        return ingest.station_summary(
            self.reading_hours, self.per_event(self.events), self.per_station(self.metadata)
        )

    @cached_property
    def weather(self) -> DataFrame:
        return weather.weather_hourly(self.tables.weather_responses)

    @cached_property
    def categories(self) -> DataFrame:
        return cleaning.standardise_categories(
            self.metadata.select("customer_id", *cleaning.CATEGORY_COLUMNS)
        )

    @cached_property
    def coordinates(self) -> DataFrame:
        return geo.geocode(self.metadata, self.tables.gazetteer)

    # ---- cleaning -----------------------------------------------------
    @cached_property
    def gate(self) -> DataFrame:
        return cleaning.quality_gate(self.summary, self.threshold, self.short_days)

    @cached_property
    def period_flagged(self) -> DataFrame:
        return cleaning.trim_active_period(
            self.hourly, self.gate, self.summary, self.exclude, broadcast_bounds=self._fits(self.station_bound, 64)
        )

    @cached_property
    def trimmed(self) -> DataFrame:
        """Hourly rows of usable stations inside their active period (all 22 columns)."""
        return cleaning.keep_in_period(self.period_flagged)

    @cached_property
    def scaled(self) -> DataFrame:
        return cleaning.scale_partial(self.trimmed)

    @cached_property
    def filled(self) -> DataFrame:
        return cleaning.fill_and_clamp(self.scaled)

    @cached_property
    def flagged(self) -> DataFrame:
        return cleaning.outlier_flags(self.filled)

    @cached_property
    def calendar(self) -> DataFrame:
        """Calendar fields of every hourly row."""
        return cleaning.calendar_fields(
            self.hourly.select("customer_id", "timestamp_hour"), self.tables.holidays
        )

    @cached_property
    def clean(self) -> DataFrame:
        """The 39-column clean hourly table."""
        withcal = cleaning.calendar_fields(self.flagged, self.tables.holidays)
        # Categories are standardised once per station and joined back, instead of
        # re-casing the same text on every hourly row.
        std = withcal.drop(*cleaning.CATEGORY_COLUMNS).join(
            self.per_station(self.categories), "customer_id", "left"
        )
        return std.withColumn("exclude_from_baseline", F.col("is_dr_event")).select(*CLEAN_COLUMNS)

    @cached_property
    def profile_slice(self) -> DataFrame:
        """Clean rows that are observed, not demand-response, not imputed and not outliers."""
        return self.flagged.filter(
            F.col("load_kwh_clean").isNotNull()
            & ~F.col("load_flag_outlier")
            & ~F.col("imputed_ffill")
            & ~F.col("is_dr_event")
        ).select("customer_id", "timestamp_hour", "load_kwh_clean")

    @cached_property
    def profile_calendar(self) -> DataFrame:
        """The profile slice with calendar fields."""
        return cleaning.calendar_fields(self.profile_slice, self.tables.holidays)

    @cached_property
    def observed_slice(self) -> DataFrame:
        """Hourly rows with a measured load outside demand-response hours."""
        return self.hourly.filter(
            F.col("load_kwh_hourly").isNotNull() & ~F.col("is_dr_event")
        )

    def with_weather(self, hours: DataFrame) -> DataFrame:
        """Station-hours with their weather, keyed by the station's standardised city.

        The city is standardised once per station and joined to the hourly
        rows on ``customer_id`` (a per-station dimension).
        """
        cities = self.per_station(self.categories.select("customer_id", "city"))
        return weather.join_weather(hours.join(cities, "customer_id", "left"), self.weather)

    @cached_property
    def weather_joined(self) -> DataFrame:
        """Weather of every hourly row."""
        return self.with_weather(self.hourly.select("customer_id", "timestamp_hour"))

    # ---- features -----------------------------------------------------
    @cached_property
    def modelling(self) -> DataFrame:
        """Non-event hours with a clean load and the capped target."""
        return features.modelling_rows(self.filled)

    @cached_property
    def windowed(self) -> DataFrame:
        """Modelling rows with lags and rolling statistics (one sort per station)."""
        return features.lag_and_rolling(self.modelling)

    @cached_property
    def windowed_saved(self) -> DataFrame:
        """The windowed modelling rows written once to the checkpoint folder.

        Feature assembly reads this stage several times (rows, station set,
        codes, scaling bounds); saving it cuts the lineage so the raw files
        are parsed once, and the saved copy survives the loss of executors.
        """
        cols = ["customer_id", "timestamp_hour", "target", *features.LAG_COLUMNS, *features.ROLL_COLUMNS]
        return save_stage(self.spark, self.windowed.select(*cols), "windowed")

    @cached_property
    def model_ids(self) -> DataFrame:
        """Stations with at least one modelling row.

        They are read from the windowed rows where those are saved.  Otherwise
        the rows before any window over targets tell them as well.
        """
        saved = "windowed_saved" in self.__dict__
        rows = self.windowed_saved if saved else features.kept_rows(self.filled)
        return save_stage(self.spark, rows.select("customer_id").distinct(), "model-stations")

    @cached_property
    def model_stations(self) -> DataFrame:
        """Stations with at least one modelling row, with standardised categories and capacity."""
        return self.model_ids.join(self.categories, "customer_id", "left").join(
            self.metadata.select("customer_id", "contract_power_kw", "total_quantity"), "customer_id", "left"
        )

    @cached_property
    def codes(self) -> DataFrame:
        return features.category_codes(self.model_stations)

    @cached_property
    def norms(self) -> DataFrame:
        return features.min_max(self.model_stations)

    @cached_property
    def feature_rows(self) -> DataFrame:
        """Every modelling row with all 36 inputs (nulls kept)."""
        lagged = self.windowed_saved
        cal = features.cyclical_features(cleaning.calendar_fields(lagged, self.tables.holidays))
        station = self.model_stations.select("customer_id", "city").join(
            self.codes, "customer_id"
        ).join(self.norms, "customer_id")
        with_station = cal.join(self.per_station(station), "customer_id", "left")
        with_weather = weather.join_weather(with_station, self.weather)
        return features.derived_features(with_weather)

    @cached_property
    def feature_table(self) -> DataFrame:
        """The 40-column feature table: keys, target, year and the 36 inputs, complete rows only."""
        return self.feature_rows.select(*features.FEATURE_TABLE_COLUMNS).dropna()

    def next_rows(self, stations: DataFrame) -> DataFrame:
        """The 36 inputs of the hour after each station's last row, complete rows only.

        ``stations`` holds the codes and scaled capacities of the model that
        will read them.  Only as many of a station's latest rows are kept as the
        longest lag and frame reach back.
        """
        last = self.trimmed.groupBy("customer_id").agg(F.max("timestamp_hour").alias("last_hour"))
        ahead = last.withColumn("timestamp_hour", F.col("last_hour") + F.expr("interval 1 hour"))
        saved = "windowed_saved" in self.__dict__
        known_rows = (self.windowed_saved if saved else self.modelling).select("customer_id", "timestamp_hour", "target")
        latest = Window.partitionBy("customer_id").orderBy(F.col("timestamp_hour").desc())
        reach = max(*features.LAGS, *features.ROLLING.values())
        recent = known_rows.withColumn("_back", F.row_number().over(latest)).filter(F.col("_back") <= reach).drop("_back")
        rows = recent.unionByName(ahead, allowMissingColumns=True)
        lagged = features.lag_and_rolling(rows).where("last_hour is not null")
        known = stations.join(self.categories.select("customer_id", "city"), "customer_id", "left")
        with_station = features.cyclical_features(cleaning.calendar_fields(lagged, self.tables.holidays)).join(known, "customer_id")
        hours = with_station.select(weather.weather_city().alias("city"), "timestamp_hour")
        with_weather = weather.join_weather(with_station, weather.latest_weather(self.weather, hours))
        return features.derived_features(with_weather).select("customer_id", "last_hour", "timestamp_hour", *features.FEATURES).dropna()

    @cached_property
    def complete(self) -> DataFrame:
        """Modelling rows whose weekly lag exists, with their train/test split."""
        # Built on the unsaved window stage: the split queries use only the target
        # and two lags, so Catalyst prunes the rolling frames away.
        return self.windowed.filter(F.col("load_lag_168h").isNotNull()).withColumn(
            "split", features.time_split(self.windowed)
        )
