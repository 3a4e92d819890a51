"""Weather station jobs: ingest of fixed-width lines, temperature statistics and coverage.

The station list is small and fixed in size, so joins with it broadcast it; the
observations are aggregated before any join, so joins see one row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from batchcraft.functions.weather import (
    PASSED_QUALITY,
    SUSPECT_QUALITY,
    counting_reading,
    field,
    int_field,
    is_well_formed,
    parse_observation,
)
from batchcraft.operators.dedup import first_per_key
from batchcraft.operators.spatial import nearest_neighbors
from batchcraft.session import output_dir
from batchcraft.sources.tables import read_table

OBSERVATION_COLUMNS = [
    "source_file", "line_no", "station_id", "observed_at", "latitude", "longitude", "elevation_m", "air_temp_c",
    "air_temp_quality", "dew_point_c", "dew_point_quality", "pressure_hpa", "wind_dir_deg", "wind_speed_ms",
    "remarks", "year",
]


def distinct_records(raw: DataFrame) -> DataFrame:
    """Rows with equal (source_file, line_no) are repeated deliveries of one line."""
    return first_per_key(raw, ["source_file", "line_no"])


def observations(raw: DataFrame) -> DataFrame:
    """Typed observations of the well-formed lines, one per (source_file, line_no)."""
    lines = distinct_records(raw).filter(is_well_formed(F.col("line")))
    return lines.select("source_file", "line_no", parse_observation(F.col("line")).alias("o")).select(
        "source_file", "line_no", "o.*"
    )


def malformed(raw: DataFrame) -> DataFrame:
    return distinct_records(raw).filter(~is_well_formed(F.col("line"))).select("source_file", "line_no", "line")


def readings(raw: DataFrame) -> DataFrame:
    """Observations with a valid temperature: present and with a passed quality code."""
    return observations(raw).filter(F.col("air_temp_c").isNotNull() & F.col("air_temp_quality").isin(*PASSED_QUALITY))


def weather_ingest(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    """Write observations partitioned by year under `out`/observations and malformed
    lines under `out`/quarantine; a rerun replaces the years it writes."""
    (
        observations(raw)
        .hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year")
        .parquet(f"{out}/observations")
    )
    malformed(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/observations").select(*OBSERVATION_COLUMNS)


def max_temperature(raw: DataFrame) -> DataFrame:
    """Highest counting temperature per year. A maximum is unchanged by repeated lines,
    so no de-duplication shuffle is needed: each task reduces to one row per year."""
    line = F.col("line")
    return (
        raw.filter(counting_reading(line))
        .select(int_field(line, 12, 4).alias("year"), (int_field(line, 43, 5) / 10.0).alias("t"))
        .groupBy("year")
        .agg(F.max("t").alias("max_temp_c"))
    )


def _stations(stations: DataFrame) -> DataFrame:
    # The station list has a fixed size (one row per station), so it is broadcast.
    return F.broadcast(stations)


def min_max_temperature_by_station_year(raw: DataFrame, stations: DataFrame) -> DataFrame:
    agg = readings(raw).groupBy("station_id", "year").agg(
        F.min("air_temp_c").alias("min_temp_c"),
        F.max("air_temp_c").alias("max_temp_c"),
        F.count(F.lit(1)).alias("readings"),
    )
    names = _stations(stations).select("station_id", F.trim("station_name").alias("station_name"), "country")
    return agg.join(names, "station_id", "left").select(
        "station_id", "year", "min_temp_c", "max_temp_c", "readings", "station_name", "country"
    )


def monthly_mean_temperature(raw: DataFrame) -> DataFrame:
    return readings(raw).groupBy("station_id", "year", F.month("observed_at").alias("month")).agg(
        F.avg("air_temp_c").alias("mean_temp_c"), F.count(F.lit(1)).alias("readings")
    )


def weather_quality_report(raw: DataFrame) -> DataFrame:
    line = F.col("line")
    year_txt = field(line, 12, 4)
    well = is_well_formed(line)
    temp = int_field(line, 43, 5)
    quality = field(line, 48, 1)
    missing = well & (temp == 9999)
    suspect = well & ~missing & quality.isin(*SUSPECT_QUALITY)
    rows = distinct_records(raw).select(
        F.when(year_txt.rlike(r"^[0-9]{4}$"), year_txt.cast("int")).alias("year"),
        well.alias("well"),
        missing.alias("missing"),
        suspect.alias("suspect"),
    )
    return rows.groupBy("year").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.col("well")).alias("malformed"),
        F.count_if(F.col("missing")).alias("missing_temp"),
        F.count_if(F.col("suspect")).alias("suspect_temp"),
        F.count_if(F.col("well") & ~F.col("missing") & ~F.col("suspect")).alias("valid_temp"),
    )


def temperature_anomalies(raw: DataFrame, min_readings: int = 10, sigmas: float = 3.0) -> DataFrame:
    r = readings(raw).withColumn("month", F.month("observed_at"))
    stats = (
        r.groupBy("station_id", "month")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.avg("air_temp_c").alias("group_mean"),
            F.stddev_pop("air_temp_c").alias("group_stddev"),
        )
        .filter((F.col("n") >= min_readings) & (F.col("group_stddev") > 0))
    )
    # One stats row per (station, month): AQE broadcasts it when small.
    return (
        r.join(stats, ["station_id", "month"])
        .filter(F.abs(F.col("air_temp_c") - F.col("group_mean")) > sigmas * F.col("group_stddev"))
        .select("source_file", "line_no", "station_id", "observed_at", "air_temp_c", "group_mean", "group_stddev")
    )


def station_coverage(raw: DataFrame, stations: DataFrame) -> DataFrame:
    periods = _stations(stations).select("station_id", "begin_date", "end_date")
    obs = observations(raw).select("station_id", "observed_at").join(periods, "station_id")
    day = F.to_date("observed_at")
    agg = obs.groupBy("station_id").agg(
        F.min("observed_at").alias("first_obs"),
        F.max("observed_at").alias("last_obs"),
        F.count_distinct(day).alias("days_with_data"),
        F.count_if((day < F.col("begin_date")) | (day > F.col("end_date"))).alias("outside_period"),
    )
    return (
        stations.select("station_id")
        .join(agg, "station_id", "left")
        .select(
            "station_id",
            "first_obs",
            "last_obs",
            F.coalesce("days_with_data", F.lit(0)).cast("bigint").alias("days_with_data"),
            F.coalesce("outside_period", F.lit(0)).cast("bigint").alias("outside_period"),
        )
    )


def record_highs_by_country(raw: DataFrame, stations: DataFrame) -> DataFrame:
    per_station = readings(raw).groupBy("station_id", "year").agg(F.max("air_temp_c").alias("t"))
    countries = _stations(stations).select("station_id", "country")
    rows = per_station.join(countries, "station_id", "left").withColumn(
        "country", F.coalesce(F.col("country"), F.lit("UNKNOWN"))
    )
    # Per (country, year) at most one row per station reaches this window.
    w = Window.partitionBy("country", "year")
    best = rows.withColumn("max_temp_c", F.max("t").over(w)).filter(F.col("t") == F.col("max_temp_c"))
    return best.groupBy("country", "year", "max_temp_c").agg(
        F.sort_array(F.collect_set("station_id")).alias("stations")
    )


def temperature_percentiles_approx(raw: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per (station, year) quantiles with rank error at most n/accuracy."""
    q = F.percentile_approx("air_temp_c", [0.1, 0.5, 0.9], accuracy)
    return (
        readings(raw)
        .groupBy("station_id", "year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("station_id", "year", "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p90"))
    )


def temperature_trend(raw: DataFrame, min_years: int = 5) -> DataFrame:
    annual = readings(raw).groupBy("station_id", "year").agg(F.avg("air_temp_c").alias("mean_t"))
    y = F.col("mean_t")
    x = F.col("year").cast("double")
    fit = annual.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(y, x).alias("slope_c_per_year"),
        F.avg(y).alias("mean_y"),
        F.avg(x).alias("mean_x"),
    )
    return fit.filter(F.col("years") >= min_years).select(
        "station_id",
        "years",
        "slope_c_per_year",
        (F.col("mean_y") + F.col("slope_c_per_year") * (F.lit(2000.0) - F.col("mean_x"))).alias("intercept_c"),
    )


def monthly_profiles(raw: DataFrame) -> DataFrame:
    """(station_id, profile): mean valid temperature per calendar month, all years
    together, for every station with a reading; a month without readings takes the mean
    of the station's other months."""
    per_month = readings(raw).groupBy("station_id", F.month("observed_at").alias("month")).agg(
        F.avg("air_temp_c").alias("t")
    )
    grouped = per_month.groupBy("station_id").agg(
        F.map_from_entries(F.collect_list(F.struct("month", "t"))).alias("m"), F.avg("t").alias("fill")
    )
    profile = F.transform(F.sequence(F.lit(1), F.lit(12)), lambda mo: F.coalesce(F.try_element_at("m", mo), F.col("fill")))
    return grouped.select("station_id", profile.alias("profile"))


def station_climate_clusters(raw: DataFrame, stations: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Cluster stations by their twelve-month temperature profile with k-means.

    Features are the monthly means (level and seasonal shape together), so clusters
    separate warm from cold climates and strong from weak seasons. Returns one row per
    clustered station with its cluster, distance to the cluster centre, annual mean
    and seasonal range (warmest minus coldest month). With fewer stations than k, every
    station is its own cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = raw.sparkSession
    profiles = monthly_profiles(raw).withColumn("features", array_to_vector("profile")).persist()
    n = profiles.count()
    out_schema = (
        "station_id string, station_name string, country string, cluster int, distance double, "
        "annual_mean_c double, seasonal_range_c double"
    )
    if n == 0:
        return spark.createDataFrame([], out_schema)
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(profiles)
    centers = model.clusterCenters()
    centre_df = spark.createDataFrame(
        [(i, [float(v) for v in c]) for i, c in enumerate(centers)], "cluster int, centre array<double>"
    )
    # One row per cluster centre (at most k).
    assigned = model.transform(profiles).withColumn("cluster", F.col("cluster").cast("int")).join(
        F.broadcast(centre_df), "cluster"
    )
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("profile", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, v: acc + v
        )
    )
    names = _stations(stations).select("station_id", F.trim("station_name").alias("station_name"), "country")
    return assigned.join(names, "station_id", "left").select(
        "station_id",
        "station_name",
        "country",
        "cluster",
        dist.alias("distance"),
        (F.aggregate("profile", F.lit(0.0), lambda acc, v: acc + v) / 12).alias("annual_mean_c"),
        (F.array_max("profile") - F.array_min("profile")).alias("seasonal_range_c"),
    )


def station_observation_gaps(raw: DataFrame, stations: DataFrame, min_days: int = 30) -> DataFrame:
    """(station_id, gap_start, gap_end, gap_days): runs of at least `min_days` days inside
    a listed station's period of record without any observation.

    The days with observations are bracketed by the day before begin_date and the day
    after end_date, so gaps at either end of the period, and a period with no
    observation at all, come out of the same consecutive-day comparison. A station's
    window holds at most one row per day of its period."""
    periods = _stations(stations).select("station_id", "begin_date", "end_date")
    days = (
        observations(raw)
        .select("station_id", F.to_date("observed_at").alias("day"))
        .join(periods, "station_id")
        .filter(F.col("day").between(F.col("begin_date"), F.col("end_date")))
        .select("station_id", "day")
        .distinct()
    )
    bounds = periods.select("station_id", F.date_sub("begin_date", 1).alias("day")).unionByName(
        periods.select("station_id", F.date_add("end_date", 1).alias("day"))
    )
    w = Window.partitionBy("station_id").orderBy("day")
    marks = days.unionByName(bounds).withColumn("prev", F.lag("day").over(w))
    gap_days = F.datediff("day", "prev") - 1
    return marks.filter(gap_days >= min_days).select(
        "station_id",
        F.date_add("prev", 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        gap_days.cast("int").alias("gap_days"),
    )


def nearest_stations(stations: DataFrame, k: int = 5) -> DataFrame:
    """(station_id, rank, neighbor_id, distance_km): each station's k nearest other stations.

    Stations without a valid position are left out."""
    return nearest_neighbors(stations, "station_id", "latitude", "longitude", k).select(
        F.col("id").alias("station_id"), "rank", "neighbor_id", "distance_km"
    )


# Job functions of (spark, tables_dir).


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_records")


def weather_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_ingest(spark, _raw(spark, tables_dir), output_dir(spark, "weather_ingest"))


def max_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return max_temperature(_raw(spark, tables_dir))


def min_max_temperature_by_station_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return min_max_temperature_by_station_year(_raw(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def monthly_mean_temperature_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_mean_temperature(_raw(spark, tables_dir))


def weather_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weather_quality_report(_raw(spark, tables_dir))


def temperature_anomalies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_anomalies(_raw(spark, tables_dir))


def station_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_coverage(_raw(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def record_highs_by_country_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return record_highs_by_country(_raw(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def temperature_percentiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_percentiles_approx(_raw(spark, tables_dir))


def temperature_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return temperature_trend(_raw(spark, tables_dir))


def station_climate_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_climate_clusters(_raw(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def station_observation_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_observation_gaps(_raw(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def nearest_stations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nearest_stations(read_table(spark, tables_dir, "stations"))
