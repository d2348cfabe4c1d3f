"""Public report entry points, each taking a Spark session and a table source.

The source is a lake or a directory of tables, optionally filtered by month: see
`farelake.sources.tables`. These wrappers only select the inputs, and accept the same `limits` and
`options` as the jobs. To use other DataFrames or customize further, call the underlying function.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from farelake.analytics import (
    anonymity,
    demand,
    distributions,
    fleet,
    flows,
    indicators,
    labels,
    revenue,
    seasonality,
    sharing,
    sketches,
    zones,
)
from farelake.audits import deliveries, losses, raw_layer, silver_layer
from farelake.models import anomalies, clusters, duration, fares, forecast, tips
from farelake.operators import cleaning, repairs
from farelake.operators.cleaning import DEFAULT_LIMITS, QualityLimits
from farelake.plans import quarantine, release, star
from farelake.plans.gold import DEFAULT_GOLD_OPTIONS, GoldOptions
from farelake.schema import TRIP_DETAIL_COLUMNS, TRIP_KEY, raw_name
from farelake.sources.scratch import create_scratch_dir
from farelake.sources.tables import TableSource, read_table

HOLDOUT_FROM = date(2016, 3, 1)
FORECAST_FROM = date(2016, 3, 25)


def _read_delivery_tables(spark: SparkSession, tables: TableSource) -> list[DataFrame]:
    return [
        read_table(spark, tables, name) for name in ("trip_files", "trip_file_lines")
    ]


def _read_raw_trips(spark: SparkSession, tables: TableSource) -> DataFrame:
    return read_table(spark, tables, "raw_trips")


def _trips(spark: SparkSession, tables: TableSource) -> DataFrame:
    return cleaning.derive_attributes(read_table(spark, tables, "stored_trips"))


def _compute_trip_totals(spark: SparkSession, tables: TableSource) -> DataFrame:
    return indicators.trip_totals(_trips(spark, tables))


def rows_per_file(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Report which source files are ingested, with their target month and row count."""
    return deliveries.rows_per_file(*_read_delivery_tables(spark, tables))


def csv_schema_drift(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Report drift in column names, positions and types across source files."""
    return deliveries.schema_drift(*_read_delivery_tables(spark, tables))


def malformed_line_quarantine(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Quarantine and return source lines that don't match their file's header."""
    scratch_dir = create_scratch_dir(spark, "malformed-lines")
    return quarantine.quarantine_lines(
        *_read_delivery_tables(spark, tables), scratch_dir
    )


def cast_and_derive_trips(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return all raw rows with canonical column names, cast types and derived attributes."""
    typed_df = cleaning.parse_raw_rows(_read_raw_trips(spark, tables))
    return cleaning.derive_attributes(typed_df).drop(
        "trip_note", "ingestion_timestamp", "ref_month"
    )


def quality_report(
    spark: SparkSession, tables: TableSource, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count the rows read, retained and dropped during cleaning, and the failures per rule."""
    return raw_layer.quality_report(_read_raw_trips(spark, tables), limits)


def rejected_trip_quarantine(
    spark: SparkSession, tables: TableSource, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Quarantine rejected raw rows and return their source file, trip key and failed rules."""
    scratch_dir = create_scratch_dir(spark, "rejected-trips")
    rejected_df = quarantine.quarantine_trips(
        _read_raw_trips(spark, tables), scratch_dir, limits
    )
    return rejected_df.select("source_file", *map(raw_name, TRIP_KEY), "failed_rules")


def rejected_trip_repair(
    spark: SparkSession, tables: TableSource, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Repair and return the rejected rows that have an unambiguous correction."""
    repaired_df = repairs.repair_rejected_rows(_read_raw_trips(spark, tables), limits)
    return repaired_df.select(
        "source_file", *TRIP_KEY, *TRIP_DETAIL_COLUMNS, "repaired_columns"
    )


def quality_rule_overlap(
    spark: SparkSession, tables: TableSource, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Aggregate rejected rows and their revenue by combination of failed rules."""
    return losses.rule_overlap(_read_raw_trips(spark, tables), limits)


def file_yield_report(
    spark: SparkSession, tables: TableSource, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Count invalid, resent, duplicate and retained rows per file."""
    return losses.row_outcomes_by_file(_read_raw_trips(spark, tables), limits)


def duplicate_groups(
    spark: SparkSession, tables: TableSource, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Find groups of duplicate trips and flag those with conflicting values."""
    return raw_layer.duplicate_groups(_read_raw_trips(spark, tables), limits)


def stray_month_report(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Report the pickup months that each raw file actually contains."""
    return raw_layer.pickup_month_offsets(_read_raw_trips(spark, tables))


def raw_column_profile(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Profile each numeric raw column: missing, unparseable and distinct values, and range."""
    return raw_layer.column_profile(_read_raw_trips(spark, tables))


def refund_matching(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Match refunds to the charges they reverse."""
    return raw_layer.match_refunds(_read_raw_trips(spark, tables))


def net_revenue_by_month(
    spark: SparkSession, tables: TableSource, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute monthly revenue before and after excluding refunded trips."""
    return losses.net_revenue(_read_raw_trips(spark, tables), limits)


def layer_reconciliation(
    spark: SparkSession, tables: TableSource, limits: QualityLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Reconcile valid raw trips with stored trips, reporting overlap and mismatches."""
    return raw_layer.reconcile_layers(
        _read_raw_trips(spark, tables), _trips(spark, tables), limits
    )


def fare_total_audit(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Report negative tolls and totals that differ from the sum of their components."""
    return silver_layer.fare_total_audit(_trips(spark, tables))


def near_duplicate_trips(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find near-duplicate trips with slightly different timestamps."""
    return silver_layer.near_duplicates(_trips(spark, tables))


def route_fare_outliers(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find trips whose fare is an outlier for their route."""
    return silver_layer.route_fare_outliers(_trips(spark, tables))


def vendor_feed_gaps(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find gaps of more than three hours in which a vendor reported no trips."""
    return silver_layer.vendor_feed_gaps(_trips(spark, tables))


def month_completeness(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Report each pickup month's ingestion completeness by days since month end."""
    return silver_layer.month_completeness(_trips(spark, tables))


def monthly_distribution_drift(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Measure each month's drift from the rest in hour, payment, passenger count and distance."""
    return silver_layer.distribution_drift(_trips(spark, tables))


def trips_by_hour(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute trip count and average total amount by month and hour of day."""
    return indicators.trips_by_hour(_compute_trip_totals(spark, tables))


def trips_by_weekday(
    spark: SparkSession,
    tables: TableSource,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
) -> DataFrame:
    """Count trips by month and day of week."""
    return indicators.trips_by_weekday(
        _compute_trip_totals(spark, tables), options.weekday_names
    )


def revenue_by_period(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Aggregate revenue, fares, tips and tolls by month."""
    return indicators.revenue_by_period(_compute_trip_totals(spark, tables))


def distance_duration_stats(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute average distance, duration and speed by month."""
    return indicators.distance_duration_stats(_compute_trip_totals(spark, tables))


def demand_by_region(
    spark: SparkSession,
    tables: TableSource,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
) -> DataFrame:
    """Compute trip count and average total amount by month and pickup cell."""
    return indicators.demand_by_region(
        _compute_trip_totals(spark, tables), options.grid_precision
    )


def payment_type_distribution(
    spark: SparkSession,
    tables: TableSource,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
) -> DataFrame:
    """Compute trip count, average tip and revenue by month and payment type."""
    return indicators.payment_type_distribution(
        _compute_trip_totals(spark, tables), options.payment_names
    )


def peak_hours(
    spark: SparkSession,
    tables: TableSource,
    options: GoldOptions = DEFAULT_GOLD_OPTIONS,
) -> DataFrame:
    """Return the busiest hours of the day for each month (five by default)."""
    return indicators.peak_hours(
        _compute_trip_totals(spark, tables), options.peak_hour_count
    )


def map_labels(
    spark: SparkSession, tables: TableSource, locale: str = "en"
) -> DataFrame:
    """Map each trip's payment type, rate code and vendor to localized labels."""
    code_labels_df = read_table(spark, tables, "code_labels")
    labelled_df = labels.with_labels(_trips(spark, tables), code_labels_df, locale)
    return labelled_df.select("trip_id", *labels.LABEL_COLUMNS.values())


def demand_top_cells(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the top 20 (month, pickup cell) pairs by trip count."""
    return demand.top_cells(_trips(spark, tables))


def demand_grid_levels(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Aggregate pickup demand at three grid precisions for a zoomable map."""
    return demand.demand_by_grid_level(_trips(spark, tables))


def peak_hours_by_region(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Return the five busiest hours of the day per pickup cell and month."""
    return demand.peak_hours_by_region(_trips(spark, tables))


def demand_by_zone(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Aggregate monthly pickup demand by named city zone."""
    zones_df = read_table(spark, tables, "city_zones")
    return zones.demand_by_zone(_trips(spark, tables), zones_df)


def district_flows(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Build the monthly origin-destination matrix for city districts."""
    zones_df = read_table(spark, tables, "city_zones")
    return zones.district_flows(_trips(spark, tables), zones_df)


def demand_heatmap(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Build a smoothed street-level heatmap of pickups."""
    return demand.heatmap(_trips(spark, tables))


def hotspot_regions(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Merge high-demand street-level cells into regions of arbitrary shape."""
    return demand.hotspot_regions(_trips(spark, tables))


def weekday_hour_profile(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute average demand and average total amount by day of week and hour."""
    return seasonality.weekday_hour_profile(_trips(spark, tables))


def daily_revenue_trend(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute daily trips and revenue with month-to-date totals and a 7-day moving average."""
    return seasonality.daily_revenue_trend(_trips(spark, tables))


def demand_anomaly_days(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find days with unusually low or high demand for their weekday."""
    return seasonality.anomaly_days(_trips(spark, tables))


def revenue_growth(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth."""
    return revenue.revenue_growth(_trips(spark, tables))


def revenue_cube(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Build a cube of trips, revenue and tips over month, vendor and payment type."""
    return revenue.revenue_cube(_trips(spark, tables))


def tip_rate_by_distance(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute tip rates for card payments by trip distance and hour of day."""
    return revenue.tip_rate_by_distance(_trips(spark, tables))


def trip_percentiles(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute exact monthly median and tail percentiles of distance, total, duration and speed."""
    return distributions.trip_percentiles(_trips(spark, tables))


def congestion_by_region(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compare each pickup cell's hourly median speed with its all-day median."""
    return distributions.congestion_by_region(_trips(spark, tables))


def stratified_trip_sample(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Draw a deterministic, weighted 1% stratified sample that retains rare payment types."""
    return distributions.stratified_sample(_trips(spark, tables))


def concurrent_trips_by_day(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute the peak number of concurrent trips per day."""
    return fleet.concurrent_trips_by_day(_trips(spark, tables))


def busiest_window_by_region(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find the busiest 60-minute window per pickup cell and month."""
    return fleet.busiest_window_by_region(_trips(spark, tables))


def next_pickup_wait(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute the wait time between a dropoff and the next pickup in the same cell."""
    return fleet.next_pickup_wait(_trips(spark, tables))


def shareable_trips(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find trips that could have shared a cab."""
    return sharing.shareable_trips(_trips(spark, tables))


def origin_destination_flows(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Build the monthly origin-destination matrix for grid cells."""
    return flows.origin_destination_flows(_trips(spark, tables))


def region_net_flow(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute net flow (dropoffs minus pickups) by cell and hour of day."""
    return flows.region_net_flow(_trips(spark, tables))


def region_flow_rank(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute the PageRank of each cell in the trip graph."""
    return flows.region_flow_rank(_trips(spark, tables))


def travel_time_from_hub(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute the shortest typical travel time from the busiest cell to every other cell."""
    return flows.travel_time_from_hub(_trips(spark, tables))


def flow_communities(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Detect communities in the trip graph: service areas that most trips stay within."""
    return flows.flow_communities(_trips(spark, tables))


def approx_trip_quantiles(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Estimate the median and tail quantiles of total amount per pickup cell and month."""
    return sketches.ticket_quantiles(_trips(spark, tables))


def approx_distinct_routes(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Estimate the number of distinct street-level routes, by month and overall."""
    scratch_dir = create_scratch_dir(spark, "route-summaries")
    sketches.store_route_summaries(_trips(spark, tables), scratch_dir)
    return sketches.distinct_routes(sketches.read_route_summaries(spark, scratch_dir))


def approx_heavy_routes(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Find heavy hitters: routes that account for a significant share of all trips."""
    return sketches.frequent_routes(_trips(spark, tables))


def pickup_clusters(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Cluster pickup coordinates into 20 regions."""
    return clusters.cluster_pickups(_trips(spark, tables))


def trip_anomaly_scores(spark: SparkSession, tables: TableSource) -> DataFrame:
    """Compute each trip's anomaly score from its distance, time, location and amounts."""
    return anomalies.compute_anomaly_scores(_trips(spark, tables))


def trip_duration_model(
    spark: SparkSession, tables: TableSource, cutoff: date = HOLDOUT_FROM
) -> DataFrame:
    """Return predicted and actual durations for trips on or after the cutoff."""
    return duration.backtest_duration(_trips(spark, tables), cutoff).predictions


def fare_estimate_model(
    spark: SparkSession, tables: TableSource, cutoff: date = HOLDOUT_FROM
) -> DataFrame:
    """Return predicted fare ranges and actual fares for trips on or after the cutoff."""
    return fares.backtest_fares(_trips(spark, tables), cutoff).predictions


def generous_tip_model(
    spark: SparkSession, tables: TableSource, cutoff: date = HOLDOUT_FROM
) -> DataFrame:
    """Predict the probability of a generous tip for card-paid trips on or after the cutoff."""
    return tips.backtest_tips(_trips(spark, tables), cutoff).predictions


def region_demand_forecast(
    spark: SparkSession, tables: TableSource, cutoff: date = FORECAST_FROM
) -> DataFrame:
    """Return forecast and actual daily pickups per cell for the week starting at the cutoff."""
    return forecast.backtest_forecast(_trips(spark, tables), cutoff).predictions


def trip_star_schema(
    spark: SparkSession, tables: TableSource, locale: str = "en"
) -> DataFrame:
    """Build the trip star schema and return trip count and revenue per dimension member."""
    scratch_dir = create_scratch_dir(spark, "star")
    star.write_star(
        _trips(spark, tables),
        read_table(spark, tables, "code_labels"),
        scratch_dir,
        locale,
    )
    return star.compute_member_totals(spark, scratch_dir)


def open_data_release(
    spark: SparkSession, tables: TableSource, min_trips: int = anonymity.MIN_GROUP_TRIPS
) -> DataFrame:
    """Return all trips in publishable form, with times and locations generalized for anonymity."""
    scratch_dir = create_scratch_dir(spark, "release")
    release.write_release(_trips(spark, tables), scratch_dir, min_trips)
    return spark.read.parquet(scratch_dir)
