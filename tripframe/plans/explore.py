"""Exploration analyses over metro-clean trips: demand and fare by time and category, distribution
tables behind the usual charts, correlations, outliers and top-k lists.

Every analysis is a few aggregation passes with map-side combine; quantiles are exact by sorting
(bounded memory per task) unless the analysis is the approximate variant.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripframe.functions import geo
from tripframe.functions.stats import safe_corr
from tripframe.functions.temporal import is_night, season_label
from tripframe.operators import explore as ex
from tripframe.operators.ranking import approx_quantiles, long_values, quantile_columns, quantiles
from tripframe.plans.common import METRO_CTE_SQL, metro_trips, stack, trips

# ---------------------------------------------------------------------------------------------
# Demand and fare by hour, dimension and category


def hourly_fare_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean and median fare and mean distance per stored pickup hour of metro-clean trips."""
    m = metro_trips(spark, tables_dir).where(F.col("hour").isNotNull())
    main = m.groupBy("hour").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("distance").alias("mean_distance"),
    )
    med = quantiles(m, "fare_amount", [0.5], ["hour"]).select("hour", F.col("value").alias("median_fare"))
    return main.join(med, "hour", "left").select("hour", "trips", "mean_fare", "median_fare", "mean_distance")


HOURLY_FARE_DEMAND_SQL = f"""
WITH {METRO_CTE_SQL}
SELECT hour, count(*)::BIGINT AS trips, avg(fare_amount) AS mean_fare,
       quantile_cont(fare_amount, 0.5) AS median_fare, avg(distance) AS mean_distance
FROM metro WHERE hour IS NOT NULL GROUP BY hour
"""

DEMAND_DIMENSIONS = ["hour", "weekday", "month", "year", "passenger_count"]


def demand_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and share per value of each calendar dimension and passenger count (one scan)."""
    m = metro_trips(spark, tables_dir)
    long = stack(m, [(d, F.col(d).cast("int")) for d in DEMAND_DIMENSIONS], "dimension", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("long").alias("trips")
    )
    # At most a few hundred rows per dimension: the share window runs on the aggregated table.
    total = F.sum("trips").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "value", "trips", (F.col("trips") / total).alias("share"))


DEMAND_COUNTS_SQL = f"""
WITH {METRO_CTE_SQL},
long AS (
    SELECT 'hour' AS dimension, hour AS value FROM metro
    UNION ALL SELECT 'weekday', weekday FROM metro
    UNION ALL SELECT 'month', month FROM metro
    UNION ALL SELECT 'year', year FROM metro
    UNION ALL SELECT 'passenger_count', passenger_count FROM metro
),
c AS (SELECT dimension, value::INTEGER AS value, count(*)::BIGINT AS trips FROM long WHERE value IS NOT NULL GROUP BY ALL)
SELECT dimension, value, trips, trips / sum(trips) OVER (PARTITION BY dimension) AS share FROM c
"""


def demand_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekday by hour trip counts in long form: all 168 cells, null where no trip falls."""
    m = metro_trips(spark, tables_dir)
    counts = m.where(F.col("weekday").between(0, 6) & F.col("hour").between(0, 23)).groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("trips")
    )
    grid = spark.range(7).select(
        F.col("id").cast("int").alias("weekday"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    # ``counts`` has at most 168 rows (the filter bounds both keys).
    return grid.join(F.broadcast(counts), ["weekday", "hour"], "left").select("weekday", "hour", "trips")


DEMAND_PIVOT_SQL = f"""
WITH {METRO_CTE_SQL},
c AS (SELECT weekday, hour, count(*)::BIGINT AS trips FROM metro
      WHERE weekday BETWEEN 0 AND 6 AND hour BETWEEN 0 AND 23 GROUP BY ALL),
g AS (SELECT w.range::INTEGER AS weekday, h.range::INTEGER AS hour FROM range(7) w, range(24) h)
SELECT g.weekday, g.hour, c.trips FROM g LEFT JOIN c USING (weekday, hour)
"""

CATEGORY_COLUMNS = ["car_condition", "weather", "traffic_condition"]


def fare_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean and median fare per label, exactly as stored, of each category column."""
    m = metro_trips(spark, tables_dir)
    long = stack(m, [(c, F.col(c)) for c in CATEGORY_COLUMNS], "column_name", "label", "fare_amount")
    long = long.where(F.col("label").isNotNull())
    main = long.groupBy("column_name", "label").agg(
        F.count(F.lit(1)).cast("long").alias("trips"), F.avg("fare_amount").alias("mean_fare")
    )
    med = quantiles(long, "fare_amount", [0.5], ["column_name", "label"]).select(
        "column_name", "label", F.col("value").alias("median_fare")
    )
    return main.join(med, ["column_name", "label"], "left").select("column_name", "label", "trips", "mean_fare", "median_fare")


FARE_BY_CATEGORY_SQL = f"""
WITH {METRO_CTE_SQL},
long AS (
    SELECT 'car_condition' AS column_name, car_condition AS label, fare_amount FROM metro
    UNION ALL SELECT 'weather', weather, fare_amount FROM metro
    UNION ALL SELECT 'traffic_condition', traffic_condition, fare_amount FROM metro
)
SELECT column_name, label, count(*)::BIGINT AS trips, avg(fare_amount) AS mean_fare,
       quantile_cont(fare_amount, 0.5) AS median_fare
FROM long WHERE label IS NOT NULL GROUP BY ALL
"""


def fare_by_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, mean and median fare and mean distance by weekday, year, passengers, season and night."""
    m = metro_trips(spark, tables_dir)
    dims = [
        ("weekday", F.col("weekday").cast("string")),
        ("year", F.col("year").cast("string")),
        ("passenger_count", F.col("passenger_count").cast("string")),
        ("season", season_label(F.col("month"))),
        ("night", is_night(F.col("hour")).cast("string")),
    ]
    arr = F.array(*[F.struct(F.lit(n).alias("dimension"), c.alias("value")) for n, c in dims])
    long = m.select("fare_amount", "distance", F.inline(arr)).where(F.col("value").isNotNull())
    main = long.groupBy("dimension", "value").agg(
        F.count(F.lit(1)).cast("long").alias("trips"),
        F.avg("fare_amount").alias("mean_fare"),
        F.avg("distance").alias("mean_distance"),
    )
    return _fare_by_dimension_join(main, long)


def _fare_by_dimension_join(main: DataFrame, long: DataFrame) -> DataFrame:
    med = quantiles(long.withColumnRenamed("value", "dim_value"), "fare_amount", [0.5], ["dimension", "dim_value"])
    med = med.select("dimension", F.col("dim_value").alias("value"), F.col("value").alias("median_fare"))
    return main.join(med, ["dimension", "value"], "left").select(
        "dimension", "value", "trips", "mean_fare", "median_fare", "mean_distance"
    )


FARE_BY_DIMENSION_SQL = f"""
WITH {METRO_CTE_SQL},
long AS (
    SELECT 'weekday' AS dimension, weekday::VARCHAR AS value, fare_amount, distance FROM metro
    UNION ALL SELECT 'year', year::VARCHAR, fare_amount, distance FROM metro
    UNION ALL SELECT 'passenger_count', passenger_count::VARCHAR, fare_amount, distance FROM metro
    UNION ALL SELECT 'season', CASE WHEN month IS NULL THEN NULL WHEN month IN (12, 1, 2) THEN 'Winter'
        WHEN month IN (3, 4, 5) THEN 'Spring' WHEN month IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END,
        fare_amount, distance FROM metro
    UNION ALL SELECT 'night', CASE WHEN hour IS NULL THEN NULL WHEN hour IN (22, 23, 0, 1, 2, 3, 4, 5) THEN '1'
        ELSE '0' END, fare_amount, distance FROM metro
)
SELECT dimension, value, count(*)::BIGINT AS trips, avg(fare_amount) AS mean_fare,
       quantile_cont(fare_amount, 0.5) AS median_fare, avg(distance) AS mean_distance
FROM long WHERE value IS NOT NULL GROUP BY ALL
"""


def peak_and_trough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Busiest and quietest hour, and the hours of highest and lowest mean fare (smaller hour wins ties)."""
    m = metro_trips(spark, tables_dir).where(F.col("hour").isNotNull())
    groups = m.groupBy("hour").agg(
        F.count(F.lit(1)).cast("double").alias("trips"), F.avg("fare_amount").alias("mean_fare")
    )
    return ex.peak_and_trough(groups, "hour", ["trips", "mean_fare"]).select(
        "measure", "which", F.col("hour").cast("int").alias("hour"), F.col("value").cast("double").alias("value")
    )


PEAK_AND_TROUGH_SQL = f"""
WITH {METRO_CTE_SQL},
g AS (SELECT hour, count(*)::DOUBLE AS trips, avg(fare_amount) AS mean_fare FROM metro WHERE hour IS NOT NULL GROUP BY hour)
SELECT 'trips' AS measure, 'peak' AS which, arg_min(hour, (-trips, hour)) AS hour, max(trips) AS value FROM g
UNION ALL SELECT 'trips', 'trough', arg_min(hour, (trips, hour)), min(trips) FROM g
UNION ALL SELECT 'mean_fare', 'peak', arg_min(hour, (-mean_fare, hour)), max(mean_fare) FROM g
UNION ALL SELECT 'mean_fare', 'trough', arg_min(hour, (mean_fare, hour)), min(mean_fare) FROM g
"""


def approx_hourly_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trip count and a sketch median fare per stored hour, in one aggregation pass."""
    m = metro_trips(spark, tables_dir).where(F.col("hour").isNotNull())
    q = approx_quantiles(m, "fare_amount", [0.5], ["hour"], relative_error=1e-4)
    return q.select("hour", F.col("n").cast("long").alias("trips"), F.col("value").alias("median_fare"))


# ---------------------------------------------------------------------------------------------
# Distributions


def value_histograms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal-width histograms: fare in 100 bins on [0, 80], distance in 120 bins on [0, 25]."""
    m = metro_trips(spark, tables_dir)
    return ex.histograms(m, [("fare_amount", 100, 0.0, 80.0), ("distance", 120, 0.0, 25.0)])


def _histogram_sql(col: str, bins: int, lo: float, hi: float) -> str:
    return f"""
    SELECT '{col}' AS measure, b.range::INTEGER AS bin,
           {lo} + b.range * (({hi} - {lo}) / {bins}) AS bin_lo, {lo} + (b.range + 1) * (({hi} - {lo}) / {bins}) AS bin_hi,
           coalesce(c.rows, 0)::BIGINT AS rows
    FROM range({bins}) b LEFT JOIN (
        SELECT CASE WHEN {col} = {hi} THEN {bins - 1}
                    ELSE floor(({col} - {lo}) / ({hi} - {lo}) * {bins})::BIGINT END AS bin, count(*) AS rows
        FROM metro WHERE {col} >= {lo} AND {col} <= {hi} GROUP BY 1
    ) c ON c.bin = b.range"""


VALUE_HISTOGRAMS_SQL = f"""
WITH {METRO_CTE_SQL}
{_histogram_sql("fare_amount", 100, 0.0, 80.0)}
UNION ALL
{_histogram_sql("distance", 120, 0.0, 25.0)}
"""


def box_stats_by_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier count of fare per traffic level."""
    m = metro_trips(spark, tables_dir)
    return ex.box_stats(m, "fare_amount", "traffic_condition")


BOX_STATS_BY_TRAFFIC_SQL = f"""
WITH {METRO_CTE_SQL},
q AS (SELECT traffic_condition, count(*)::BIGINT AS trips, quantile_cont(fare_amount, 0.25) AS q1,
             quantile_cont(fare_amount, 0.5) AS median, quantile_cont(fare_amount, 0.75) AS q3
      FROM metro WHERE traffic_condition IS NOT NULL GROUP BY 1)
SELECT q.traffic_condition, q.trips, q.q1, q.median, q.q3, q.q3 - q.q1 AS iqr,
       min(m.fare_amount) FILTER (WHERE m.fare_amount >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(m.fare_amount) FILTER (WHERE m.fare_amount <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE m.fare_amount < q.q1 - 1.5 * (q.q3 - q.q1) OR m.fare_amount > q.q3 + 1.5 * (q.q3 - q.q1))::BIGINT AS outliers
FROM q JOIN metro m USING (traffic_condition)
GROUP BY q.traffic_condition, q.trips, q.q1, q.median, q.q3
"""


def fare_density_by_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of fare per traffic level at x = 0, 1, ..., 80."""
    m = metro_trips(spark, tables_dir)
    out = ex.density_curve(m, "fare_amount", "traffic_condition", [float(x) for x in range(81)])
    return out.select("traffic_condition", "x", "bandwidth", "density")


FARE_DENSITY_BY_TRAFFIC_SQL = f"""
WITH {METRO_CTE_SQL},
g AS (SELECT traffic_condition, count(*) AS n, stddev_samp(fare_amount) AS s,
             quantile_cont(fare_amount, 0.75) - quantile_cont(fare_amount, 0.25) AS iqr
      FROM metro WHERE traffic_condition IS NOT NULL GROUP BY 1),
b AS (SELECT traffic_condition,
             CASE WHEN 0.9 * least(s, iqr / 1.34) * pow(n::DOUBLE, -0.2) > 0
                  THEN 0.9 * least(s, iqr / 1.34) * pow(n::DOUBLE, -0.2) ELSE s * pow(n::DOUBLE, -0.2) END AS h
      FROM g)
SELECT b.traffic_condition, x.range::DOUBLE AS x, b.h AS bandwidth,
       avg(exp(-((x.range - m.fare_amount) / b.h) * ((x.range - m.fare_amount) / b.h) / 2) / (b.h * sqrt(2 * pi()))) AS density
FROM b JOIN metro m USING (traffic_condition), range(81) x
GROUP BY b.traffic_condition, x.range, b.h
"""

FARE_PER_KM_EDGES = [0.0, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 100.0]


def fare_per_km_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median fare per km in right-closed distance bins (0, 0.5], (0.5, 1], ..., (32, 100]."""
    m = metro_trips(spark, tables_dir)
    lo, hi = ex.right_closed_bins(F.col("distance"), FARE_PER_KM_EDGES)
    binned = m.select(lo.alias("bin_lo"), hi.alias("bin_hi"), (F.col("fare_amount") / F.col("distance")).alias("fpk"))
    binned = binned.where(F.col("bin_lo").isNotNull())
    counts = binned.groupBy("bin_lo", "bin_hi").agg(F.count(F.lit(1)).cast("long").alias("trips"))
    med = quantiles(binned, "fpk", [0.5], ["bin_lo"]).select("bin_lo", F.col("value").alias("median_fare_per_km"))
    return counts.join(med, "bin_lo", "left").select("bin_lo", "bin_hi", "trips", "median_fare_per_km")


FARE_PER_KM_BINS_SQL = f"""
WITH {METRO_CTE_SQL},
e AS (SELECT unnest([0.0, 0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0]) AS lo, unnest([0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 100.0]) AS hi)
SELECT e.lo::DOUBLE AS bin_lo, e.hi::DOUBLE AS bin_hi, count(*)::BIGINT AS trips,
       quantile_cont(m.fare_amount / m.distance, 0.5) AS median_fare_per_km
FROM metro m JOIN e ON m.distance > e.lo AND m.distance <= e.hi
GROUP BY e.lo, e.hi
"""


def segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, share and mean fare of overlapping segments (airport pickups, long, short) and all trips."""
    m = metro_trips(spark, tables_dir)
    airports = [geo.LANDMARKS_FITTED[a] for a in geo.AIRPORTS]
    seg = {
        "all": F.lit(True),
        "airport_pickup": geo.near_any(F.col("pickup_latitude"), F.col("pickup_longitude"), airports, 2.0),
        "long_trip": F.col("distance") > 20,
        "short_trip": F.col("distance") < 1,
    }
    aggs = []
    for i, (name, cond) in enumerate(seg.items()):
        c = F.coalesce(cond, F.lit(False))
        aggs += [F.count_if(c).alias(f"n{i}"), F.avg(F.when(c, F.col("fare_amount"))).alias(f"f{i}")]
    row = m.agg(*aggs)
    arr = F.array(
        *[
            F.struct(
                F.lit(name).alias("segment"),
                F.col(f"n{i}").cast("long").alias("trips"),
                F.try_divide(F.col(f"n{i}").cast("double"), F.col("n0").cast("double")).alias("share"),
                F.col(f"f{i}").alias("mean_fare"),
            )
            for i, name in enumerate(seg)
        ]
    )
    return row.select(F.inline(arr))


def _near_sql(lat: str, lon: str, point: tuple[float, float], km: float) -> str:
    plat, plon = (math.radians(point[0]), math.radians(point[1]))
    a = (
        f"(pow(sin(({plat} - {lat}) / 2), 2) + cos({lat}) * cos({plat}) * pow(sin(({plon} - {lon}) / 2), 2))"
    )
    return f"(2 * 6371.0 * asin(sqrt(least(greatest({a}, 0), 1))) < {km})"


SEGMENT_SUMMARY_SQL = f"""
WITH {METRO_CTE_SQL},
s AS (
    SELECT count(*) AS n0, avg(fare_amount) AS f0,
           count(*) FILTER (WHERE {" OR ".join(_near_sql("pickup_latitude", "pickup_longitude", geo.LANDMARKS_FITTED[a], 2.0) for a in geo.AIRPORTS)}) AS n1,
           avg(fare_amount) FILTER (WHERE {" OR ".join(_near_sql("pickup_latitude", "pickup_longitude", geo.LANDMARKS_FITTED[a], 2.0) for a in geo.AIRPORTS)}) AS f1,
           count(*) FILTER (WHERE distance > 20) AS n2, avg(fare_amount) FILTER (WHERE distance > 20) AS f2,
           count(*) FILTER (WHERE distance < 1) AS n3, avg(fare_amount) FILTER (WHERE distance < 1) AS f3
    FROM metro
)
SELECT 'all' AS segment, n0::BIGINT AS trips, n0 / n0 AS share, f0 AS mean_fare FROM s
UNION ALL SELECT 'airport_pickup', n1::BIGINT, n1 / n0, f1 FROM s
UNION ALL SELECT 'long_trip', n2::BIGINT, n2 / n0, f2 FROM s
UNION ALL SELECT 'short_trip', n3::BIGINT, n3 / n0, f3 FROM s
"""


def pickup_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean fare per 0.01-degree pickup grid cell, over every metro-clean trip."""
    m = metro_trips(spark, tables_dir)
    return ex.grid_density(m, F.degrees("pickup_latitude"), F.degrees("pickup_longitude"), 0.01)


PICKUP_DENSITY_SQL = f"""
WITH {METRO_CTE_SQL}
SELECT floor(degrees(pickup_latitude) / 0.01)::INTEGER AS cell_lat, floor(degrees(pickup_longitude) / 0.01)::INTEGER AS cell_lon,
       count(*)::BIGINT AS trips, avg(fare_amount) AS mean_fare
FROM metro GROUP BY 1, 2
"""



def route_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, median fare and commonest fare from each 0.01-degree pickup cell to each dropoff cell.

    A busy route whose commonest fare makes up nearly all trips has a flat rate. Equal fares of a
    route are counted first, so a busy route is small before its median is taken.
    """
    cell = lambda end, axis: F.floor(F.degrees(f"{end}_{axis}") / 0.01).cast("int")
    route = {f"{end}_cell_{short}": cell(end, axis) for end in ("pickup", "dropoff") for short, axis in (("lat", "latitude"), ("lon", "longitude"))}
    fares = metro_trips(spark, tables_dir).select(*[c.alias(n) for n, c in route.items()], "fare_amount")
    counted = fares.groupBy(*route, "fare_amount").agg(F.count(F.lit(1)).alias("n"))
    common = F.struct("n", -F.col("fare_amount"))
    return counted.groupBy(*route).agg(
        F.sum("n").alias("trips"),
        F.percentile("fare_amount", F.lit(0.5), F.col("n")).alias("median_fare"),
        F.max_by("fare_amount", common).alias("common_fare"),
        (F.max("n") / F.sum("n")).alias("common_share"),
    )


ROUTE_FARES_SQL = f"""
WITH {METRO_CTE_SQL},
r AS (SELECT floor(degrees(pickup_latitude) / 0.01)::INTEGER AS pickup_cell_lat, floor(degrees(pickup_longitude) / 0.01)::INTEGER AS pickup_cell_lon,
             floor(degrees(dropoff_latitude) / 0.01)::INTEGER AS dropoff_cell_lat, floor(degrees(dropoff_longitude) / 0.01)::INTEGER AS dropoff_cell_lon,
             fare_amount FROM metro),
n AS (SELECT * EXCLUDE (fare_amount), fare_amount, count(*) AS n FROM r GROUP BY ALL),
c AS (SELECT * EXCLUDE (fare_amount, n), fare_amount AS common_fare, n FROM n
      QUALIFY row_number() OVER (PARTITION BY pickup_cell_lat, pickup_cell_lon, dropoff_cell_lat, dropoff_cell_lon ORDER BY n DESC, fare_amount) = 1),
m AS (SELECT * EXCLUDE (fare_amount), count(*)::BIGINT AS trips, median(fare_amount) AS median_fare FROM r GROUP BY ALL)
SELECT m.*, common_fare, n / trips AS common_share
FROM m JOIN c USING (pickup_cell_lat, pickup_cell_lon, dropoff_cell_lat, dropoff_cell_lon)
"""

# ---------------------------------------------------------------------------------------------
# Correlation

CORRELATION_COLUMNS = [
    "fare_amount", "distance", "passenger_count", "hour", "weekday", "month", "year",
    "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist", "bearing",
]


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r and pairwise-complete n for every pair of numeric trip columns, in one aggregate."""
    return ex.correlation_pairs(metro_trips(spark, tables_dir), CORRELATION_COLUMNS).select("column_a", "column_b", "n", "r")


def corr_sql(a: str, b: str) -> str:
    """DuckDB Pearson r that is null (not NaN) for a constant column."""
    return (
        f"CASE WHEN regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END"
    )


CORRELATION_MATRIX_SQL = f"WITH {METRO_CTE_SQL}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, regr_count({b}, {a})::BIGINT AS n, {corr_sql(a, b)} AS r FROM metro"
    for i, a in enumerate(CORRELATION_COLUMNS)
    for b in CORRELATION_COLUMNS[i + 1 :]
)

TARGET_CORRELATION_COLUMNS = [
    "distance", "passenger_count", "hour", "weekday", "month", "year",
    "jfk_dist", "ewr_dist", "lga_dist", "sol_dist", "nyc_dist", "bearing",
]


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric columns ranked by |r| with fare."""
    out = ex.target_correlation(metro_trips(spark, tables_dir), "fare_amount", TARGET_CORRELATION_COLUMNS)
    return out.select("column_name", "r", "abs_r", "rank")


TARGET_CORRELATION_SQL = f"WITH {METRO_CTE_SQL},\nr AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {corr_sql(c, 'fare_amount')} AS r FROM metro" for c in TARGET_CORRELATION_COLUMNS
) + """)
SELECT column_name, r, abs(r) AS abs_r,
       (row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_name))::INTEGER AS rank
FROM r
"""


def spearman_distance_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spearman rho of distance and fare: Pearson r of average ranks, ties sharing their mean rank."""
    m = metro_trips(spark, tables_dir).select("row_id", "distance", "fare_amount")
    m = m.where(F.col("distance").isNotNull() & F.col("fare_amount").isNotNull())
    ranked = ex.with_average_rank(m, "distance", "_rd")
    ranked = ex.with_average_rank(ranked, "fare_amount", "_rf")
    return ranked.agg(F.count(F.lit(1)).cast("long").alias("n"), safe_corr("_rd", "_rf").alias("rho"))


SPEARMAN_DISTANCE_FARE_SQL = f"""
WITH {METRO_CTE_SQL},
r AS (SELECT rank() OVER (ORDER BY distance) + (count(*) OVER (PARTITION BY distance) - 1) / 2.0 AS rd,
             rank() OVER (ORDER BY fare_amount) + (count(*) OVER (PARTITION BY fare_amount) - 1) / 2.0 AS rf
      FROM metro WHERE distance IS NOT NULL AND fare_amount IS NOT NULL)
SELECT count(*)::BIGINT AS n, {corr_sql("rd", "rf")} AS rho FROM r
"""


def trend_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of fare on distance at 200 evenly spaced distances from min to max."""
    return ex.trend_line(metro_trips(spark, tables_dir), "distance", "fare_amount", 200)


TREND_LINE_SQL = f"""
WITH {METRO_CTE_SQL},
f AS (SELECT regr_slope(fare_amount, distance) AS slope, regr_intercept(fare_amount, distance) AS intercept,
             min(distance) FILTER (WHERE fare_amount IS NOT NULL) AS lo, max(distance) FILTER (WHERE fare_amount IS NOT NULL) AS hi FROM metro)
SELECT p.range::INTEGER AS point, lo + p.range * (hi - lo) / 199.0 AS x,
       intercept + slope * (lo + p.range * (hi - lo) / 199.0) AS y, slope, intercept
FROM f, range(200) p
"""

# ---------------------------------------------------------------------------------------------
# Outliers, quantiles and skew


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1.5-IQR fences of fare and distance and the count and share strictly outside them."""
    return ex.iqr_outliers(metro_trips(spark, tables_dir), ["fare_amount", "distance"])


IQR_OUTLIERS_SQL = f"WITH {METRO_CTE_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM metro WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers,
       (SELECT count(*) FROM metro WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) / n AS share
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3, count({c}) AS n FROM metro)"""
    for c in ["fare_amount", "distance"]
)


def zscore_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of fares and distances more than 3 sample standard deviations from the mean."""
    return ex.zscore_outliers(metro_trips(spark, tables_dir), ["fare_amount", "distance"])


ZSCORE_OUTLIERS_SQL = f"WITH {METRO_CTE_SQL}\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, n, mean, std,
       (SELECT count(*) FROM metro WHERE abs({c} - mean) / std > 3)::BIGINT AS outliers,
       (SELECT count(*) FROM metro WHERE abs({c} - mean) / std > 3) / n AS share
FROM (SELECT count({c})::BIGINT AS n, avg({c}) AS mean, stddev_samp({c}) AS std FROM metro)"""
    for c in ["fare_amount", "distance"]
)


def quantile_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose pickup latitude or longitude (degrees) lies strictly outside its 1st-99th percentiles."""
    m = metro_trips(spark, tables_dir).select(
        "row_id",
        F.degrees("pickup_latitude").alias("pickup_latitude"),
        F.degrees("pickup_longitude").alias("pickup_longitude"),
    )
    long = long_values(m, ["pickup_latitude", "pickup_longitude"])
    bounds = quantile_columns(long, "value", {"lo": 0.01, "hi": 0.99}, ["column_name"]).collect()
    b = {r["column_name"]: (r["lo"], r["hi"]) for r in bounds}
    if not b:
        return m.limit(0)
    lat_lo, lat_hi = b["pickup_latitude"]
    lon_lo, lon_hi = b["pickup_longitude"]
    cond = (
        (F.col("pickup_latitude") < lat_lo)
        | (F.col("pickup_latitude") > lat_hi)
        | (F.col("pickup_longitude") < lon_lo)
        | (F.col("pickup_longitude") > lon_hi)
    )
    return m.where(cond)


QUANTILE_OUTLIERS_SQL = f"""
WITH {METRO_CTE_SQL},
d AS (SELECT row_id, degrees(pickup_latitude) AS pickup_latitude, degrees(pickup_longitude) AS pickup_longitude FROM metro),
b AS (SELECT quantile_cont(pickup_latitude, 0.01) AS a_lo, quantile_cont(pickup_latitude, 0.99) AS a_hi,
             quantile_cont(pickup_longitude, 0.01) AS o_lo, quantile_cont(pickup_longitude, 0.99) AS o_hi FROM d)
SELECT row_id, pickup_latitude, pickup_longitude FROM d, b
WHERE pickup_latitude < a_lo OR pickup_latitude > a_hi OR pickup_longitude < o_lo OR pickup_longitude > o_hi
"""

QUANTILE_PROBS = [0.001, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 0.999]


def fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact interpolated quantiles of fare and distance over every trip line, far tails included."""
    long = long_values(trips(spark, tables_dir), ["fare_amount", "distance"])
    return quantiles(long, "value", QUANTILE_PROBS, ["column_name"]).select("column_name", "prob", "value")


FARE_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, unnest({QUANTILE_PROBS}) AS prob, unnest(quantile_cont({c}, {QUANTILE_PROBS})) AS value "
    f"FROM trip_records WHERE NOT ({c}::VARCHAR LIKE '%nan')"
    for c in ["fare_amount", "distance"]
)


def approx_fare_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch quantiles of fare and distance (rank error within 0.0001 n), one aggregation pass."""
    long = long_values(trips(spark, tables_dir), ["fare_amount", "distance"])
    return approx_quantiles(long, "value", QUANTILE_PROBS, ["column_name"], relative_error=1e-4).select(
        "column_name", "prob", "value"
    )


def fare_skewness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Biased and sample-adjusted skew of fare and distance, raw and after log1p."""
    return ex.skewness_table(metro_trips(spark, tables_dir), ["fare_amount", "distance"], ("raw", "log1p"))


def _skew_sql(c: str, t: str, x: str) -> str:
    return f"""SELECT '{c}' AS column_name, '{t}' AS transform, count({x})::BIGINT AS n,
       CASE WHEN count({x}) >= 3 AND var_pop({x}) > 0 THEN
            (avg(pow({x}, 3)) - 3 * avg({x}) * avg(pow({x}, 2)) + 2 * pow(avg({x}), 3)) / pow(var_pop({x}), 1.5) END AS biased_skew,
       CASE WHEN count({x}) >= 3 AND var_pop({x}) > 0 THEN skewness({x}) END AS adjusted_skew
FROM metro"""


FARE_SKEWNESS_SQL = f"WITH {METRO_CTE_SQL}\n" + "\nUNION ALL\n".join(
    _skew_sql(c, t, c if t == "raw" else f"ln(1 + {c})") for c in ["fare_amount", "distance"] for t in ["raw", "log1p"]
)

# ---------------------------------------------------------------------------------------------
# Top-k lists


def top_k_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 longest, the 20 shortest and the 30 dearest trips under 1 km (exact repeats count once)."""
    m = metro_trips(spark, tables_dir).select("row_id", "distance", "fare_amount")
    lists = [("longest", m, "distance", True, 20), ("shortest", m, "distance", False, 20), ("dear_short", m.where("distance < 1"), "fare_amount", True, 30)]
    ties = ["row_id", "fare_amount"]
    parts = [ex.top_k_distinct(df, by, k, "row_id", ties, largest).withColumn("list", F.lit(name)) for name, df, by, largest, k in lists]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("list", "rank", "row_id", "distance", "fare_amount")


TOP_K_TRIPS_SQL = f"""
WITH {METRO_CTE_SQL},
d AS (SELECT DISTINCT row_id, distance, fare_amount FROM metro),
l AS (SELECT 'longest' AS list, row_number() OVER (ORDER BY distance DESC, row_id, fare_amount) AS rank, row_id, distance, fare_amount FROM d
      UNION ALL SELECT 'shortest', row_number() OVER (ORDER BY distance, row_id, fare_amount), row_id, distance, fare_amount FROM d
      UNION ALL SELECT 'dear_short', row_number() OVER (ORDER BY fare_amount DESC, row_id, fare_amount), row_id, distance, fare_amount
                FROM d WHERE distance < 1)
SELECT list, rank::INTEGER AS rank, row_id, distance, fare_amount FROM l
WHERE (list = 'dear_short' AND rank <= 30) OR (list <> 'dear_short' AND rank <= 20)
"""


def fare_drift_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored year of metro-clean trips: trips, mean fare, median fare per km and its change
    from the previous year present, to see whether a model trained on earlier years transfers."""
    m = metro_trips(spark, tables_dir).where(F.col("year").isNotNull())
    per_km = m.select("year", "fare_amount", (F.col("fare_amount") / F.col("distance")).alias("fpk"))
    main = per_km.groupBy("year").agg(F.count(F.lit(1)).cast("long").alias("trips"), F.avg("fare_amount").alias("mean_fare"))
    med = quantiles(per_km, "fpk", [0.5], ["year"]).select("year", F.col("value").alias("median_fare_per_km"))
    out = main.join(med, "year", "left")
    # One row per year: the change window runs on the aggregated table.
    prev = F.lag("median_fare_per_km").over(Window.orderBy("year"))
    return out.select("year", "trips", "mean_fare", "median_fare_per_km", (F.col("median_fare_per_km") - prev).alias("change"))


FARE_DRIFT_BY_YEAR_SQL = f"""
WITH {METRO_CTE_SQL},
y AS (SELECT year, count(*)::BIGINT AS trips, avg(fare_amount) AS mean_fare,
             quantile_cont(fare_amount / distance, 0.5) AS median_fare_per_km
      FROM metro WHERE year IS NOT NULL GROUP BY year)
SELECT year, trips, mean_fare, median_fare_per_km,
       median_fare_per_km - lag(median_fare_per_km) OVER (ORDER BY year) AS change
FROM y
"""
