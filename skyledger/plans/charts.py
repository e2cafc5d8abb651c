"""Datasets for the five dashboard charts. Filters select points and never change their values."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.joins import broadcast_if_small, join_skewed, disable_broadcast
from skyledger.operators.ranges import explode_range_days, join_ranges
from skyledger.operators.ranking import top_n_per_group
from skyledger.plans.staging import CITY_DAYS
from skyledger.schemas import DAY_KEY
from skyledger.session import materialize

ROW_LIMIT = 5000


@dataclass(frozen=True)
class Chart:
    """A chart's metric column and the aggregate function that rolls several days up into one point."""

    metric: str
    combine: Callable[[str], Column]


CHARTS = {
    "daily_mean": Chart("temp_mean_c", F.avg),
    "moving_avg": Chart("temp_mean_ma_7d_c", F.avg),
    "rolling_rain": Chart("precip_rolling_7d_mm", F.max),
    "anomaly": Chart("temp_anomaly_c", F.avg),
    "dry_spell": Chart("dry_spell_length_days", F.max),
}


def build_chart_series(
    metrics: DataFrame,
    chart: str,
    cities: Sequence[str] = (),
    start: date | None = None,
    end: date | None = None,
    limit: int = ROW_LIMIT,
) -> DataFrame:
    """Return a chart's first `limit` points in [`start`, `end`) for the given cities (all by default)."""
    if cities:
        metrics = metrics.filter(F.col("city").isin(list(cities)))
    if start:
        metrics = metrics.filter(F.col("date") >= start)
    if end:
        metrics = metrics.filter(F.col("date") < end)
    value = F.col(CHARTS[chart].metric).cast("double")
    return (
        metrics.select("date", "city", value.alias("value"))
        .orderBy("date", "city")
        .limit(limit)
    )


def build_weekly_series(metrics: DataFrame) -> DataFrame:
    """Aggregate all five chart metrics by city and week. Weeks start on Monday."""
    return metrics.groupBy("city", F.trunc("date", "week").alias("week_start")).agg(
        F.count("*").alias("days"),
        *[chart.combine(chart.metric).alias(name) for name, chart in CHARTS.items()],
    )


def serve_requests(
    requests: DataFrame, metrics: DataFrame, limit: int = ROW_LIMIT
) -> DataFrame:
    """Return the first `limit` points, by date and then city, for each chart request in a batch."""
    return get_chart_points(
        resolve_request_ranges(requests, CITY_DAYS.spans(metrics), limit), metrics
    )


def resolve_request_ranges(
    requests: DataFrame, spans: DataFrame, limit: int = ROW_LIMIT
) -> DataFrame:
    """Return the cities and date ranges that make up each request's first `limit` points.

    A city has metrics for every day of its span, so the ranges are derived from `spans` alone. This
    avoids joining requests against the full metrics table.
    """
    spans = materialize(spans, "city-spans")
    requests = requests.filter(F.col("chart").isin(list(CHARTS)))
    has_city_filter = F.coalesce(F.array_size("cities") > 0, F.lit(False))
    ranges = _resolve_named_city_ranges(
        requests.filter(has_city_filter), spans, limit
    ).unionByName(
        _resolve_all_city_ranges(requests.filter(~has_city_filter), spans, limit)
    )
    return materialize(ranges, "chart-ranges")


def get_chart_points(ranges: DataFrame, metrics: DataFrame) -> DataFrame:
    """Look up daily values for the ranges from `resolve_request_ranges`. `metrics` need only cover their cities."""
    points = explode_range_days(ranges).select("request_id", "chart", *DAY_KEY)
    value = F.coalesce(
        *[
            F.when(F.col("chart") == name, F.col(chart.metric))
            for name, chart in CHARTS.items()
        ]
    )
    return metrics.join(disable_broadcast(points), list(DAY_KEY)).select(
        "request_id", "chart", "date", "city", value.cast("double").alias("value")
    )


def _resolve_named_city_ranges(
    requests: DataFrame, spans: DataFrame, limit: int
) -> DataFrame:
    ranges = (
        join_skewed(
            requests.withColumn("city", F.explode(F.array_distinct("cities"))),
            spans,
            ["city"],
        )
        .select(
            "request_id",
            "chart",
            "city",
            F.greatest("first_date", "start_date").alias("first_date"),
            F.least("last_date", F.date_sub("end_date", 1)).alias("last_date"),
        )
        .filter(F.col("first_date") <= F.col("last_date"))
    )
    # Rank cities by name on the cutoff date. Those that exceed the row limit end one day earlier.
    cutoff_date = F.col("full_on")
    cities_on_cutoff = F.count_if(
        cutoff_date.between(F.col("first_date"), F.col("last_date"))
    )
    exceeds_limit = cities_on_cutoff.over(
        Window.partitionBy("request_id").orderBy("city")
    ) > F.col("places_left")
    truncated = ranges.join(_find_cutoff_dates(ranges, limit), "request_id").withColumn(
        "last_date",
        F.least("last_date", F.date_sub(cutoff_date, exceeds_limit.cast("int"))),
    )
    return truncated.select(*ranges.columns)


def _find_cutoff_dates(ranges: DataFrame, limit: int) -> DataFrame:
    """Return the date each request reaches its limit (`full_on`) and the rows allowed that day (`places_left`).

    Both are null if the limit is never reached. Between consecutive range boundaries, the point count
    grows each day by the number of open ranges.
    """
    start_event = F.struct(
        F.unix_date("first_date").alias("day"), F.lit(1).alias("change")
    )
    end_event = F.struct(
        (F.unix_date("last_date") + 1).alias("day"), F.lit(-1).alias("change")
    )
    window = Window.partitionBy("request_id").orderBy("day")
    day = F.col("day")
    open_ranges = F.sum("change").over(window)
    last_point_offset = limit - F.col("points_before") - 1
    cutoff_date = F.date_from_unix_date(
        (day + F.floor(F.try_divide(last_point_offset, "open_ranges"))).cast("int")
    )
    remaining_rows = F.try_mod(last_point_offset, "open_ranges") + 1
    return (
        ranges.select("request_id", F.inline(F.array(start_event, end_event)))
        .groupBy("request_id", "day")
        .agg(F.sum("change").alias("change"))
        .withColumns(
            {
                "open_ranges": open_ranges,
                "points_before": open_ranges * day
                - F.sum(F.col("change") * day).over(window),
            }
        )
        .filter(F.col("points_before") < limit)
        .groupBy("request_id")
        .agg(
            F.max_by(cutoff_date, "day").alias("full_on"),
            F.max_by(remaining_rows, "day").alias("places_left"),
        )
    )


def _resolve_all_city_ranges(
    requests: DataFrame, spans: DataFrame, limit: int
) -> DataFrame:
    """Resolve requests with no city filter, accumulating daily city counts to find their (date, position) slots."""
    distinct_spans = spans.groupBy("first_date", "last_date").count()
    cities_per_date = (
        explode_range_days(distinct_spans)
        .groupBy("date")
        .agg(F.sum("count").alias("count"))
    )
    calendar = cities_per_date.agg(
        F.sort_array(F.collect_list(F.struct("date", "count")))
    )

    def is_in_range(day: Column) -> Column:
        start = F.col("start_date")
        end = F.col("end_date")
        return (start.isNull() | (day["date"] >= start)) & (
            end.isNull() | (day["date"] < end)
        )

    def accumulate_day(acc: Column, day: Column) -> Column:
        updated = F.struct(
            (acc["days"] + 1).alias("days"),
            (acc["points"] + day["count"]).alias("points"),
        )
        return F.when(acc["points"] < limit, updated).otherwise(acc)

    initial_counts = F.struct(
        F.lit(0).alias("days"), F.lit(0).cast("long").alias("points")
    )
    is_last_day = F.col("index") == F.col("taken.days") - 1
    excess = F.when(
        is_last_day, F.greatest(F.col("taken.points") - limit, F.lit(0))
    ).otherwise(0)
    request_days = (
        requests.withColumn("calendar", calendar.scalar())
        .withColumn("calendar", F.filter("calendar", is_in_range))
        .withColumn("taken", F.aggregate("calendar", initial_counts, accumulate_day))
        .select(
            "*",
            F.posexplode(F.slice("calendar", 1, F.col("taken.days"))).alias(
                "index", "day"
            ),
        )
        .select(
            "request_id",
            "chart",
            "day.date",
            (F.col("day.count") - excess).cast("int").alias("cities"),
        )
    )
    request_days = materialize(request_days, "chart-days")
    city_days = join_ranges(
        broadcast_if_small(request_days.select("date").distinct()), spans, keys=[]
    ).select(*DAY_KEY)
    slots = request_days.withColumn(
        "position", F.explode(F.sequence(F.lit(1), "cities"))
    )
    ranked_cities = top_n_per_group(
        city_days, ["date"], ["city"], limit, largest_group=spans.count()
    )
    return slots.join(disable_broadcast(ranked_cities), ["date", "position"]).select(
        "request_id",
        "chart",
        "city",
        F.col("date").alias("first_date"),
        F.col("date").alias("last_date"),
    )
