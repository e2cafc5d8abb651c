"""Annual climate extremes indices and temperature trends from each city's observations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import round2
from skyledger.plans.staging import CITY_DAYS

# Predicates for the standard day-count indices.
DAY_COUNT_CONDITIONS = {
    "frost_days": "temp_min_c < 0",
    "tropical_nights": "temp_min_c > 20",
    "ice_days": "temp_max_c < 0",
    "summer_days": "temp_max_c > 25",
    "heavy_precip_days": "precipitation_mm >= 10",
}
PRECIP_WINDOW_DAYS = 5
VERY_WET_PERCENTILE = 95


def compute_annual_indices(staged: DataFrame) -> DataFrame:
    """Compute climate indices per city and year.

    Includes day counts, longest wet spell, maximum five-day precipitation, wet-day intensity and total
    precipitation on very wet days. Spells and rolling totals use consecutive calendar days within one
    year. A very wet day exceeds the 95th percentile of the city's wet days across all years.
    All steps share one shuffle by city.
    """
    precip = F.col("precipitation_mm")
    is_wet = F.col("is_wet_day")
    day = F.col("date")
    city_window = CITY_DAYS.ordered()
    follows_wet_day = F.lag(F.when(is_wet, day)).over(city_window).eqNullSafe(
        F.date_sub(day, 1)
    ) & (F.dayofyear(day) > 1)
    spell_start = F.max(F.when(is_wet & ~F.col("goes_on"), day)).over(
        CITY_DAYS.so_far()
    )
    has_full_window = (
        F.least(
            CITY_DAYS.rolling("count(precipitation_mm)", PRECIP_WINDOW_DAYS),
            F.dayofyear(day),
        )
        == PRECIP_WINDOW_DAYS
    )
    # A value exceeds the k-th smallest wet-day value if and only if at least k wet days have less precipitation.
    num_drier_wet_days = (
        F.rank().over(city_window.orderBy(F.when(is_wet, precip).asc_nulls_last())) - 1
    )
    is_very_wet = is_wet & (
        100 * num_drier_wet_days
        >= VERY_WET_PERCENTILE * F.count_if(is_wet).over(CITY_DAYS.whole())
    )
    return (
        staged.filter("NOT is_forecast")
        .withColumn("goes_on", follows_wet_day)
        .withColumn(
            "total",
            F.when(
                has_full_window,
                CITY_DAYS.rolling("sum(precipitation_mm)", PRECIP_WINDOW_DAYS),
            ),
        )
        .withColumns(
            {
                "spell": F.when(is_wet, F.datediff(day, spell_start) + 1).otherwise(0),
                "is_very_wet": is_very_wet,
            }
        )
        .groupBy("city", F.year(day).alias("year"))
        .agg(
            F.count("*").alias("observed_days"),
            *[
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in DAY_COUNT_CONDITIONS.items()
            ],
            F.max("spell").cast("long").alias("longest_wet_spell_days"),
            round2(F.max("total")).alias("max_5day_precip_mm"),
            round2(F.avg(F.when(is_wet, precip))).alias("wet_day_intensity_mm"),
            round2(F.sum(F.when(F.col("is_very_wet"), precip).otherwise(0))).alias(
                "very_wet_precip_mm"
            ),
        )
    )


def compute_temperature_trends(staged: DataFrame) -> DataFrame:
    """Compute each city's seasonal Theil-Sen trend: the median slope between the same calendar day of any two years.

    A city has one value per year for each calendar day, so the pairs are generated within one row.
    """
    sorted_readings = F.sort_array(
        F.collect_list(F.struct("date", round2("temp_mean_c").alias("temp")))
    )
    yearly_readings = F.col("years")

    def compute_pairwise_slopes(later: Column, index: Column) -> Column:
        def compute_slope(earlier: Column) -> Column:
            return (later["temp"] - earlier["temp"]) / (
                F.year(later["date"]) - F.year(earlier["date"])
            )

        return F.transform(F.slice(yearly_readings, 1, index), compute_slope)

    return (
        staged.filter("NOT is_forecast AND temp_mean_c IS NOT NULL")
        .repartition("city")
        .groupBy("city", F.month("date"), F.dayofmonth("date"))
        .agg(
            sorted_readings.alias("years"),
            F.min("date").alias("low"),
            F.max("date").alias("high"),
        )
        .select(
            "city",
            "low",
            "high",
            F.explode(
                F.flatten(F.transform(yearly_readings, compute_pairwise_slopes))
            ).alias("slope"),
        )
        .groupBy("city")
        .agg(
            F.min("low").alias("first_date"),
            F.max("high").alias("last_date"),
            F.count("*").alias("pairs"),
            F.count_if(F.col("slope") > 0).alias("rising_pairs"),
            F.count_if(F.col("slope") < 0).alias("falling_pairs"),
            round2(10 * F.median("slope")).alias("trend_c_per_decade"),
        )
    )
