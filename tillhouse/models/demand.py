"""Four-week forecast of daily point-of-sale units per store."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.functions.times import utc_date
from tillhouse.plans.model import open_tables
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.scratch import materialize

HORIZON_DAYS = 28
YEAR_DAYS = 364
RECENT_DAYS = 56

# Units sold at which observed data and the prior get equal weight. A store's recent level shrinks toward its usual
# share of the chain; the chain's recent level and weekly seasonality shrink toward a flat year.
STORE_PRIOR_WEIGHT = 1500
CHAIN_PRIOR_WEIGHT = 500


def daily_units(transactions: DataFrame) -> DataFrame:
    """Return total `units` per store and `sales_date`. Days without sales have no row."""
    valid_df = transactions.dropna(subset=["store_id", "order_date"])
    return valid_df.groupBy("store_id", utc_date("order_date").alias("sales_date")).agg(
        F.sum("quantity").alias("units")
    )


def forecast(daily_df: DataFrame, start_date: date) -> DataFrame:
    """Forecast four weeks from `start_date` using only the prior 52 weeks, for stores with sales in that period.

    The forecast is the store's level times the chain's weekday factor. The level is the store's daily mean over the
    year (`baseline_units`), adjusted by the chain's recent trend and by the store's own, which gains weight with sales
    volume. Both periods span whole weeks, so weekly seasonality doesn't bias the level.
    """
    age_days = F.datediff(F.lit(start_date), "sales_date")
    history_df = daily_df.filter(age_days.between(1, YEAR_DAYS))
    agg_exprs = F.sum("units").alias("units"), total(
        F.when(age_days <= RECENT_DAYS, F.col("units"))
    ).alias("recent_units")

    weekday_totals = (
        history_df.groupBy(F.weekday("sales_date").alias("weekday"))
        .agg(*agg_exprs)
        .collect()
    )
    units_by_weekday = {row.weekday: row.units for row in weekday_totals}
    chain_units = sum(units_by_weekday.values())
    trend = _smoothed_ratio(
        sum(row.recent_units for row in weekday_totals),
        chain_units * RECENT_DAYS / YEAR_DAYS,
    )
    seasonality = F.array(
        *(
            F.lit(_smoothed_ratio(7 * units_by_weekday.get(weekday, 0), chain_units))
            for weekday in range(7)
        )
    )

    baseline = F.col("units") / YEAR_DAYS
    expected = baseline * trend
    observed = F.col("recent_units") / RECENT_DAYS
    sample_size = F.greatest(expected, observed) * RECENT_DAYS
    level = expected + (observed - expected) * sample_size / (
        sample_size + STORE_PRIOR_WEIGHT
    )
    forecast_dates = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=HORIZON_DAYS - 1))
    )
    return (
        history_df.groupBy("store_id")
        .agg(*agg_exprs)
        .withColumn("sales_date", F.explode(forecast_dates))
        .select(
            "store_id",
            "sales_date",
            baseline.alias("baseline_units"),
            (level * seasonality[F.weekday("sales_date")]).alias("forecast_units"),
        )
    )


def backtest(transactions: DataFrame) -> DataFrame:
    """Forecast the last four weeks of sales from earlier data and return the forecasts alongside actuals."""
    daily_df = materialize(daily_units(transactions))
    end_date = daily_df.agg(F.max("sales_date")).first()[0] or date.today()
    forecast_df = forecast(daily_df, end_date - timedelta(days=HORIZON_DAYS - 1))
    return forecast_df.join(daily_df, ["store_id", "sales_date"], "left").select(
        "store_id",
        "sales_date",
        F.zeroifnull("units").alias("actual_units"),
        "baseline_units",
        "forecast_units",
    )


def _smoothed_ratio(observed: float, expected: float) -> float:
    return (observed + CHAIN_PRIOR_WEIGHT) / (expected + CHAIN_PRIOR_WEIGHT)


def run_store_demand_forecast(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare forecast and actual point-of-sale units per store for the latest four weeks."""
    return backtest(open_tables(spark, location, settings)["silver_transactions"])
