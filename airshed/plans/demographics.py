"""Jobs that enrich cities with their population and their country's GDP per capita and population density."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airshed.models import pooled
from airshed.operators import demographics
from airshed.runtime import checkpoint
from airshed.runtime import checkpoint
from airshed.sources.outputs import Outputs
from airshed.sources.sheets import parse_sheet_cells, find_non_numeric_cells
from airshed.sources.tables import Tables


def unpivot_places(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Unpivot all wide sheets into one long table of place, year and value. Writes ``place_figures``."""
    tables = Tables(spark, data_dir)
    cells_df = demographics.unpivot_all_sheets(
        tables["population_sheets"], tables["country_sheets"]
    )
    return Outputs(spark, output_dir).write("place_figures", cells_df)


def gdp_by_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest three years of GDP per capita for each city's country. Writes ``unreadable_gdp_cells``."""
    tables = Tables(spark, data_dir)
    gdp_sheet_df = tables["country_sheets"].filter(F.col("metric") == "gdp_per_head")
    Outputs(spark, output_dir).write(
        "unreadable_gdp_cells", find_non_numeric_cells(parse_sheet_cells(gdp_sheet_df))
    )
    return demographics.get_country_metric_by_city(
        gdp_sheet_df, tables["cities"], "gdp_per_head"
    )


def density_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest three years of population density for each city's country."""
    tables = Tables(spark, data_dir)
    return demographics.get_country_metric_by_city(
        tables["country_sheets"], tables["cities"], "density"
    )


def population_by_city(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each city's latest three years of population, in millions. Writes ``unreadable_population_cells``."""
    tables = Tables(spark, data_dir)
    sheets_df = tables["population_sheets"]
    cells_df = checkpoint(parse_sheet_cells(sheets_df))
    Outputs(spark, output_dir).write(
        "unreadable_population_cells", find_non_numeric_cells(cells_df)
    )
    return demographics.get_population_by_city(sheets_df, tables["cities"], cells_df)


def pollution_vs_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each city's yearly pollution with its population and its country's GDP per capita and density."""
    tables = Tables(spark, data_dir)
    return demographics.join_pollution_with_demographics(
        tables.store("pollution"),
        tables["cities"],
        tables["population_sheets"],
        tables["country_sheets"],
    )


def fit_demographic_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Regress yearly mean PM10 on the logs of the three demographic metrics, returning fitted values and residuals.

    Writes ``demographic_coefficients``.
    """
    log_features = {
        f"log_{metric}": F.log(metric) for metric in demographics.HEADING_COLUMNS
    }
    city_years_df = pollution_vs_demographics(spark, data_dir).withColumns(log_features)
    city_years_df = checkpoint(
        city_years_df.select("city", "year", "pm10_avg", *log_features).dropna()
    )
    weights = pooled.fit_least_squares(city_years_df, list(log_features), "pm10_avg")
    Outputs(spark, output_dir).write(
        "demographic_coefficients", pooled.to_coefficients(spark, weights)
    )
    fitted_df = city_years_df.select(
        "city", "year", "pm10_avg", pooled.margin(weights).alias("fitted")
    )
    return fitted_df.withColumn("residual", F.col("pm10_avg") - F.col("fitted"))
