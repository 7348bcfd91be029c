"""Reshaping of wide population, GDP per head and density sheets into values per city and year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airshed.operators.yearly import aggregate_city_years
from airshed.sources.sheets import parse_sheet_cells, parse_sheet_headers

# Maps each metric to the registry column that holds a city's heading in that metric's sheets.
HEADING_COLUMNS = {
    "population": "population_place",
    "gdp_per_head": "country_place",
    "density": "country_place",
}


def unpivot_all_sheets(
    population_sheets: DataFrame, country_sheets: DataFrame
) -> DataFrame:
    """Unpivot all sheets to one row per cell, keeping duplicate years and headings."""
    sheets = population_sheets.withColumn("metric", F.lit("population")).unionByName(
        country_sheets, allowMissingColumns=True
    )
    return parse_sheet_cells(sheets).select(
        "metric", "sheet_id", "place", "year", "figure"
    )


def _deduplicate_figures(cells: DataFrame) -> DataFrame:
    first_figure = F.min_by("figure", F.struct("line_no", "column_no"))
    return cells.groupBy("place", "year").agg(first_figure.alias("figure"))


def extract_country_figures(country_sheets: DataFrame, metric: str) -> DataFrame:
    """Return one ``figure`` per place and year, keeping the first occurrence of a duplicate year or heading."""
    return _deduplicate_figures(
        parse_sheet_cells(country_sheets.filter(F.col("metric") == metric))
    )


def extract_population_figures(
    population_sheets: DataFrame, cells: DataFrame | None = None
) -> DataFrame:
    """Return one ``figure`` per place and year, using only the latest sheet that contains the place.

    Pass ``cells`` if the sheets have already been parsed.
    """
    cells = parse_sheet_cells(population_sheets) if cells is None else cells
    latest_sheets = (
        parse_sheet_headers(population_sheets)
        .groupBy("place")
        .agg(F.max("sheet_id").alias("sheet_id"))
    )
    return _deduplicate_figures(cells.join(latest_sheets, ["place", "sheet_id"]))


def get_latest_figures_by_city(
    figures: DataFrame, cities: DataFrame, metric: str, n_years: int = 3
) -> DataFrame:
    """Return each city's figures for the latest ``n_years`` in its sheet, with the year cast to a string."""
    latest_first_window = Window.partitionBy("place").orderBy(F.desc("year"))
    return (
        figures.withColumn("age", F.row_number().over(latest_first_window))
        .filter(F.col("age") <= n_years)
        .join(cities.withColumn("place", F.col(HEADING_COLUMNS[metric])), "place")
        .select("city", F.col("year").cast("string"), F.col("figure").alias(metric))
    )


def get_country_metric_by_city(
    country_sheets: DataFrame, cities: DataFrame, metric: str
) -> DataFrame:
    """Return the latest three years of ``gdp_per_head`` or ``density`` for each city's country."""
    return get_latest_figures_by_city(
        extract_country_figures(country_sheets, metric), cities, metric
    )


def get_population_by_city(
    population_sheets: DataFrame, cities: DataFrame, cells: DataFrame | None = None
) -> DataFrame:
    """Return the latest three years of each city's population, in millions."""
    latest = get_latest_figures_by_city(
        extract_population_figures(population_sheets, cells), cities, "population"
    )
    return latest.select(
        "city", "year", (F.col("population") / 1_000_000).alias("population_millions")
    )


def join_pollution_with_demographics(
    pollution: DataFrame,
    cities: DataFrame,
    population_sheets: DataFrame,
    country_sheets: DataFrame,
) -> DataFrame:
    """Left-join each registered city's yearly pollution to that year's population, GDP per head and density."""
    figures = {
        "population": extract_population_figures(population_sheets),
        "gdp_per_head": extract_country_figures(country_sheets, "gdp_per_head"),
        "density": extract_country_figures(country_sheets, "density"),
    }
    city_years = aggregate_city_years(pollution, cities)
    for metric, heading_col in HEADING_COLUMNS.items():
        city_years = city_years.join(
            figures[metric].toDF(heading_col, "year", metric),
            [heading_col, "year"],
            "left",
        )
    return city_years.select(
        "city", "year", "n_days", "pm10_avg", "pm25_avg", *HEADING_COLUMNS
    )
