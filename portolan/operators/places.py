"""Repairs and alternatives for the climate lookup: misspelt port cities, the nearest city's climate, and the climate where a visitor lives."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from portolan.operators.enrich import CLIMATE_YEAR, decode_arrivals, port_climate
from portolan.operators.relational import bounded_broadcast, drop_missing, filter_year

EARTH_RADIUS_KM = 6371.0


@F.arrow_udf(StringType())
def plain_name(names: pa.Array) -> pa.Array:
    """A name with composed accents (NFC), without blanks at its ends, in lower case."""
    return pa.array([None if n is None else unicodedata.normalize("NFC", n).strip(" ").lower() for n in names.to_pylist()], pa.string())


def city_name_repairs(arrivals: DataFrame, airports: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Port cities without temperatures under their own spelling, with each city that is spelled alike.

    ``arrivals`` counts the arrival rows at the ports of that municipality.
    Only distinct names pass through Python.
    """
    ports = airports.where("iata_code IS NOT NULL AND municipality IS NOT NULL").select("municipality", "iata_code").distinct()
    cities = temperatures.select("city").distinct()
    missing = ports.select("municipality").distinct().join(cities, F.col("municipality") == F.col("city"), "left_anti")
    meant = missing.withColumn("plain", plain_name("municipality")).join(cities.withColumn("plain", plain_name("city")), "plain")
    per_port = arrivals.groupBy(F.col("i94port").alias("iata_code")).agg(F.count(F.lit(1)).alias("n"))
    at_stake = ports.join(per_port, "iata_code", "left").groupBy("municipality").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("arrivals"))
    return meant.join(at_stake, "municipality").select("municipality", "city", "arrivals")


def _signed_degrees(text: str, positive: str, negative: str) -> Column:
    """Degrees written as ``12.34N``; NULL if unreadable."""
    number = F.regexp_extract(text, rf"^\s*(\d+(?:\.\d+)?)\s*[{positive}{negative}]\s*$", 1).try_cast("double")
    return F.when(F.col(text).rlike(rf"{negative}\s*$"), -number).otherwise(number)


def _distance_km(lat: str, lon: str, other_lat: str, other_lon: str) -> Column:
    """Great-circle distance of two places in degrees; longitudes wrap round."""
    across = F.pow(F.sin(F.radians(F.col(other_lat) - F.col(lat)) / 2), 2)
    along = F.pow(F.sin(F.radians(F.col(other_lon) - F.col(lon)) / 2), 2)
    part = across + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(part, F.lit(1.0))))


def port_climate_fallback(airports: DataFrame, temperatures: DataFrame, year: int = CLIMATE_YEAR) -> DataFrame:
    """The nearest city's reading for each port and month of ``year`` that has no match of its own.

    All readings are compared with all places of such ports.  The places are
    broadcast once their size is checked, and each task keeps only the least
    distance per port and month before anything is shuffled.  Equal distances
    go to the smaller city, then country, then temperature.
    """
    place = r"^\s*([-+]?\d+(?:\.\d+)?)\s*,\s*([-+]?\d+(?:\.\d+)?)\s*$"
    places = airports.where("iata_code IS NOT NULL").select(
        F.col("iata_code").alias("port"),
        F.regexp_extract("coordinates", place, 1).try_cast("double").alias("port_lon"),
        F.regexp_extract("coordinates", place, 2).try_cast("double").alias("port_lat"),
    )
    months = places.dropna().distinct().withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    matched = port_climate(airports, temperatures, year).select("port", "month").distinct()
    wanted = bounded_broadcast(months.join(matched, ["port", "month"], "left_anti"))

    readings = drop_missing(filter_year(temperatures, "dt", year), ["average_temperature", "country"]).select(
        F.month("dt").alias("month"),
        _signed_degrees("latitude", "N", "S").alias("lat"),
        _signed_degrees("longitude", "E", "W").alias("lon"),
        F.struct("city", "country", F.col("average_temperature").alias("avg_temperature")).alias("reading"),
    )
    # Of the readings at one place only the smallest can be the answer.
    readings = readings.dropna(subset=["lat", "lon"]).groupBy("month", "lat", "lon").agg(F.min("reading").alias("reading"))
    compared = readings.join(wanted, "month").withColumn("distance_km", _distance_km("port_lat", "port_lon", "lat", "lon"))
    # The least distance alone is found by hashing; readings are ordered only among those that have it, give or take
    # the last digits, in which executors may differ.
    least = compared.groupBy("port", "month").agg(F.min("distance_km").alias("least_km"))
    nearest = compared.join(bounded_broadcast(least), ["port", "month"]).where(F.col("distance_km") <= F.col("least_km") * (1 + 1e-12))
    return nearest.groupBy("port", "month").agg(F.min(F.struct("distance_km", "reading")).alias("best")).select(
        "port", "month", "best.reading.*", "best.distance_km"
    )


def country_climate(temperatures: DataFrame, year: int) -> DataFrame:
    """Plain mean temperature per country and calendar month of ``year``; copies of a reading count once."""
    readings = drop_missing(filter_year(temperatures, "dt", year), ["average_temperature", "country"])
    once = readings.select("city", "country", "dt", "latitude", "longitude", "average_temperature").distinct()
    return once.groupBy("country", F.month("dt").alias("month")).agg(F.avg("average_temperature").alias("avg_temperature"))


def residence_climate(arrivals: DataFrame, country_codes: DataFrame, temperatures: DataFrame, year: int = 2012) -> DataFrame:
    """Each arrival with the country its visitor lives in and that country's temperature in the arrival month.

    ``country_codes`` (``code``, ``country``) has one row per code of
    ``i94res``.  No arrival is dropped or multiplied: what is unknown is
    NULL.  Both lookups hold a few rows per country and are broadcast once
    their size is checked, so the arrivals are not shuffled.
    """
    climate = country_climate(temperatures, year).withColumnRenamed("country", "residence_country")
    coded = country_codes.select(F.col("code").alias("i94res"), F.col("country").alias("residence_country"))
    dated = decode_arrivals(arrivals.select("cicid", "source_file", "i94res", "arrdate", "depdate")).withColumnRenamed("arrival_moy", "month")
    placed = dated.join(bounded_broadcast(coded), "i94res", "left")
    return placed.join(bounded_broadcast(climate), ["residence_country", "month"], "left").select(
        "cicid", "source_file", "arrival_date", "residence_country", F.col("avg_temperature").alias("residence_avg_temperature")
    )
