"""Delimited text lookups: airports, city demographics and city temperatures.

Files have a header line.  An empty field is NULL (so is a quoted empty
field: delimited text cannot tell an empty string from a missing value),
and quotes inside values are doubled (RFC 4180).  Values keep their blanks
and case: matching downstream is exact.

Declared schemas follow the column order of the files, so a file read
with a declared schema needs no inference pass.  Inference is available
for files of unknown shape, at the cost of one extra read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Reader and writer options shared by every delimited file.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

AIRPORTS_SCHEMA = (
    "ident string, airport_type string, name string, elevation_ft int, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)
DEMOGRAPHICS_SCHEMA = (
    "city string, state string, median_age double, male_population bigint, female_population bigint, "
    "total_population bigint, number_of_veterans bigint, foreign_born bigint, "
    "average_household_size double, state_code string, race string, race_count bigint"
)
TEMPERATURES_SCHEMA = (
    "dt date, average_temperature double, average_temperature_uncertainty double, "
    "city string, country string, latitude string, longitude string"
)

# Separator of each lookup file.
LOOKUP_SEPARATORS = {"airports": ",", "demographics": ";", "temperatures": ","}
LOOKUP_SCHEMAS = {"airports": AIRPORTS_SCHEMA, "demographics": DEMOGRAPHICS_SCHEMA, "temperatures": TEMPERATURES_SCHEMA}


# Lookups of fixed size whose quoted values may hold line breaks.  Such a file is read by one task, so the
# temperatures, which grow, are not among them.
MULTILINE_LOOKUPS = ("airports", "demographics")


def csv_options(sep: str, declared: bool = False, multiline: bool = False) -> dict[str, str]:
    """Options of a delimited file; with ``declared`` types a malformed row or value is an error."""
    options = {**CSV_OPTIONS, "sep": sep, "multiLine": str(multiline).lower()}
    if declared:
        return options | {"mode": "FAILFAST"}
    return options | {"inferSchema": "true"}


def scan_csv(spark: SparkSession, path: str, sep: str = ",", schema: StructType | str | None = None, multiline: bool = False) -> DataFrame:
    """Read a delimited file with a header.

    With ``schema`` the columns are typed as declared, by position; without
    it, types are inferred from the values (integers as int where they fit,
    decimals as double, ``yyyy-MM-dd`` as date, anything else as string).
    ``multiline`` allows line breaks in quoted values, for files small
    enough for one task.
    """
    reader = spark.read.options(**csv_options(sep, declared=schema is not None, multiline=multiline))
    return (reader if schema is None else reader.schema(schema)).csv(path)


def read_lookup(spark: SparkSession, name: str, path: str) -> DataFrame:
    """One of the three lookups, read with its separator and declared schema."""
    return scan_csv(spark, path, LOOKUP_SEPARATORS[name], LOOKUP_SCHEMAS[name], name in MULTILINE_LOOKUPS)


def write_csv(df: DataFrame, path: str, sep: str = ",", single_file: bool = False) -> None:
    """Write ``df`` as delimited text with a header, in the format ``scan_csv`` reads.

    ``single_file`` funnels all rows through one task; use it only for
    lookups of bounded size.
    """
    out = df.coalesce(1) if single_file else df
    out.write.options(**CSV_OPTIONS, sep=sep).mode("errorifexists").csv(path)
