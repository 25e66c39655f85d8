"""Column functions: built-in Spark expressions, no Python UDFs."""

from portolan.functions.dates import SAS_EPOCH, month_of_year, sas_date

__all__ = ["SAS_EPOCH", "month_of_year", "sas_date"]
