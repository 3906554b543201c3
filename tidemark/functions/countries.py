"""Country codes of the ISO standard, from the tables that Spark's own libraries carry."""

from __future__ import annotations

from pyspark.sql import SparkSession


def country_codes(spark: SparkSession) -> dict[int, str]:
    """Numeric ISO country code -> two-letter code, for every country."""
    jvm = spark.sparkContext._jvm
    region = jvm.com.ibm.icu.util.Region
    found = {region.getInstance(code).getNumericCode(): code for code in jvm.java.util.Locale.getISOCountries()}
    return {number: code for number, code in found.items() if number > 0}
