"""Built-in ``places`` and ``baseline_profiles`` tables for twenty European countries and Berlin."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.baseline import FALLBACK_PROFILE
from panelcast.schema import TABLES

# Columns: series key, ISO 3166 code for the GDP lookup, GDP multiplier, base CO2 in tons per capita,
# profile name, whether it is held out of the combined file, and whether it is listed for routine training.
PLACES = [
    ("germany", "DEU", None, 9.0, "country", False, True),
    ("france", "FRA", None, 6.0, "country", False, True),
    ("united_kingdom", "GBR", None, 7.5, "country", False, True),
    ("italy", "ITA", None, 6.8, "country", False, True),
    ("spain", "ESP", None, 5.5, "country", False, True),
    ("poland", "POL", None, None, "country", False, True),
    ("netherlands", "NLD", None, None, "country", False, True),
    ("belgium", "BEL", None, None, "country", False, True),
    ("sweden", "SWE", None, None, "country", False, True),
    ("austria", "AUT", None, None, "country", False, True),
    ("denmark", "DNK", None, None, "country", False, False),
    ("portugal", "PRT", None, None, "country", False, False),
    ("greece", "GRC", None, None, "country", False, False),
    ("czechia", "CZE", None, None, "country", False, False),
    ("hungary", "HUN", None, None, "country", False, False),
    ("ireland", "IRL", None, None, "country", False, False),
    ("finland", "FIN", None, None, "country", False, False),
    ("romania", "ROU", None, None, "country", False, False),
    ("bulgaria", "BGR", None, None, "country", False, False),
    ("slovakia", "SVK", None, None, "country", False, False),
    ("berlin", "DEU", 1.2, 5.0, "city", True, True),
]

# Columns: profile name; CO2 trend, amplitude and floor; start value and trend of GDP, temperature and renewable share.
PROFILES = [
    ("country", 0.01, 0.2, 0.0, 20000.0, 400.0, 8.0, 0.03, 0.10, 0.01),
    ("city", 0.01, 0.2, 0.0, 25000.0, 450.0, 9.0, 0.03, 0.12, 0.01),
    ("slow_transition", 0.01, 0.0, None, 18000.0, 350.0, 8.0, 0.04, 0.10, 0.005),
    ("fallback", *FALLBACK_PROFILE.values()),
]


def european_places(spark: SparkSession) -> DataFrame:
    """Return the built-in places with the ``places`` table schema."""
    return spark.createDataFrame(PLACES, TABLES["places"])


def european_profiles(spark: SparkSession) -> DataFrame:
    """Return the built-in profiles with the ``baseline_profiles`` table schema."""
    return spark.createDataFrame(PROFILES, TABLES["baseline_profiles"])
