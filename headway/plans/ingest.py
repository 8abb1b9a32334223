"""Register ingest: one accepted zone row per stop number, conflicts quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import zones as zn
from headway.session import new_scratch_dir
from headway.sources.tables import open_tables


def ingest_zone_register(spark: SparkSession, stop_zones: DataFrame, out_dir: str) -> DataFrame:
    """Write the accepted register (``out_dir/register``) and the conflicting
    numbers with their rows (``out_dir/_quarantine``); return the accepted table."""
    accepted = zn.zone_register(stop_zones)
    accepted.write.mode("overwrite").parquet(f"{out_dir}/register")
    zn.conflicting_numbers(stop_zones).write.mode("overwrite").parquet(f"{out_dir}/_quarantine")
    return spark.read.parquet(f"{out_dir}/register")


def zone_register_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept one current bus-stop zone per stop number, quarantining conflicts; returns the accepted register."""
    register = open_tables(spark, data_dir).stop_zones
    return ingest_zone_register(spark, register, new_scratch_dir(spark, "zone-register"))


ZONE_REGISTER_INGEST_SQL = """
SELECT StopPointNumber, any_value(TariffZoneKey) AS TariffZoneKey, any_value(TariffZoneNumber) AS TariffZoneNumber,
       any_value(TariffZoneDisplayName) AS TariffZoneDisplayName
FROM (SELECT DISTINCT StopPointNumber, StopPointId, StopPointName, StopPointDisplayName, TariffZoneKey,
             TariffZoneNumber, TariffZoneDisplayName, MunicipalityCode, MunicipalityDisplayName
      FROM stop_zones WHERE IsCurrent = 1 AND StopPointTypeCode = 'BUSSTOP')
GROUP BY StopPointNumber HAVING count(*) = 1"""
