"""Named queries that run multi-stage pipelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, lit

from aeromart.ingest.quota import MONTHLY_LIMIT
from aeromart.plans.refresh import Refresh
from aeromart.quality.checks import ROUTE_KEYS
from aeromart.sources.scratch import work_folder
from aeromart.sources.tables import read_table


def refresh_end_to_end(
    spark: SparkSession,
    data_dir: str,
    *,
    limit: int = MONTHLY_LIMIT,
    warehouse: str | None = None
) -> DataFrame:
    """Ingest pending pages, rebuild and validate the marts, and summarize the fact table by date."""
    refresh = Refresh(spark, warehouse or work_folder(spark, "refresh"), limit)
    refresh.ingestion.import_state(data_dir)
    refresh.run(read_table(spark, data_dir, "api_pages"))
    marts = refresh.marts.read()
    calendar_dates = marts["dim_date"].select(
        "date_key", lit(True).alias("in_calendar")
    )
    return (
        marts["fact_flight"]
        .groupBy("date_key")
        .agg(
            count("*").alias("flights"),
            count_if("is_codeshare").alias("flagged_flights"),
            count_distinct(*ROUTE_KEYS).alias("routes"),
            F.max("ingestion_timestamp").alias("last_loaded"),
        )
        .join(calendar_dates, "date_key", "left")
        .fillna({"in_calendar": False})
    )
