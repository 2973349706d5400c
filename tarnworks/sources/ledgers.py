"""Read job tables from the ledger databases, directly or from exports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnworks.functions.clock import DAY
from tarnworks.operators.joins import union_all
from tarnworks.schemas import JOB_SCHEMA
from tarnworks.sources.inputs import create_literal_df

SOURCE_TYPES = {
    f.name: f.dataType.simpleString() for f in JOB_SCHEMA if f.name != "conn_id"
}


def build_day_predicates(start_date: date, end_date: date) -> list[str]:
    """Build one SQL predicate per day, using plain ranges so the database can prune its scan."""
    days = [
        start_date + DAY * offset for offset in range((end_date - start_date).days + 1)
    ]
    return [f"ts >= '{day:%Y%m%d}' AND ts < '{day + DAY:%Y%m%d}'" for day in days]


def read_jdbc_jobs(
    spark: SparkSession,
    url: str,
    table: str,
    start_date: date,
    end_date: date,
    **properties: str,
) -> DataFrame:
    """Read jobs from ``start_date`` to ``end_date`` inclusive over JDBC, one partition per day."""
    custom_schema = ", ".join(f"{name} {dtype}" for name, dtype in SOURCE_TYPES.items())
    properties = {
        "customSchema": custom_schema,
        "preferTimestampNTZ": "true",
    } | properties
    jobs = spark.read.jdbc(
        url,
        table,
        predicates=build_day_predicates(start_date, end_date),
        properties=properties,
    )
    return jobs.select(*SOURCE_TYPES)


def combine_sources(spark: SparkSession, sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union jobs from all sources, tagged with conn_id. Raise TypeError on a schema mismatch."""
    tagged_jobs = [create_literal_df(spark, [], JOB_SCHEMA)]
    for conn_id, jobs in sources.items():
        schema_diff = set(jobs.dtypes) ^ set(SOURCE_TYPES.items())
        if schema_diff:
            column_names = ", ".join(sorted({name for name, _ in schema_diff}))
            raise TypeError(
                f"source {conn_id} differs from the ledger's schema in {column_names}"
            )
        tagged_jobs.append(jobs.withColumn("conn_id", F.lit(conn_id)))
    return union_all(tagged_jobs)
