"""Register functions and views for use in Spark SQL queries."""

from pyspark.sql import DataFrame, SparkSession

from tripscope.functions.temporal import SECONDS_PER_HOUR


def register_functions(spark: SparkSession) -> None:
    """Register ``hours(start, end)``: whole hours between two timestamps, truncated toward zero.

    It is a SQL UDF, so Spark inlines it and filters that use it still benefit from codegen.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION hours(start_ts TIMESTAMP_NTZ, end_ts TIMESTAMP_NTZ)
        RETURNS BIGINT
        RETURN CAST(end_ts - start_ts AS BIGINT) div {SECONDS_PER_HOUR}
        """)


def register_views(**views: DataFrame) -> None:
    """Register each DataFrame as a temporary view named after its keyword argument."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
