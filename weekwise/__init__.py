"""weekwise: weekly business reviews of coding-agent telemetry on Apache Spark.

Landed job events and meter readings are cleaned into state tables, a Sunday-to-
Saturday reporting calendar is generated, and weekly KPIs are compared week over
week, over trailing four weeks and year to date. Everything is expressed with
the DataFrame API so Spark plans, partitions and scales it.
"""

__version__ = "0.1.0"
