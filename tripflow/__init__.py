"""tripflow: a Spark-native pipeline for taxi-trip records.

It takes raw trip exports, partner ride files, fleet registry exports and
dispatch bookings as they land in a data lake, profiles and cleans them,
derives duration and speed, loads warehouse tables by full refresh or by
incremental merge, and reports on fares, companies and pickup areas.

Every step is a plain function over Spark DataFrames, so the work runs on
the cluster: transformations are lazy, I/O stays at the edges, and the
caller owns the SparkSession.
"""

__version__ = "0.1.0"
