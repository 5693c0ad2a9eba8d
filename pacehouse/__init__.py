"""pacehouse: a Spark-native campaign-performance warehouse.

Raw ad-platform feeds (media channels, campaign bookings, daily spend and landed
spend CSV files) become a star schema: staging views, channel, campaign and date
dimensions, a daily spend fact kept current by keyed incremental loads, a Type 2
history of budgets and statuses, a budget-pacing mart, reports and data checks.

Every operator is a function over DataFrames and Columns built from Spark's own
functions, so Catalyst and AQE plan the work and it scales with the cluster.
"""

__version__ = "0.1.0"
