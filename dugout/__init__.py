"""dugout: baseball operations analytics on Spark.

Season-level player, team, salary and postseason tables are staged, rolled up
into a star schema of team performance, player value and payroll efficiency,
checked for data quality and analysed with native Spark DataFrame jobs.
"""

__version__ = "0.1.0"
