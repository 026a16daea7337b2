"""mallpulse: shop clickstream and ad-click analytics on Spark DataFrames.

Batch reports rank product categories for a user cohort, find each leading
category's most active sessions and list every area's top products with a
city breakdown.  The ad-click side parses the click topic, enforces a
click-threshold blacklist, keeps running per-day totals and publishes each
area's top ads, both as batch replays and as Structured Streaming jobs.

Subpackages:

* ``functions``  column expressions (parsing, id lists, shares, JSON, keys)
* ``operators``  DataFrame -> DataFrame steps (cohort, ranking, blacklist ...)
* ``sources``    table, ad-log, JDBC and key-value readers and writers
* ``streaming``  Structured Streaming jobs over the ad-click topic
* ``plans``      the named reports and jobs, each a function of
                 ``(spark, data_dir)``
"""

__version__ = "0.1.0"
