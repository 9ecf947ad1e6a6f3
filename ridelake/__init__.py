"""ridelake: a Spark-native analytics engine for ride-hailing trip records.

Monthly trip files land in a raw layer, are cleaned, de-duplicated and
enriched into a processed layer partitioned by period, and feed reporting
marts, dashboard figures, load-log reports, exploration views, approximate
statistics, models and streaming jobs. Every step is a DataFrame function
built from Spark built-ins; the jobs that touch storage take their paths as
arguments.
"""

__version__ = "0.1.0"
