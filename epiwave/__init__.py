"""epiwave: weekly web-activity signals and public-health forecasting on Spark.

The package turns raw web-activity logs (hourly page-count dumps, stored
article-view API responses, forum comments) and disease-surveillance feeds
(influenza-like-illness reports, case reports) into weekly series aligned to
MMWR epidemiological weeks, and measures how well those series track and
forecast a surveillance target.

Layout:

* ``functions``  - column expressions: epiweeks, title decoding, selectors.
* ``sources``    - readers for the raw inputs and writers for snapshots and sinks.
* ``operators``  - DataFrame -> DataFrame building blocks (panels, resampling,
  correlation, regression, revisions).
* ``plans``      - the named jobs, each ``job(spark, data_dir, **params)``.
* ``streaming``  - incremental versions of the jobs on Structured Streaming.
"""

__version__ = "0.3.0"
