"""tillcast: daily sales series, features and recursive quantile forecasts on Spark.

The package turns raw point-of-sale log lines into gap-free daily series per
(store, sku), derives calendar, lag, rolling, exponentially weighted and
Fourier features, trains boosted mean and quantile models with MLlib trees and
projects every series forward one day at a time.

Sub-packages:

* ``functions``  column expressions (text cleaning, date and amount parsing,
  calendar parts)
* ``sources``    readers and writers (log trees, ledgers, forecasts)
* ``operators``  DataFrame-to-DataFrame series operators, features, models
  and the recursive forecaster
* ``plans``      end-to-end jobs over a folder of input tables
* ``streaming``  incremental ingest with Structured Streaming
"""

__version__ = "0.1.0"
