"""airlytics: Spark-native cleaning and analytics for geolocated pollutant readings.

The package turns raw air-quality readings into a clean snapshot (typed
parsing, nearest-neighbour imputation of missing cities, deduplication and
rule-based outlier removal) and answers the dashboard's questions over it:
filtered extracts, samples, facets, descriptive statistics, exceedance
probabilities, rankings, box plots, t-tests, correlations and regressions.

Every operator is a function from DataFrames to a DataFrame, so Catalyst sees
one declarative plan per question.
"""

__version__ = "0.1.0"
