"""Election analytics by commune on Apache Spark.

The library turns raw election results, census, employment and crime data into curated tables,
joins them into an ML dataset, and trains classifiers to predict the winning political bloc.
"""

__version__ = "0.1.0"
