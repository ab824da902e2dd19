"""Classifiers and model evaluation.

The random forest comes from MLlib. MLlib has no kernel SVM, k-nearest neighbours or multiclass
boosting, and its logistic regression converges too slowly on this data. This package implements
those four as Spark jobs in which each task processes its partition with NumPy.
"""

import sys

from pyspark import cloudpickle

SEED = 42

# Pickle task code by value so that executors don't need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
