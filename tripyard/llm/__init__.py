"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator: a function from DataFrames to a DataFrame with its own
parameters, and a ``*_job(spark, folder)`` that applies it to the tables of a folder.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their code, so that executors need not
# have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
