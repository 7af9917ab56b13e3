"""Run-out analytics for bike-share stations on Apache Spark.

A *run-out* is a reading in which an in-service station has no bikes. A *slot* is one of the
168 weekday-and-hour combinations of a week. An *episode* is a sequence of run-outs at one station
with gaps of at most one polling interval.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
