"""tripflow: bike-share trip analytics on Spark.

Cleans raw trip exports, splits them by month, counts departures and returns
per station, keeps a keyed station table current through batch or streaming
upserts, and produces daily figures and exports for BI tools. Every job is a
DataFrame plan; see the README for the list of jobs.
"""

import sys

from pyspark import cloudpickle

__all__ = ["session"]

# The few Python functions that run in tasks travel with them, so that executors need only
# the public libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
