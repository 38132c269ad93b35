"""Road-traffic analytics on Spark: from camera footage to vehicle records, alerts and reports."""

import sys

from pyspark import cloudpickle

from roadtally.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
