"""Football results analytics on Apache Spark.

Loads season files, maintains team and season statistics, derives pre-match features, clusters teams and
predicts home wins.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that the few NumPy and Arrow helpers used inside tasks are serialized with the task
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
