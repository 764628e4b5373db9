"""viewtrail: Spark-native analysis of application access logs.

Raw access-log lines go in; parsed access records, line-quality reports,
per-viewer histories (each identified viewer's last N accesses) and
activity analytics come out, as DataFrames built from Spark's own
operators so that Catalyst plans them and they scale with the cluster.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# The few functions of this package that run inside Python workers (Arrow
# batch scans) are shipped by value with each job, so executors do not need
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
