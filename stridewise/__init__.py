"""Gait-symmetry analysis of foot-mounted accelerometer recordings, on Spark.

Recordings of the left and right foot are trimmed, split by axis, low-pass
filtered, cut into slices and compared with a two-sample t-test, giving
p-value tables for labelled study cohorts and a symmetry verdict and report
for each user.  Every step is a DataFrame transformation; see ``README.md``.
"""

import sys

from pyspark import cloudpickle

# Python functions of this package that run in Spark tasks (pandas UDFs and the
# NumPy kernels they call) are shipped by value, so most jobs need no copy of
# the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
