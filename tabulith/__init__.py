"""Analytics jobs and reusable DataFrame operators for Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` the batch jobs for each domain, and ``streaming`` the jobs that
process files as they arrive.
"""

import sys

from pyspark import cloudpickle

# Pickle by value the few Python functions that run inside tasks, so this package does not need to
# be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
