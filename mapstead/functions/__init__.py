"""Column functions: Spark SQL expressions where possible, Arrow UDFs for WKB."""

import sys

from pyspark import cloudpickle

# Pickle UDFs by value into the query plan, so executors don't need this package installed.
# Any module a UDF references is pickled in full, which fails once a UDF in that module has been
# used. Import individual names from modules that define UDFs, rather than the module itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
