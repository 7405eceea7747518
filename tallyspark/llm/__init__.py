"""Training-data operators over document corpora, one module per operator.

Every operator is a function of DataFrames that keeps its own interface; the
functions taking `(spark, tables_dir)` apply it to a folder of corpus tables.
Operators read only the columns they are told about, so further columns of
any name do no harm. Python code that runs inside tasks is shipped with them,
so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
