"""Preparation of text corpora for training language models.

Each module holds one operation; ``queries`` binds them to a folder of tables.
Functions that run on executors travel by value, so only numpy, pyarrow and
the modules named in the README need to be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
