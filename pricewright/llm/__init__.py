"""Preparation of text corpora for language-model training.

Each module holds one operator with its own interface, and the job that
applies it to the tables of a data folder.  The package's code travels with
the tasks, so executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
