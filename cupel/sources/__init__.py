"""Readers for uploaded files, folders and stored feeds."""

import sys

from pyspark import cloudpickle

from cupel.storage import task_files

# Pickle task code by value so that executors do not need this package installed.
for _module in (sys.modules[__name__], task_files):
    cloudpickle.register_pickle_by_value(_module)
