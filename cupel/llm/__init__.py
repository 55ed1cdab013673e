"""Operators that prepare a text corpus for training a language model.

A *documents* table has an integer ``doc_id`` and a ``text``; a *pages* table has ``page_id``,
``url`` and ``html``. Unless an operator documents otherwise:

* null text is treated as empty, and text is never truncated;
* a row with a null or duplicate id gets its own output row, like any other;
* an empty input produces an empty result with the usual schema;
* other columns are ignored, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
