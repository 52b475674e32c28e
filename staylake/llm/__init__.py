"""Prepare text corpora for language model training.

Operators are functions from DataFrames to DataFrames. They read documents from the columns
`doc_id` (an integer), `text`, `lang` and `source`, and always process whole texts. Some add columns
to their input, replacing any with the same name; the others return a new table and ignore extra
columns. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize executor-side code with each job, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
