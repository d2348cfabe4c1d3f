"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text`. Operators that return their input rows
pass extra columns through, overwriting any with the same name as an output column. Operators that
return a report ignore extra columns. Empty input produces empty output.

Some operators read their input more than once, and a retried task must see the same rows in the
same order. Pass them materialized tables; `frames.store` materializes any DataFrame.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party libraries.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
