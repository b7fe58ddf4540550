"""Text preprocessing for LLM training: cleaning, deduplication, filtering, mixing and packing.

Every operator takes and returns DataFrames. Unless documented otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Rows with a null id are dropped, and the rest are deduplicated by id (`corpus.deduplicate_by_id`).
- Empty input produces an empty result with the usual schema.
- Operators that add columns overwrite input columns of the same name and ignore any other extra columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors need NumPy and PyArrow but not an installation of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
