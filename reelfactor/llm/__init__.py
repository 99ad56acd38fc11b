"""Text corpus preparation for LLMs: extraction, cleaning, deduplication and tokenization.

Nothing else in the library depends on this package. Unless documented otherwise, its operators take
DataFrames and append columns, preserving all input rows and columns. New columns overwrite input
columns of the same name, and empty input produces an empty DataFrame with the same output schema.
"""

import sys

from reelfactor.tasks import pickle_modules_by_value

pickle_modules_by_value(sys.modules[__name__])
