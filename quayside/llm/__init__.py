"""Operators that turn raw text into training data for language models.

Operators read the integer column ``doc_id`` and the string column ``text``. Unless documented
otherwise, null text is treated as empty, null is a valid id, duplicate rows produce identical
results, and empty input produces empty output. Other columns may have any name: they are ignored
or passed through, and overwritten if the operator adds a column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
