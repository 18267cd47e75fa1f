"""Operators that prepare text corpora for training language models.

All operators follow these conventions and document any other edge cases individually:

- Null text is treated as an empty string, and text is never truncated.
- A word is a sequence of characters other than ASCII whitespace.
- Other columns pass through. An output column replaces an input column of the same name.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
