"""Operators that prepare a text corpus for training a language model.

The rest of the library does not depend on this package. Its operators share these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are processed whole, so a task's memory use is proportional to its longest text.
- An empty input produces an empty result with the usual schema.
- Other input columns pass through regardless of their names, unless an output column of the same
  name replaces them.
- Words are delimited by ASCII whitespace, unless an operator documents otherwise.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
