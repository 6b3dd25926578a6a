"""Text corpus preprocessing for language-model training. No other subpackage depends on this one.

Documents are rows with an integer ``doc_id`` and a ``text``. Each operator documents how it handles
nulls, empty texts, ties and duplicate rows. Three rules apply to all operators:

- Each text is loaded in full by a single task, using memory proportional to its length.
- Other columns may have any name. They are either dropped or passed through unchanged.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
