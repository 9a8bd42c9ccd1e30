"""Operators that prepare text for training language models.

Documents are rows with a bigint ``doc_id`` and a string ``text``. Unless documented otherwise,
an operator returns every input row once, with its output columns added:

- null text is treated as empty, and text is never truncated;
- null ids, duplicate ids and duplicate rows are kept, and each row's result uses its own text;
- other columns pass through, but an output column overwrites an input column of the same name;
- an empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
