"""Text preprocessing for LLM training: filtering, deduplication, redaction, formatting and tokenization.

Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one result from its own text, even if its id is null or duplicated.
* An output column overwrites any input column of the same name. Other columns do not affect the result.
* An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
