"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. Every operator processes the full text, treats null
text as empty, and returns empty output for empty input. An operator that adds columns overwrites
input columns with the same names and preserves all others.
"""

import sys

from ninefold.runtime import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
