"""Cleaning, scoring and mixing text corpora for language-model training.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- Words are delimited by spaces, tabs and line breaks.
- Text is never truncated, regardless of length.
- Each input row produces one output row, so empty input produces empty output.
- Other columns pass through, but an output column overwrites an input column of the same name.
- *Earlier* means a smaller ``doc_id``. Null ids sort last, and different texts with the same id
  are ordered by hash. Rows with the same id and text are one document and get the same result.
"""

import sys

from fadeline.shipping import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
