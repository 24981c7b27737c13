"""Text corpus preprocessing for language model training.

A corpus is a table with an integer ``doc_id`` and a ``text`` column; some operators also read
``lang`` and ``source``. Reporting operators define their own output schema and ignore extra input
columns. Operators that filter or rewrite rows preserve all input columns, regardless of name.
"""

from casecast.workspace import register_pickle_by_value

register_pickle_by_value(__name__)
