"""Training corpus preparation: deduplication, filtering, counting and mixing.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Null text
is treated as empty, texts are never truncated, and empty input produces an empty result. Operators
that pass through input columns overwrite any whose name matches an output column.

Nothing else in the library depends on this package.
"""

from marketlake.runtime import register_module_by_value

register_module_by_value(__name__)
