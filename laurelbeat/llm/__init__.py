"""Text preprocessing for LLM training: filtering, deduplication, decontamination, tokenization and sharding.

The operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Reporting operators
return only ``doc_id`` and their own output columns; filtering operators return exactly the input columns, regardless
of their names. Empty input produces an empty result.

Nothing else in the library imports this package.
"""

from laurelbeat.session import register_module_by_value

register_module_by_value(__name__)
