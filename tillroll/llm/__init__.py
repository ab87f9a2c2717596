"""Text preprocessing for language model training: extraction, cleaning, deduplication, scoring and tokenisation.

Operators take DataFrames with the columns ``doc_id`` and ``text``, or ``page_id``, ``url`` and ``html``.
``queries`` applies each operator to the tables in a data directory. Nothing else in tillroll depends on this package.
"""
