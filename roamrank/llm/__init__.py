"""Text corpus preprocessing for language model training.

Operators take a DataFrame with the columns ``doc_id bigint`` and ``text string``. All of them treat
null text as empty, split words on ASCII whitespace and process texts of any length without
truncation. Nothing else in the library imports this package.
"""
