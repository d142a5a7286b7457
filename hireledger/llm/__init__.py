"""Text corpus preprocessing for language-model training.

Operators take DataFrames. *Documents* have a bigint ``doc_id`` and a ``text`` column. Other columns
pass through unchanged, unless an operator adds a column of the same name, which overwrites them.
"""
