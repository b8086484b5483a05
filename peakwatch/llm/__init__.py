"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Ids may be
null or duplicated, null text is treated as empty, and other columns never affect the result. Output
columns overwrite input columns of the same name. ``jobs`` applies each operator to a data folder.
"""
