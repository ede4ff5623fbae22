"""Text corpus curation for language-model training.

The operators accept any DataFrame of documents and the names of its id and text columns. Null text is treated as
empty. A word is a run of characters other than ASCII whitespace. Operators that return their input columns
overwrite any that share a name with an output column; the others read only the specified columns.
"""
