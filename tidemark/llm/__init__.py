"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Its operators follow these conventions:

- They accept and return DataFrames, with input column names passed as arguments.
- Other columns pass through, but an output column overwrites any column of the same name.
- Null text is treated as an empty string unless documented otherwise.
- IDs may be null or duplicated. Rows are identified by the composite key of ID and text.
- Texts are processed in full, and results are independent of partitioning.
"""
