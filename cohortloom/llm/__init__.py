"""Text corpus preprocessing operators for language model training. The rest of the library does not import them.

All operators follow these conventions unless documented otherwise:

- Null text is treated as an empty string, and text of any length is processed without truncation.
- Each row is a separate document, even if its ID is null or duplicated. Where order matters, documents are sorted
  by ID with nulls last; ties are broken arbitrarily but deterministically.
- Empty input produces an empty result with the usual schema.
- Columns that an operator does not reference may have any name. Reports drop them, and filters pass them through
  unchanged.
"""
