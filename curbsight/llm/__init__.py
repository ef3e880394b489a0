"""Corpus preparation for LLM training: filtering, deduplication, mixing and tokenization.

Nothing else in the library depends on this package. Its operators share these conventions:

- Null text is treated as empty, and texts are never truncated.
- Rows with the same id are assumed to be duplicates and all get the same result.
- Rows with a null id are never compared with other rows.
- Extra columns never affect the result, regardless of their names. If an operator passes them
  through, its output columns overwrite any input columns with the same name.
- Empty input produces empty output.
"""
