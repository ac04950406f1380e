"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as empty, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that add columns preserve existing ones, overwriting any that share an output's name.
- Duplicate rows are kept, each with its own result, unless documented otherwise.
"""
