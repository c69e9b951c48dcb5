"""Operators that prepare a text corpus for training a language model.

All operators follow the same conventions. Extra columns are ignored regardless of their names.
Null text is treated as empty. IDs may be duplicated or null: every input row gets a result, and
null IDs sort last. Empty input produces an empty result.
"""
