"""Operators for preparing language-model training text.

Each module holds one operator over `documents` (doc_id, text, ...), `pages` or
`conversations`; `queries` applies them to a folder of saved tables.
"""
