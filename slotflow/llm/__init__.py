"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. In addition to the core dependencies, it requires
``pyahocorasick``, ``tokenizers`` and ``xxhash``.

Document operators read only ``doc_id`` and ``text``, so extra columns never cause name collisions.
Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
"""
