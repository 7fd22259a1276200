"""Operators that prepare a text corpus for language model training. Nothing else in the library depends on them.

Operators read the ``doc_id`` and ``text`` columns unless documented otherwise. Other columns are ignored regardless of
name, and operators that filter or rewrite documents pass them through unchanged. Texts are never truncated, so the
longest one must fit in a task's memory. Invalid UTF-8 bytes are decoded as U+FFFD.
"""
