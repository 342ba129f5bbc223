"""Text corpus preparation: filtering, deduplication, decontamination, token counts, mixing
and web archives.

Every operator takes DataFrames with a ``doc_id`` and a ``text`` column (``pages`` for web
archives) and names its columns explicitly, so extra columns of the input never clash with
its own. Null texts count as empty, and an empty table gives an empty result with the same
columns. ``doc_id`` identifies a document: rows that repeat an id are the same document.
"""
