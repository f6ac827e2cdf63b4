"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

The operators take a *documents* DataFrame with an integer ``doc_id`` and a ``text`` column. Other
columns may have any name; they are ignored, or passed through by functions that return documents.
Empty input produces empty output.
"""
