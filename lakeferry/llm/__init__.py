"""Preparing text corpora for language-model training: cleaning, deduplication, scoring, packing.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and any further columns)
and returns a DataFrame; none of them changes its input. ``queries`` applies each one to a
folder of tables with production settings.
"""
