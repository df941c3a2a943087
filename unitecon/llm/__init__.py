"""Preparing text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame of documents (``doc_id``, ``text``) or pages
and reads only the columns it names, so other columns never matter. The
``jobs`` module holds one entry per operator over an export folder.
"""
