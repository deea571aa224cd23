"""Preparing text corpora for language-model training: counting tokens,
removing repeated, toxic, leaked and secret content, identifying languages,
fingerprinting documents and mixing sources.

Every operator takes DataFrames with at least ``doc_id`` and ``text`` (extra
columns are ignored) and returns a new DataFrame. ``queries`` holds the runs
over a data set folder.
"""
