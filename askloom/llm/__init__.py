"""Corpus preparation for language model training: filtering, deduplication, tokenisation and archiving.

Operators take and return DataFrames; `jobs` applies them to the tables in a data directory. Nothing
else in askloom depends on this package.

Every operator returns an empty result for empty input and reads each text in full. Tasks process a few megabytes
of text at a time, but a task needs memory of roughly 50 times the size of its largest text.
"""

from askloom.session import register_pickle_by_value

register_pickle_by_value(__name__)
