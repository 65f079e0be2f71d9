"""Prepare a text corpus for training language models.

Each operator takes DataFrames and returns a DataFrame. Documents require the columns ``doc_id``
(an integer) and ``text``. Additional columns may have any name and do not affect results. Nothing
else in the library depends on this package.
"""

from sanmetrics.tasks import register_pickle_by_value

register_pickle_by_value(__name__)
