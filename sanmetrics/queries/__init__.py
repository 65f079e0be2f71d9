"""Named queries over a dataset directory, each a function of ``(spark, data_dir)``.

A query that wraps a job runs it against a scratch warehouse in the session's shared directory
and returns what the job stored. The dataset itself is never modified.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL, used by the tests.
"""

from datetime import datetime

# Default as-of timestamp for queries, treated as the end of the dataset.
AS_OF = datetime(2024, 3, 1, 12, 5)

# Load IDs in a scratch warehouse: rows imported from the dataset, and rows written by the job.
IMPORT, RUN = "import", "run"
