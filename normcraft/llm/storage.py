"""Intermediate results kept in the cluster's shared folder.

A job that needs a result more than once writes it as a Parquet table under
``spark.checkpoint.dir`` and reads it back. The table outlives every executor, so a
lost machine costs only the tasks it was running, and the plan above it stays short.
"""

from __future__ import annotations

from normcraft.sources.storage import materialize, new_folder

__all__ = ["materialize", "new_folder"]
