"""Join helpers that broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countflow.session import ensure_checkpoint_dir

# Largest side, in rows, that is shipped whole to every task. An hourly weather
# series of one station holds about 8,800 rows per year.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    The candidate side is first checkpointed to the shared checkpoint folder,
    so it is computed once: the row count reads the stored rows, and so does
    the join. Beyond the limit the stored rows are joined by a shuffle join,
    which adaptive execution can still split when one key is hot.
    """
    ensure_checkpoint_dir(df.sparkSession)
    stored = df.checkpoint()
    rows = stored.limit(max_rows + 1).count()
    return F.broadcast(stored) if rows <= max_rows else stored
