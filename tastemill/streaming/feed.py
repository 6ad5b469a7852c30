"""The deduplicated stream of plays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.sides import PAIR
from tastemill.sources.tables import Tables


def read_deduplicated_plays(
    tables: Tables, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the play log without redeliveries and without plays that lack a user or track.

    There is no watermark: a redelivery looks exactly like a late play, and both may come at any time.
    """
    stream = tables.stream("play_log", files_per_batch).dropna(subset=PAIR)
    is_first_udf = F.arrow_udf(
        _is_first_local_occurrence, "boolean"
    ).asNondeterministic()
    return stream.filter(is_first_udf("play_id")).dropDuplicates(["play_id"])


def _is_first_local_occurrence(play_ids: pa.Array) -> pa.Array:
    """Flag the first occurrence of each id in an Arrow batch, so that mass redeliveries do not skew one task.

    Streams have no built-in map-side deduplication before the shuffle. Only the ids leave the JVM for this.
    """
    is_first = np.zeros(len(play_ids), dtype=bool)
    is_first[np.unique(play_ids, return_index=True)[1]] = True
    return pa.array(is_first)
