"""How many parts the hashes of a corpus are dealt into.

This stays apart from ``hashing``, which travels to the Python workers with all that it imports.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

#: Text whose hashes one part of the hash space may hold.
PART_BYTES = 1 << 26


def parts_for(docs: DataFrame) -> int:
    """Into how many parts the hashes of all texts are dealt: as many as shuffles have, and more for large corpora."""
    held = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(held / PART_BYTES))


def by_part(rows: DataFrame, parts: int) -> GroupedData:
    """Postings grouped by part, spread over as many tasks as there are parts."""
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(parts, "part") if parts > usual else rows).groupBy("part")
