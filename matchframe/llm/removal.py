"""Dropping documents by key without moving the texts that stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.bloom import encode, may_contain
from matchframe.llm.tables import stored

#: Up to so many keys are sent to all executors, some 100 MB there.
MOST_BROADCAST = 4_000_000


def _without(documents: DataFrame, keys: DataFrame, key: str, most_broadcast: int,
             filter_bytes: int) -> DataFrame:
    count = keys.count()
    if count <= most_broadcast:
        return documents.join(F.broadcast(keys), key, "left_anti")
    listed = may_contain(encode(keys.select(F.xxhash64(key).alias("key")), count, 0.01,
                                max_bytes=filter_bytes))
    suspect = F.col(key).isNotNull() & listed(F.xxhash64(key))
    return documents.where(~suspect).unionAll(
        documents.where(suspect).join(keys, key, "left_anti").select(documents.columns))


def drop_documents(documents: DataFrame, rejected: DataFrame, repeated: DataFrame | None = None,
                   key: str = "doc_id", most_broadcast: int = MOST_BROADCAST,
                   filter_bytes: int = 64 << 20) -> DataFrame:
    """The documents whose key is not among the rejected ones.

    Up to `most_broadcast` keys are compared where the documents are. With more, a Bloom filter of at
    most `filter_bytes` lets most documents pass, and only those it may contain are joined. Of the rows
    that share one of the `repeated` keys, one stays. Rows without a key stay. `rejected` and `repeated`
    need only the key column.
    """
    def listed(table: DataFrame) -> DataFrame:
        return stored(table.select(key).where(F.col(key).isNotNull()).distinct(), "removal")

    kept = _without(documents, listed(rejected), key, most_broadcast, filter_bytes)
    if repeated is not None:
        twice = listed(repeated)
        if not twice.isEmpty():
            once = kept.join(twice, key, "left_semi").dropDuplicates([key])
            kept = _without(kept, twice, key, most_broadcast, filter_bytes).unionAll(once)
    return kept.select(documents.columns)
