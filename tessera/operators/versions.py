"""History of keyed records: which value each one held, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.messages import MESSAGE_ID
from tessera.operators.ordered import ordered_blocks, with_neighbour


def record_history(records: DataFrame, path: str) -> DataFrame:
    """One row for each unbroken time in which an id of a table held one word.

    ``records`` has table_name, id, word, ts and the message columns. A record holds
    from its ``ts`` on, in whatever order the messages arrived; of those with the same
    table, id and ``ts``, the last by topic, part and offset counts. Returns table_name,
    id, word, valid_from, valid_to (null for the word that still holds). ``path`` is a
    new folder for the steps between. An id of any number of records is spread over tasks.
    """
    owner = F.struct("table_name", "id").alias("owner")
    last = records.groupBy(owner, "ts").agg(F.max_by("word", F.struct(*MESSAGE_ID)).alias("word"))
    blocks = ordered_blocks(last, ["owner", "ts"], f"{path}/records")
    before = with_neighbour(blocks, "owner", "ts", "word", "before")
    before.where("before IS NULL OR before <> word").drop("before").write.parquet(f"{path}/changes")
    changes = records.sparkSession.read.parquet(f"{path}/changes")
    ended = with_neighbour(changes, "owner", "ts", "ts", "valid_to", following=True)
    return ended.select("owner.table_name", "owner.id", "word", F.col("ts").alias("valid_from"), "valid_to")
