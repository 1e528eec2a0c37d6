"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest that outlives the job. A
new batch is reduced to one row per digest, anti-joined with the index bucket
by bucket, and what is new is appended.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.llm.common import one_space, read_documents, stage
from roadflow.session import work_path

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


class DigestIndex:
    """Digests of all texts seen so far, each with the id of the document that stays.

    ``path`` is a folder on shared storage; opening the same folder again, in
    this session or a later one, continues the index. Choose ``buckets`` once,
    so that a bucket of the expected index fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 256):
        self.spark, self.path, self.buckets = spark, path, buckets
        self.table = "digest_index_" + hashlib.sha1(path.encode()).hexdigest()[:16]
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def rows(self) -> DataFrame:
        return self.spark.table(self.table)

    def append_new(self, groups: DataFrame) -> None:
        """Add the rows of ``groups`` (digest, keep_id; a digest once) whose digest is not indexed yet."""
        new = groups.repartition(self.buckets, "digest").join(self.rows().select("digest").hint("merge"), "digest", "left_anti")
        new.select("digest", "keep_id").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)


def deduplicate(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Decide for every row of ``docs`` whether its text is new, and add the new texts to ``index``.

    Texts are equal when they are identical after each run of ASCII white
    space became one space; a null text counts as empty. An indexed document
    keeps its place; of equal new texts the smallest id stays. Returns id,
    ``digest``, ``keep_id``, ``group_size`` (rows of this batch with the text)
    and ``kept``. Rows that repeat an id stay or go together, rows without an
    id are left out, and an empty table gives no rows. Running a batch again
    gives the same decisions and appends nothing.
    """
    digests = stage(
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.unhex(F.sha2(one_space(F.col(text_col)), 256)).alias("digest")),
        "digests",
    )
    groups = stage(digests.groupBy("digest").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size")), "digest-counts")
    index.append_new(groups)
    # Stored first, so that both sides of the last join are shuffled and a
    # digest with very many copies can be split over several tasks.
    decided = stage(groups.drop("keep_id").join(index.rows(), "digest"), "digest-groups")
    return digests.join(decided, "digest").select(
        F.col("id").alias(id_col), "digest", "keep_id", "group_size", (F.col("id") == F.col("keep_id")).alias("kept")
    )


def new_index(spark: SparkSession, id_type: str = "bigint") -> DigestIndex:
    """An empty index in a new folder of the shared work folder."""
    return DigestIndex(spark, work_path(spark, "corpus", f"digest-index-{uuid.uuid4().hex}"), id_type)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text, the number of copies and the text's digest."""
    found = deduplicate(read_documents(spark, tables_dir, "doc_id", "text"), new_index(spark))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
