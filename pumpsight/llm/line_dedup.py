"""Drop lines that many documents share, such as menus, footers and licence notes.

Only DataFrame functions run here. Each document's distinct line keys are hashed and
counted once per document, with partial counts before the shuffle, so a line that every
document holds costs one row per task. The keys to drop go back to their documents as
hashes, and each text is filtered in place, line by line, in its old order.

Defined cases: a null or empty text is one empty line. A key is the line without white
space at its ends and with A-Z in lower case; empty keys never count. Rows that repeat a
doc_id count as one document. Other columns pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .documents import join_id, read_table

MIN_DOCUMENTS = 10
MIN_KEY_CHARS = 1

_WHITE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What ``line_digests`` returns, in SQL over a view named documents.
LINE_DIGESTS_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS line_no
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
common AS (
  SELECT key AS common_key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(common_key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (WHERE common_key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common ON key = common_key GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(_WHITE)), _UPPER, _UPPER.lower())


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS,
                      min_key_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` with ``kept_text``, ``n_lines`` and ``n_dropped`` added."""
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)

    def digest(line: Column) -> Column:
        """Null for a key too short to count."""
        return F.when(F.char_length(line_key(line)) >= min_key_chars, F.xxhash64(line_key(line)))

    keys = (docs.select(join_id().alias("_id"), F.explode(F.array_distinct(F.transform(lines, digest))).alias("_key"))
            .where(F.col("_key").isNotNull()))
    repeated_ids = docs.groupBy(join_id().alias("_id")).count().where("count > 1").select("_id").limit(1)
    if not repeated_ids.isEmpty():
        keys = keys.distinct()
    common = keys.groupBy("_key").count().where(F.col("count") >= min_documents).select("_key")
    found = keys.join(common, "_key").groupBy("_id").agg(F.collect_set("_key").alias("_common"))

    joined = docs.withColumn("_id", join_id()).join(found, "_id", "left")
    kept = F.filter(lines, lambda line: ~F.coalesce(
        F.array_contains(F.col("_common"), digest(line)), F.lit(False)))
    return (joined.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("_kept", F.when(F.col("_common").isNull(), lines).otherwise(kept))
            .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
            .withColumn("kept_text", F.array_join("_kept", "\n"))
            .drop("_id", "_common", "_kept"))


def line_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped, and a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))
