"""From raw documents to token files, in five stages.

Each stage gets what the stage before it kept, written as Parquet and read again, and works
on all of it:

1. quality rules: documents with outlying text statistics go
2. near copies: of each group of similar documents, one stays
3. decontamination: documents that hold a benchmark item go
4. source mix: documents are left out or repeated so that sources meet their target shares
5. token files: the mix is tokenised and written in its training order; the result is an index
   of the files

``run(spark, tables_dir)`` applies them to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpsight.llm import decontamination, jaccard_join, quality_rules, source_mix, token_files
from pumpsight.llm.documents import read_table
from pumpsight.session import fresh_work_dir, materialize


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return quality_rules.keep_good_documents(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jaccard_join.keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_leaking_documents(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mix.training_stream(docs)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files to a new folder under spark.checkpoint.dir; ``folder`` names it.

    ``docs`` is a table as read from its files, and documents keep the order in which it is
    stored: by file, then by row. Rows that come from no file are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = materialize(docs, "training-order")
    folder = fresh_work_dir(spark, "token-files")
    path = F.col("_metadata.file_path")
    # File numbers have five digits or more, so a longer path comes later.
    order = [F.length(path), path, F.col("_metadata.row_index")]
    token_files.write_token_files(docs, token_files.default_tokenizer(), folder, order=order)
    return token_files.read_token_files(spark, folder, digests=True).withColumn("folder", F.lit(folder))


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("decontamination", decontaminate),
    ("source mix", mix),
    ("token files", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
