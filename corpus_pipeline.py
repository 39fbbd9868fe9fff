"""Prepare a training corpus: five stages from raw documents to a source mix.

Each stage takes (spark, docs, folder) and returns a DataFrame, written as
parquet and read again as the next stage's input. The last returns the mix:
how often each remaining document is taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.common import materialise
from reelstat.llm.decontamination import drop_contaminated
from reelstat.llm.line_dedup import drop_common_lines
from reelstat.llm.mixing import mix_sources
from reelstat.llm.near_dedup import keep_one_of_each
from reelstat.llm.quality import keep_good
from reelstat.sources.tables import read_table


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs, read_table(spark, folder, "labels"))


def remove_common_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Columns other than the text travel in one struct, where no name of theirs can clash."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    cleaned = drop_common_lines(docs.select("doc_id", "text", rest.alias("rest")))
    new = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return cleaned.select(*[new.get(c, F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(docs)


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("line dedup", remove_common_lines),
    ("near-duplicate removal", remove_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mix", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
