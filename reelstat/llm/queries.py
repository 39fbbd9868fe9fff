"""The corpus operators applied to whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import (
    decontamination,
    exact_dedup,
    lexical_search,
    line_dedup,
    main_text,
    mixing,
    near_dedup,
    passage_dedup,
    personal_data,
    quality,
    simhash,
    toxicity,
)
from reelstat.session import new_run_folder
from reelstat.sources.tables import read_table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    return passage_dedup.drop_repeated_passages(read_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = line_dedup.drop_common_lines(read_table(spark, folder, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    found = decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = exact_dedup.open_index(spark, new_run_folder(spark, "digest-index"), buckets)
    return exact_dedup.add_documents(read_table(spark, folder, "documents"), index, buckets)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    return near_dedup.link_near_duplicates(read_table(spark, folder, "documents"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    return personal_data.span_report(personal_data.find_personal_data(read_table(spark, folder, "documents")))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")).drop("_row")


def simhash_copies(spark: SparkSession, folder: str) -> DataFrame:
    return simhash.link_by_simhash(read_table(spark, folder, "documents"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    return lexical_search.search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
