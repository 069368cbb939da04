"""Jobs over a tables folder: each takes (spark, tables_dir) and applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from enrollview.llm import (
    decontamination,
    html_text,
    language_id,
    lm_scores,
    mixing,
    ngram_join,
    ranked_search,
    repeated_bytes,
    sharding,
    url_filter,
    vector_search,
    warc_archives,
)
from enrollview.sources.tables import read_table

#: Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
#: Ids that are sent to every task (about 16 bytes each) rather than joined by a shuffle of all texts.
MOST_BROADCAST_IDS = 4_000_000
URL_RULES = (
    url_filter.UrlRule("block", "net/"),
    url_filter.UrlRule("allow", "example.net/en/"),
    url_filter.UrlRule("block", "example.com/de/"),
    url_filter.UrlRule("allow", "org/fr/"),
)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes of each, its sources weighing 5, 2, 1 in turn."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"), SOURCE_WEIGHTS).select("doc_id", "size", "source_size", "target", "taken", "source")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl the url of every page, by rules and by templates learned from labelled documents.

    A page's url ends in the number of the document it shows; the page is bad
    if that document is labelled toxic or of low quality.
    """
    number = F.regexp_extract("url", r"/(\d{1,18})(?:/|\.html)?(?:[?#]|$)", 1).try_cast("long")
    labels = read_table(spark, tables_dir, "labels").select(F.col("doc_id").alias("shown"), ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", number.alias("shown"))
    return url_filter.judge_urls(pages.join(labels, "shown", "left"), URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that documents share with benchmark items."""
    return decontamination.benchmark_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read their records back."""
    archives = warc_archives.write_archives(read_table(spark, tables_dir, "pages"), warc_archives.archive_folder(spark))
    return warc_archives.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    return language_id.identify_languages(read_table(spark, tables_dir, "documents"), held_out)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_texts(read_table(spark, tables_dir, "pages"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight contiguous shards of near-equal bytes."""
    places = sharding.shard_places(read_table(spark, tables_dir, "documents"), SHARDS)
    return places.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good and not toxic, rather than like the others."""
    good = read_table(spark, tables_dir, "labels").filter("quality = 1 AND toxic = 0").select("doc_id", F.lit(True).alias("is_target"))
    if good.count() <= MOST_BROADCAST_IDS:
        good = F.broadcast(good)
    return lm_scores.cross_entropy_difference(read_table(spark, tables_dir, "documents").select("doc_id", "text").join(good, "doc_id", "left"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, among all."""
    return vector_search.nearest_vectors(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes, links and groups of documents that share most of their five-word n-grams."""
    return ngram_join.ngram_links(read_table(spark, tables_dir, "documents"))


def texts_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents have."""
    found = repeated_bytes.without_repeated_bytes(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match the words of each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
