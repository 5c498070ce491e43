"""The corpus operations over the tables of a data folder: ``documents``, ``pages`` and ``embeddings``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import exact_dedup, fill_in_middle, language_id, license_scan, near_dedup, page_text, personal_data, piece_tokens
from fleetlens.llm import repeated_passages as passages
from fleetlens.llm import quality_rules, sharding, source_mixing, vector_codes
from fleetlens.llm.text import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the quality verdict of every document."""
    docs = read_table(spark, data_dir, "documents")
    return quality_rules.quality_verdicts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_chars")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays for its text."""
    return exact_dedup.duplicate_groups(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return source_mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(read_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document its class of near duplicates."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network that learns from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify_languages(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's token ids and of the text decoded from them."""
    return piece_tokens.encode_documents(read_table(spark, data_dir, "documents"), piece_tokens.read_model())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of earlier ones."""
    return passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    made = fill_in_middle.rearranged_texts(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restored_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The short code of every embedding, how far it is off, and the codebooks' digest."""
    vectors = vector_codes.usable_vectors(read_table(spark, data_dir, "embeddings"))
    books = vector_codes.learn_codebooks(vectors)
    coded = vector_codes.with_label_errors(vector_codes.encode_vectors(vectors, books))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return coded.select("vec_id", F.array_join(digits, "").alias("code"), "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.learn_tagger(personal_data.sample_texts(docs)))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(counted, personal_data.KINDS), F.sha2(listed("found"), 256).alias("base_sha256"), listed("spans").alias("spans"))
