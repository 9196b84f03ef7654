"""The corpus operators applied to whole tables in one folder, with production parameters.

Each function takes (spark, tables_dir) and returns one row per document or
page: counts, digests and decisions derived from its operator's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import bound_batches
from quarry.llm.contamination import contaminated, find_benchmark_text, words_hit
from quarry.llm.language import fit_languages, language
from quarry.llm.licenses import find_licenses
from quarry.llm.lines import dedup_lines
from quarry.llm.mixing import mix_sources
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.personal_data import KINDS, fit_spans, personal_data
from quarry.llm.phrases import collocations
from quarry.llm.quality import Band, fit_bands, quality
from quarry.llm.resampling import resample
from quarry.llm.shared_files import passing_folder
from quarry.llm.token_files import read_token_files, write_token_files
from quarry.llm.tokens import tokenizer_file
from quarry.llm.web_archive import read_archives, write_archives

PACKING_TOKENIZER, PACKING_END = "byte_bpe_50k.json", 2
FILE_TOKENIZER, FILE_END = "word_bpe_49k.json", 1
LANGUAGE_PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def bands_of_good_documents(spark: SparkSession, documents: DataFrame, tables_dir: str) -> list[Band]:
    """Compression bands learned from documents that the table of labels marks as good."""
    return fit_bands(documents, _table(spark, tables_dir, "labels").where("quality = 1"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, compression ratios and the quality verdict of every document."""
    documents = _table(spark, tables_dir, "documents")
    bands = bands_of_good_documents(spark, documents, tables_dir)
    return documents.select("doc_id", quality(F.col("text"), bands).alias("q")).select("doc_id", "q.*")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of every document, lines dropped as shared with others, and the digest of the rest."""
    lines = dedup_lines(_table(spark, tables_dir, "documents")).select("doc_id", "lines")
    return lines.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that stem from benchmark items, and whether they contaminate it."""
    found = find_benchmark_text(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    hits = F.col("hits")
    return found.select(
        "doc_id",
        hits["n_words"].alias("n_words"),
        words_hit(hits).alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(hits["items"], ","), 256).alias("items_sha256"),
        contaminated(hits).alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 1024 tokens."""
    documents = _table(spark, tables_dir, "documents")
    packed = pack_documents(documents, tokenizer_file(PACKING_TOKENIZER), PACKING_END)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token ids of every document as read back from bit-packed token files."""
    documents = _table(spark, tables_dir, "documents")
    with passing_folder(spark, "token-files") as folder:
        files = write_token_files(documents, folder, tokenizer_file(FILE_TOKENIZER), FILE_END)
        ids = F.col("ids")
        return read_token_files(spark, files).select(
            "doc_id", "start", (F.octet_length(ids) / 4).cast("bigint").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
        ).checkpoint()


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, digest and record type of every page as read back from web archives."""
    with passing_folder(spark, "web-archives") as folder:
        archives = write_archives(_table(spark, tables_dir, "pages"), folder)
        return read_archives(spark, archives).where("last").select(
            "page_id", "payload_bytes", F.col("digest").alias("payload_digest"), "record_type", "refers_to"
        ).checkpoint()


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of every document: counts by pattern and the place of every span."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = documents.select("doc_id", personal_data(F.col("text"), fit_spans(documents), documents).alias("found"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found.base", lambda span: span["kind"] == kind)).cast("bigint")

    return found.select(
        "doc_id", *(counted(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed("found.base"), 256).alias("base_sha256"), listed("found.spans").alias("spans"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from learning."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(documents.where(~held_out), tokenizer_file(LANGUAGE_PIECES))
    predicted = documents.select(
        "doc_id", held_out.alias("held_out"), language(F.col("text"), model, documents).alias("found")
    )
    return predicted.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def license_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and blocks of documents that are license texts or notices."""
    return find_licenses(_table(spark, tables_dir, "documents"))


def duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingles of every document and the group of near duplicates that it belongs to."""
    found = near_duplicates(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document, its source's size and target, and how many of its words the mix takes."""
    documents, mix = mix_sources(_table(spark, tables_dir, "documents"))
    taken = mix.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "doc_id", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("bigint")).alias("taken")
    )


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much every document resembles the benchmark, and its rank among those drawn."""
    return resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(_table(spark, tables_dir, "documents"))
