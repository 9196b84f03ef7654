"""From raw documents to packed training sequences, in five stages.

    quality rules     drops texts that are too short, repetitive or not prose
    line dedup        drops lines that many documents share from all but one of them
    near duplicates   keeps one document of each group of near copies
    decontamination   drops documents that are largely benchmark text, and cuts such text from the others
    packing           tokenizes the rest into sequences of 1024 tokens

Each stage is a function of (spark, docs, tables_dir). All but the last
return the columns of `docs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import bound_batches
from quarry.llm.contamination import contaminated, find_benchmark_text, without_hits
from quarry.llm.lines import dedup_lines
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import pack_documents
from quarry.llm.quality import quality
from quarry.llm.queries import PACKING_END, PACKING_TOKENIZER, bands_of_good_documents
from quarry.llm.shared_files import open_store
from quarry.llm.tokens import tokenizer_file
from quarry.sources.lake import new_work_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    bound_batches(spark)
    return docs.where(quality(F.col("text"), bands_of_good_documents(spark, docs, tables_dir))["kept"])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that stay in another one; n_chars follows the text."""
    found = dedup_lines(docs)
    changed = {"text": F.col("lines.text"), "n_chars": F.char_length("lines.text").cast("bigint")}
    return found.select(*(changed[c].alias(c) if c in changed else found[c] for c in docs.columns))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, and all others."""
    first = near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which benchmark text makes up less than a twentieth, without that text; n_chars follows."""
    items = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    # written once: a filter on hits would search each text twice, in two Python processes per task
    found = find_benchmark_text(docs, items).checkpoint().where(F.size("hits.spans") > 0)
    found = found.select(F.col("doc_id").alias("found_id"), F.col("hits").alias("found_hits"))
    hits = found["found_hits"]
    kept = docs.join(found, docs["doc_id"] == found["found_id"], "left").where(hits.isNull() | ~contaminated(hits))
    text = without_hits(docs["text"], hits)
    rest = kept.select(*(text.alias(c) if c == "text" else docs[c] for c in docs.columns))
    return rest.withColumn("n_chars", F.char_length("text").cast("bigint")).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in training sequences."""
    return pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), PACKING_END)


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder; each stage's result is written and read again.

    A stage's files are deleted once the next stage is written. The last
    stage's files stay in the shared folder, as the result reads them.
    """
    docs, folder, earlier = spark.read.parquet(f"{tables_dir}/documents.parquet"), new_work_dir(spark, "corpus"), None
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if earlier:
            store, inner = open_store(earlier)
            store.delete_dir(inner)
        earlier = path
    return docs
