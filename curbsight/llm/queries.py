"""Predefined corpus queries, each applying one operator to a full table in a data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.llm import sentence_pieces
from curbsight.llm.embedding_dedup import near_duplicate_vectors
from curbsight.llm.host_reputation import UrlRule, filter_urls, url_path
from curbsight.llm.line_dedup import remove_shared_lines
from curbsight.llm.mixing import mix_sources
from curbsight.llm.pivot_search import top_inner_products
from curbsight.llm.quality import score_quality
from curbsight.llm.repeated_spans import remove_repeated_spans
from curbsight.llm.simhash import near_duplicate_groups
from curbsight.llm.supervision import is_in_fold, valid_labels
from curbsight.llm.toxicity import score_toxicity
from curbsight.operators.skew import lookup
from curbsight.workspace import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
TOKENIZER_FILE = "piece_bpe_32k.model"
# (number of folds, fold held out from training)
QUALITY_HOLD_OUT = (4, 2)
TOXICITY_HOLD_OUT = (3, 1)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(
    spark: SparkSession, data_dir: str, column: str, hold_out: tuple[int, int]
) -> DataFrame:
    """Return the valid labels in one column of ``labels``, excluding the held-out fold."""
    return valid_labels(
        read(spark, data_dir, "labels").filter(~is_in_fold(*hold_out)), column
    )


def load_tokenizer_model(spark: SparkSession, folder: str | None = None) -> bytes:
    """Load the default tokenizer model from ``folder``, falling back to ``$TOKENIZER_DIR``."""
    folder = folder or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}"
    return sentence_pieces.read_model(spark, f"{folder}/{TOKENIZER_FILE}")


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarise the result for each document."""
    return remove_repeated_spans(
        read(spark, data_dir, "documents"), min_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the blocks of lines that each document shares with an earlier document."""
    return remove_shared_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings connected by cosine similarity >= 0.95, and keep the first of each group."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings"), min_cosine=0.95)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a third of the labels held out."""
    labels = training_labels(spark, data_dir, "toxic", TOXICITY_HOLD_OUT)
    held_out = is_in_fold(*TOXICITY_HOLD_OUT).alias("held_out")
    return score_toxicity(
        read(spark, data_dir, "documents"), labels, threshold=0.7
    ).select("doc_id", held_out, "score", "predicted", "n_windows", "worst_word")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by rule, falling back to host reputation.

    A page whose path ends in a document id is joined to that document's labels, and is marked bad
    if the document is labelled toxic or low quality. Other pages are unlabelled.
    """
    pages = read(spark, data_dir, "pages")
    doc_id = F.regexp_extract(url_path(F.col("url")), r"/(\d+)(\.\w+|/)?$", 1).try_cast(
        "long"
    )
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    doc_labels = (
        read(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("bad"))
    )
    url_doc_ids = pages.select("url", doc_id.alias("doc_id")).dropna()
    return filter_urls(
        pages, lookup(url_doc_ids, materialize(doc_labels), "doc_id"), URL_RULES
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a quarter of the labels held out."""
    labels = training_labels(spark, data_dir, "quality", QUALITY_HOLD_OUT)
    held_out = is_in_fold(*QUALITY_HOLD_OUT).alias("held_out")
    return score_quality(
        read(spark, data_dir, "documents"), labels, threshold=0.7
    ).select("doc_id", held_out, "score", "predicted", "merit")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a SimHash Hamming distance <= 3, using 3-word shingles."""
    docs = read(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def best_matching_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten highest inner products for every embedding whose id is divisible by 100."""
    embeddings = read(spark, data_dir, "embeddings")
    return top_inner_products(
        embeddings.filter("vec_id % 100 = 0"), embeddings, k=10, scale=1024
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with an EOS token, decode it, and return digests of both results."""
    docs = read(spark, data_dir, "documents")
    model = load_tokenizer_model(spark)
    # Cast the whole array to a string such as "[5, 2]" to avoid allocating one string per token id.
    spaced_ids = F.btrim(
        F.replace(F.col("ids").cast("string"), F.lit(",")), F.lit("[]")
    )
    return sentence_pieces.encode_texts(
        docs, model, add_eos=True, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(spaced_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample and shuffle one epoch, weighting each source by the square root of its size."""
    return mix_sources(read(spark, data_dir, "documents"))
