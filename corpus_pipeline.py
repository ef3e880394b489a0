"""Turn raw documents into shuffled training tokens: filter, deduplicate, mix and tokenize.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. Its
output is written as Parquet and read back as the next stage's input. Every stage except the last
returns only the columns of ``documents``. All stages accept an empty table.

Usage: ``python corpus_pipeline.py DATA OUTPUT``.
"""

import uuid
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbsight.llm import queries
from curbsight.llm.line_dedup import remove_shared_lines
from curbsight.llm.mixing import mix_sources
from curbsight.llm.quality import score_quality
from curbsight.llm.queries import DOCUMENT_COLUMNS
from curbsight.llm.sentence_pieces import encode_texts
from curbsight.llm.simhash import near_duplicate_groups
from curbsight.session import build_session
from curbsight.sources import files
from curbsight.workspace import scratch_scope, temporary_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, and rows with a null id.

    Null and empty texts are scored like any other. Duplicate rows are all kept or all dropped.
    """
    labels = queries.training_labels(spark, sf_dir, "quality", queries.QUALITY_HOLD_OUT)
    return _filter_docs_by_id(docs, score_quality(docs, labels).filter("predicted = 1"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents left empty.

    ``n_chars`` is recomputed for shortened texts. Null and empty input texts are kept unchanged.
    """
    is_unchanged = F.col("n_lines_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    deduped = remove_shared_lines(docs.select(*DOCUMENT_COLUMNS))
    deduped = deduped.filter(
        is_unchanged | (F.col("n_lines_removed") < F.col("n_lines"))
    )
    return deduped.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate group.

    Null, empty and blank texts form a single group. Exact duplicate rows are also removed.
    """
    groups = near_duplicate_groups(docs, shingle_words=3, max_distance=3)
    return _filter_docs_by_id(docs, groups.filter("doc_id = component_id")).distinct()


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle the documents, weighting each source by the square root of its size.

    A document may appear any number of times with the same id. Null is treated as its own source.
    """
    return mix_sources(docs.select(*DOCUMENT_COLUMNS)).select(*DOCUMENT_COLUMNS)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``ids``, ``n_tokens`` and the decoded text's hash.

    A null or empty text encodes to just the EOS token.
    """
    encoded = encode_texts(
        docs, queries.load_tokenizer_model(spark), add_eos=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_shared_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage writes Parquet to ``OUTPUT/NAME`` and then frees its scratch space. Rerunning with
    the same ``output`` resumes after the last stage with a ``_SUCCESS`` file. Use a new ``output``
    if the documents change; a different data directory is rejected. Nothing in ``output`` is
    overwritten. If ``output`` is omitted, stage outputs are kept until the application ends.
    """
    output = output or temporary_folder(spark, "corpus")
    _claim_output_dir(spark, output, sf_dir)
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{output}/{name}"
        if not files.exists(spark, f"{path}/_SUCCESS"):
            staging_path = f"{path}.{uuid.uuid4().hex}.draft"
            with scratch_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(staging_path)
            files.move(spark, staging_path, path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's output row count."""
    parser = ArgumentParser(
        description="Filter, deduplicate, mix and encode a text corpus."
    )
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run(spark, args.data_dir, args.output)
    for name, _ in STAGES:
        stage_df = spark.read.parquet(f"{args.output}/{name}")
        print(f"{name:20}{stage_df.count():>16,}")


def _claim_output_dir(spark: SparkSession, output: str, sf_dir: str) -> None:
    """Mark an unused ``output`` with its source path; raise if the marker is missing or differs."""
    marker = f"{output}/_origin"
    source_path = files.qualify_path(spark, sf_dir)
    if not any(
        files.exists(spark, f"{output}/{name}") for name in ("_origin", *dict(STAGES))
    ):
        files.create(spark, marker, source_path)
    if not files.exists(spark, marker) or files.read_text(spark, marker) != source_path:
        raise ValueError(
            f"{output} is not marked as made from {sf_dir}; choose another output"
        )


def _filter_docs_by_id(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    ids = selected_docs.select("doc_id").hint("shuffle_hash")
    return docs.select(*DOCUMENT_COLUMNS).join(ids, "doc_id", "semi")


if __name__ == "__main__":
    main()
