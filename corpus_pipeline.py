"""Converts raw documents to training token ids: filter, deduplicate, pseudonymise, mix, encode.

Each stage takes a SparkSession, the previous stage's output, and the directory of the corpus
tables. All stages except the last preserve their input columns, regardless of column names.
Empty input produces empty output at every stage. Long texts are never truncated or skipped;
encoding is the most memory-intensive stage, needing about twenty times the size of the text.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm import jobs, mixing, pseudonyms, simhash
from doorstep.workspace import execution_folder, write_and_reload


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops rows rejected by the quality classifier. Null text is scored as an empty string."""
    classifier = jobs.train_quality_classifier(docs, jobs.read(spark, sf_dir, "labels"))
    return docs.where(classifier.score("text") >= jobs.MIN_QUALITY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keeps the row with the lowest id in each SimHash group. Rows with a null id are dropped.

    All texts with no words form a single group.
    """
    groups = simhash.near_duplicates(docs, shingle_words=4, max_distance=4)
    return simhash.keep_first_of_groups(docs, groups)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymises PII in every row and updates ``n_chars``. Null text stays null."""
    return pseudonyms.pseudonymise(docs, jobs.get_pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsamples or downsamples each source to its target weight. Repeated documents keep their id.

    Rows sharing an id count as one document. Rows with a null id or no words are dropped.
    """
    return mixing.sample_mix(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    ).rows()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Returns token ids per row with digests of the ids and decoded text. Null encodes as empty."""
    return jobs.encode_documents(docs)


STAGES = [
    ("quality_filter", keep_good_quality),
    ("simhash_dedup", drop_near_duplicates),
    ("pii_pseudonyms", pseudonymise),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Runs all stages on ``documents``, materialising each stage's output as Parquet."""
    run_dir = execution_folder(spark, output_dir, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
