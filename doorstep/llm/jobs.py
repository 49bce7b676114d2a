"""Jobs that run each corpus operator on stored tables, given a Spark session and data directory.

The directory contains ``documents`` (doc_id, text, source, ...), ``labels`` (doc_id, quality),
``embeddings`` (vec_id, embedding, label), ``pages`` (page_id, url, html), ``conversations``
(conv_id, turn, role, text) and ``benchmark`` (item_id, text), each as ``<name>.parquet``. See each
operator's docstring for how it handles nulls and duplicate rows.
"""

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm import (
    bpe,
    embedding_dedup,
    lexical_search,
    line_dedup,
    main_text,
    mixing,
    neighbours,
    prefix_trie,
    pseudonyms,
    quality,
    simhash,
    token_files,
)
from doorstep.llm.automaton import Automaton
from doorstep.llm.token_counts import count_tokens
from doorstep.llm.vocabulary import Vocabulary
from doorstep.session import apply_default_options
from doorstep.workspace import execution_folder

log = logging.getLogger(__name__)

MIN_QUALITY = 0.5
SOURCE_WEIGHTS = (5, 2, 1)

# Spark redacts options with "secret" in their name from its logs.
KEY_OPTION = "spark.doorstep.pseudonyms.secret"
_DEFAULT_KEY = "doorstep"

# Larger batches contain more repeated words, but each Python worker holds several copies of a batch.
_OPTIONS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 * 2**20)}


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Apply the default session options and read a corpus table from Parquet."""
    apply_default_options(spark, _OPTIONS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """The tokenizer at ``path``, or else ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``."""
    return Vocabulary.load(
        path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key, or a public default suitable only for testing."""
    if key := spark.conf.get(KEY_OPTION, None):
        return key
    log.warning("%s is not set, so anyone can reverse these pseudonyms", KEY_OPTION)
    return _DEFAULT_KEY


def is_held_out() -> Column:
    """Return true for the third of document ids held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_quality_classifier(docs: DataFrame, labels: DataFrame) -> quality.Classifier:
    """Train a classifier on ``labels.quality``, excluding the held-out labels."""
    train_labels = labels.where(~is_held_out()).select(
        "doc_id", F.col("quality").alias("label")
    )
    return quality.train(docs, train_labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and its predicted label."""
    docs = read(spark, data_dir, "documents")
    score = train_quality_classifier(docs, read(spark, data_dir, "labels")).score(
        "text"
    )
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    context_tokens: int = 1024,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    counts = count_tokens(
        read(spark, data_dir, "documents"), load_vocabulary(tokenizer)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > context_tokens)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the token store, then read back each document's offset, token count and checksum."""
    token_dir = execution_folder(spark, output_dir, "tokens")
    docs = read(spark, data_dir, "documents")
    token_files.write_tokens(docs, token_dir, load_vocabulary(tokenizer), end_id=0)
    stored = token_files.read_documents(spark, token_dir)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document for a source-weighted, corpus-sized mix."""
    docs = read(spark, data_dir, "documents")
    plan = mixing.sample_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    ).plan()
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicates(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.93
) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group and a ``kept`` flag."""
    join = embedding_dedup.SubspaceJoin(min_cosine)
    groups = embedding_dedup.find_near_duplicates(
        read(spark, data_dir, "embeddings"), join
    )
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise the PII in each text, and report the number and types of replacements."""
    result = pseudonyms.pseudonymise_text("text", get_pseudonym_key(spark)).alias(
        "result"
    )
    pseudonymised = read(spark, data_dir, "documents").select("doc_id", result)
    return pseudonymised.select(
        "doc_id", "result.*", F.size("result.kinds").alias("n_replaced")
    )


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Return each row's token ``ids``, their count and digest, and a digest of the decoded text."""
    automaton = Automaton.compile(load_vocabulary(tokenizer))
    return docs.select(
        "doc_id", bpe.round_trip("text", automaton).alias("trip")
    ).select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2("trip.packed", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.ids",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    return encode_documents(read(spark, data_dir, "documents"), tokenizer).drop("ids")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content, removing navigation, ads and other boilerplate."""
    texts = main_text.extract(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(
    spark: SparkSession, data_dir: str, query_every: int = 100
) -> DataFrame:
    """Return the ten nearest neighbours of each vector whose id is a multiple of ``query_every``."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.nearest(
        vectors.where(F.col("vec_id") % query_every == 0), vectors
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its deduplicated text."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = line_dedup.apply_bitmaps(docs, line_dedup.build_keep_bitmaps(docs))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix and the tokens that sharing it would save."""
    return prefix_trie.with_end_digests(
        prefix_trie.build(read(spark, data_dir, "conversations"))
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents for each benchmark item, ranked by BM25."""
    items = read(spark, data_dir, "benchmark")
    docs = read(spark, data_dir, "documents")
    return lexical_search.rank_documents(items, docs)
