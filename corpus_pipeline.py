"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from claimrisk.distributed.scratch import stash
from claimrisk.llm import language, mixing, packing, pii, queries, simhash

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on the labelled documents, relabel every document, and drop the unidentified ones."""
    return language.filter_identified_languages(
        docs.select(*DOCUMENT_COLUMNS), language.fit_language_model(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash on word 3-grams, Hamming distance <= 3)."""
    settings = simhash.SimHashSettings(shingle_words=3, max_distance=3)
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), settings)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace email and IP addresses and card and phone numbers with placeholders, and recompute ``n_chars``."""
    model = pii.fit_pii_model(pii.generate_synthetic_examples(docs))
    redacted = pii.redact_personal_data(docs.select(*DOCUMENT_COLUMNS), model)
    return redacted.withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources evenly, each in proportion to its size. Every document gets exactly one ``position``."""
    weights = mixing.count_by_source(docs)
    num_docs = mixing.total_weight(weights)
    mixed = mixing.mix_sources(
        docs.select(*DOCUMENT_COLUMNS), weights, num_docs, block_size=1, max_epochs=1
    )
    return mixing.sort_by_position(mixed, num_docs).select(
        *DOCUMENT_COLUMNS, "position"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk of token ids an offset in a 2048-token sequence.

    If the documents have a ``position`` column, they are packed in that order so the sequences preserve the source mix.
    """
    if "position" not in docs.columns:
        return packing.pack_pieces(
            queries.tokenize_with_checksums(docs), queries.SEQUENCE_TOKENS
        )
    return packing.pack_pieces(
        queries.tokenize_with_checksums(docs, ["position"]),
        queries.SEQUENCE_TOKENS,
        order="position",
    )


STAGES = [
    ("identify_language", identify_language),
    ("drop_near_duplicates", drop_near_duplicates),
    ("redact_personal_data", redact_personal_data),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet in the shared directory.

    The first stage drops null texts and texts without letters, and the second drops duplicate rows. Each stage
    also accepts these when run on its own, as well as very long texts, ties and an empty table, and handles them
    as its operator documents. Columns other than ``DOCUMENT_COLUMNS`` and the mix's ``position`` are dropped.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir))
    return docs
