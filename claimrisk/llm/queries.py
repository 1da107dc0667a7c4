"""Entry points that run each corpus operator with production settings over a full table in a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from claimrisk.llm import (
    language,
    mixing,
    packing,
    pii,
    quality,
    search,
    sharding,
    simhash,
    tokenizing,
    toxicity,
)
from claimrisk.llm.ngram_scoring import score_texts
from claimrisk.llm.ngram_training import fit_ngram_model
from claimrisk.llm.pii_spans import PII_KINDS

SHARDS = 40
NEIGHBOURS = 5
QUERY_INTERVAL = 50
ROW_OVERHEAD_BYTES = 16
SEQUENCE_TOKENS = 2_048
TOKENIZER_FILE = "word_bpe_49k.json"


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents, weighting each source by the square root of its size."""
    documents = _table(spark, data_dir, "documents")
    return mixing.mix_sources(documents, mixing.temperature_weights(documents))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with per-kind counts and a SHA-256 digest of the base (strict pattern) spans."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    detected = pii.detect_pii(
        documents, pii.fit_pii_model(pii.generate_synthetic_examples(documents))
    )
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detected.select(
        "doc_id",
        *map(count_base_spans, PII_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, excluding the embedding itself."""
    vectors = search.quantize(_table(spark, data_dir, "embeddings"))
    return search.top_inner_products(
        vectors.where(col("vec_id") % QUERY_INTERVAL == 0), vectors, NEIGHBOURS
    )


def score_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability under a trigram model trained with one of seven folds held out."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(2, 7).alias("held_out")
    )
    model = fit_ngram_model(documents.where("NOT held_out"))
    scored = score_texts(documents, model).withColumn(
        "train_tokens", lit(model.tokens).cast("long")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into 40 shards of equal row count. Return each document's shard, slot, size and checksum."""
    sharded = sharding.shuffle_into_shards(
        _table(spark, data_dir, "documents").select("doc_id", "text"), SHARDS
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences. Return each piece's position, with a checksum instead of its token ids."""
    return packing.pack_pieces(
        tokenize_with_checksums(_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def tokenize_with_checksums(
    documents: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Split documents into pieces with the production tokenizer, each with its token ``ids`` and their checksum."""
    tokenizer_path = tokenizing.resolve_tokenizer_path(TOKENIZER_FILE)
    pieces = tokenizing.tokenize_into_pieces(
        documents, tokenizer_path, SEQUENCE_TOKENS, carried=passthrough_cols
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained with one of five folds held out."""
    documents = _table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(0, 5)
    )
    model = language.fit_language_model(documents.where("NOT held_out"))
    identified = language.identify_language(documents, model)
    return identified.select("doc_id", "held_out", "lang_pred", "score", "match_length")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with the labels of one of five folds held out."""
    documents = _table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(0, 5).alias("held_out")
    )
    model = toxicity.fit_toxicity_model(
        documents, _table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    )
    return toxicity.score_toxicity(documents, model).drop("text")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the heuristic rules and the trained quality model."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality.fit_quality_model(documents, _table(spark, data_dir, "labels"))
    return quality.score_quality(documents, model).drop("text")


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int, folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` as a string, modulo ``folds``, equals ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)
