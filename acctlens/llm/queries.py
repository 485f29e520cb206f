"""Corpus queries with production settings, run against a directory of Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctlens.llm import bpe
from acctlens.llm.columns import lower_ascii, text_or_empty
from acctlens.llm.exact_dedup import mark_exact_duplicates
from acctlens.llm.language import LanguageModel, fit_language_model, identify_language
from acctlens.llm.licenses import scan_licenses
from acctlens.llm.neighbours import quantise, top_inner_products
from acctlens.llm.packing import pack_documents
from acctlens.llm.simhash import near_duplicate_groups
from acctlens.llm.token_counts import count_tokens
from acctlens.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from acctlens.llm.urls import Rule, classify_urls
from acctlens.llm.vocabulary import resolve_tokenizer_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
WINDOW_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7
SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
URL_RULES = (
    Rule("allow", "org"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

# (number of folds, index of the holdout fold)
_LANGUAGE_FOLD = (4, 2)
_TOXICITY_FOLD = (3, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_holdout_fold(num_folds: int, holdout_fold: int) -> Column:
    """Return whether a row is held out for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(
        holdout_fold
    )


def language_model(spark: SparkSession, sf_dir: str) -> LanguageModel:
    documents = read_table(spark, sf_dir, "documents")
    return fit_language_model(documents.where(~_is_in_holdout_fold(*_LANGUAGE_FOLD)))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    labels = read_table(spark, sf_dir, "labels").where(
        ~_is_in_holdout_fold(*_TOXICITY_FOLD)
    )
    return fit_toxicity_model(read_table(spark, sf_dir, "documents"), labels)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's canonical digest and the known licences it matches or declares."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token id checksum."""
    documents = read_table(spark, sf_dir, "documents")
    return pack_documents(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), WINDOW_TOKENS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    documents = read_table(spark, sf_dir, "documents")
    groups = near_duplicate_groups(documents, SHINGLE_WORDS, MAX_DIFFERING_BITS)
    return groups.withColumn(
        "fingerprint", F.expr("lpad(lower(hex(fingerprint)), 16, '0')")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by quantised inner product for every 50th id."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", quantise(F.col("embedding")))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    counted = count_tokens(
        read_table(spark, sf_dir, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return counted.select(
        "doc_id",
        F.octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > WINDOW_TOKENS).alias("over_limit"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    documents = read_table(spark, sf_dir, "documents")
    return bpe.round_trip(documents, resolve_tokenizer_path(BYTE_TOKENIZER)).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the holdout labels."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return scored.select(
        "doc_id",
        _is_in_holdout_fold(*_TOXICITY_FOLD).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout fold."""
    predictions = identify_language(
        read_table(spark, sf_dir, "documents"), language_model(spark, sf_dir)
    )
    held_out = _is_in_holdout_fold(*_LANGUAGE_FOLD).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring ASCII case and keeping the largest id in each group."""
    return mark_exact_duplicates(
        read_table(spark, sf_dir, "documents"),
        normalise=lower_ascii,
        keep_largest=True,
        carry={"text_sha256": F.sha2(lower_ascii(text_or_empty("text")), 256)},
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to similarity to rule-matched URLs."""
    return classify_urls(read_table(spark, sf_dir, "pages"), URL_RULES)
