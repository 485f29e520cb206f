"""Five-stage pipeline that converts raw documents into packed training windows.

Each stage takes a session, the previous stage's output and the tables folder, which holds the
training data for the two classifiers. All but the last only filter rows, preserving the input
columns regardless of name. Rows are not dropped for null ids, and empty input yields empty output.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from acctlens import filesystem
from acctlens.llm import queries
from acctlens.llm.columns import lower_ascii
from acctlens.llm.exact_dedup import drop_exact_duplicates
from acctlens.llm.language import drop_rejected
from acctlens.llm.packing import assemble_windows, pack_documents
from acctlens.llm.simhash import drop_near_duplicates
from acctlens.llm.toxicity import drop_toxic
from acctlens.llm.vocabulary import resolve_tokenizer_path
from acctlens.plans.scratch import ScratchChain, materialize_measured
from acctlens.session import get_or_create_session

log = logging.getLogger("corpus_pipeline")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language is uncertain, including those with null text or no letters."""
    return drop_rejected(docs, queries.language_model(spark, sf_dir))


def keep_harmless(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage anywhere, even if obfuscated. Keep null and empty text."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs, normalise=lower_ascii, keep_largest=True)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS)


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids as segments with their positions in the training windows."""
    return pack_documents(
        docs, resolve_tokenizer_path(queries.WORD_TOKENIZER), queries.WINDOW_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_harmless),
    ("exact_dedup", keep_one_exact_copy),
    ("simhash_near_dedup", keep_one_near_copy),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each output as Parquet in the shared folder."""
    docs = queries.read_table(spark, sf_dir, "documents")
    scratch_chain = ScratchChain()
    for name, stage in STAGES:
        with scratch_chain.step():
            docs, row_count = materialize_measured(
                stage(spark, docs, sf_dir), "count(*)"
            )
        log.info("%s hands over %d rows", name, row_count)
    return docs


def main(arguments: list[str] | None = None) -> None:
    """Turn a folder of documents into padded training windows."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "windows", help="Parquet table to write, which must not exist yet"
    )
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = get_or_create_session()
    if filesystem.exists(spark, args.windows):
        parser.error(f"{args.windows} already exists")
    windows = assemble_windows(run(spark, args.tables), queries.WINDOW_TOKENS)
    windows.write.parquet(args.windows)


if __name__ == "__main__":
    main()
