"""Small test corpora. All texts, insults and addresses are synthetic."""

import random
from collections.abc import Iterable
from functools import cache

import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from acctlens.llm.vocabulary import resolve_tokenizer_path
from acctlens.plans.scratch import create_small_df

# Column names used by the operators, which input columns could collide with.
CONFLICTING_COLUMNS = """
bucket carried code component_id count decoded digest draw fingerprint group group_size hash hashes
host id id_key keep_id kept label lang_pred leader length license lines n_tokens offset path place
rank rejected root rows rule scope score sequence_id slice start token_ids turn vector verdict words
one_stays row text_key _salt _salts _slot
""".split()

# Tokenizer edge cases: contractions, whitespace, casing, Unicode composition and special tokens.
_EDGE_CASE_FRAGMENTS = [
    *(
        "'s",
        "'",
        "'ll",
        "'RE",
        "a",
        "A",
        "the",
        "ing",
        "aaaa",
        "1",
        "!",
        "?!",
        "<",
        "\0",
        "</w>",
    ),
    *(" ", "  ", "\n", "\t", "\x1c", "\x85", "\N{NO-BREAK SPACE}", "\N{EM SPACE}"),
    *("é", "ß", "İ", "Σ", "ΑΣ", "½", "٣", "漢字", "😀", "\N{ANGSTROM SIGN}"),
    "\N{COMBINING ACUTE ACCENT}\N{COMBINING DOT BELOW}",
    "\N{COMBINING LONG SOLIDUS OVERLAY}",
    "\N{HANGUL CHOSEONG KIYEOK}\N{HANGUL JUNGSEONG A}",
    *("<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"),
]
edge_case_texts = st.lists(
    st.lists(
        st.sampled_from(_EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join),
    min_size=1,
    max_size=20,
)


def generate_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    syllables = (
        "th",
        "an",
        "er",
        "on",
        "in",
        "ed",
        "ble",
        "tion",
        "ou",
        "sh",
        "ha",
        "re",
    )
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(0, 200_000)

# Null, empty, blank and very long texts, null and duplicate ids, and duplicate rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (5, generate_text(6, 40)),
    (None, generate_text(7, 40)),
    (None, generate_text(7, 40)),
    (None, None),
    (8, generate_text(7, 40).upper()),
    (9, "12 + 34 = 46"),
]


def create_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def encode_with_reference_tokenizer(
    tokenizer: str, texts: Iterable[str | None]
) -> list[list[int]]:
    encodings = library(tokenizer).encode_batch(
        [t or "" for t in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@cache
def library(tokenizer: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(tokenizer))


def read_stored_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    values = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pydict()
    return list(zip(*values.values()))


def label_connected_components(
    node_ids: list, edges: Iterable[tuple[int, int]]
) -> list:
    """Return the smallest non-null id in each node's component. Edges are pairs of indices."""
    components = [{node} for node in range(len(node_ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min({node_ids[node] for node in component} - {None}, default=None)
        for component in components
    ]
