"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.builders import make_df
from tickerloom.llm.tokens import get_tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = "size offset shard version label id of row rank lot score kept part ids start a.b".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "é📈 中文\u00a0ß",
    "1, 2.\x0b3\x1c4\x00",
    "<|endoftext|> It's  .\r\n",
]


def generate_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a three-partition DataFrame with extra columns from full or partial (doc_id, text, lang, source) tuples."""
    records = [dict(zip(("doc_id", "text", "lang", "source"), row)) for row in rows]
    return with_conflicting_columns(
        make_df(spark, records, DOCUMENTS_SCHEMA).repartition(3)
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_token_ids(
    tokenizer_name: str, texts: list[str | None], end_token_id: int
) -> list[list[int]]:
    """Encode each full text directly with the tokenizer and append ``end_token_id``."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_token_id]
        for text in texts
    ]


def token_ids_to_bytes(token_ids: list[int]) -> bytes:
    return np.array(token_ids, "<u4").tobytes()
