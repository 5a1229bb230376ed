"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "\n\n",
    "one",
    "Two words",
    "  padded   with\tblanks \r\n and lines\n\nand lines\nand lines",
    "no break or\u0085ascii\u001cspace here",
    "İstanbul ΟΔΟΣ Straße é ǅ ﬁn 日本語のテキスト 🙂🙂 \U0001fae8 \x00 nul",
    "it's they'RE 12,345.67 #$% a|b <tag> *&*",
    "<|endoftext|>glued<|startoftext|> <|ENDOFTEXT|>",
    "again and again and again and again",
    "x" * 5000,
]
# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "document original score kept label key rare block lines hashes suspects surplus chunk pattern edits once "
    "fingerprint component count _hash _word a.b `c`"
).split()


def generate_text(rng: random.Random, num_words: int, vocab_size: int = 3000) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    syllables = "ba ke mi no ru sa te vi lo da fu ge ha ji po".split()

    def generate_word() -> str:
        word_id = int(vocab_size ** rng.random())
        return "".join(
            syllables[word_id // 15**i % 15] for i in range(3) if word_id >= 15**i
        )

    return " ".join(generate_word() + "." * (i % 9 == 8) for i in range(num_words))


def assign_ids(
    texts: Iterable[str | None], first: int = 0
) -> list[tuple[int | None, str | None]]:
    return list(enumerate(texts, first))


def generate_edge_case_rows(seed: int = 0) -> list[tuple[int | None, str | None]]:
    """Generate rows with edge-case and very long texts, a null id, and a duplicate row, id and text."""
    rng = random.Random(seed)
    text_a, text_b, text_c = (generate_text(rng, 80) for _ in range(3))
    extra_rows = [
        (None, text_a),
        (100, text_b),
        (100, text_b),
        (100, text_c),
        (101, text_c),
        (102, generate_text(rng, 30_000)),
    ]
    return assign_ids(EDGE_CASE_TEXTS) + extra_rows


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with extra columns that exercise name collisions and quoting."""
    extra_columns = {name: F.lit(name) for name in CLASHING_COLUMNS}
    return create_df(spark, "doc_id long, text string", rows).withColumns(extra_columns)


def write_data_folder(
    folder: Path,
    documents: Sequence,
    labels: Sequence = (),
    benchmark: Sequence = (),
    conversations: Sequence = (),
) -> str:
    long_type = pa.int64()
    int_type = pa.int32()
    string_type = pa.string()
    tables = {
        "documents": (documents, {"doc_id": long_type, "text": string_type}),
        "labels": (
            labels,
            {"doc_id": long_type, "quality": int_type, "toxic": int_type},
        ),
        "benchmark": (benchmark, {"item_id": long_type, "text": string_type}),
        "conversations": (
            conversations,
            {
                "conv_id": long_type,
                "turn": long_type,
                "role": string_type,
                "text": string_type,
            },
        ),
    }
    for name, (rows, schema) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(schema, row, strict=True)) for row in rows], pa.schema(schema)
        )
        for extra_column in ("score", "held_out", "document", "label", "position"):
            table = table.append_column(
                extra_column, pa.array([extra_column] * len(table), string_type)
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{folder}/{table_name}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def tokenize(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace, lowercasing only A-Z."""
    return [word.decode() for word in (text or "").encode().lower().split()]
