"""Helpers for building small test corpora."""

import re
from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from claimrisk.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_LOWER_ASCII = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_ASCII if lower else {})
    )


def generate_text(
    num_words: int,
    seed: int,
    syllables: Sequence[str] = ("ta", "ne", "ri", "so", "lu", "me", "ka", "do"),
) -> str:
    """Generate sentences in a synthetic language built from ``syllables``."""
    rng = Random(seed)
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, duplicate rows and a duplicate id."""
    texts = [
        None,
        "",
        " \t\r\n",
        "one",
        "Two WORDS",
        "123 !!!",
        "É ß 😀 漢字\x0bend",
        "x" * 30_000,
        generate_text(30_000, 1),
    ]
    rows = [
        (doc_id, text, "xx", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    duplicate_row = (20, generate_text(80, 2), "xx", "books", 400)
    return [
        *rows,
        *[duplicate_row] * 3,
        (20, generate_text(70, 3), None, None, None),
        (None, generate_text(60, 4), "xx", None, 1),
    ]


def documents(spark: SparkSession, rows: Sequence[Sequence]) -> DataFrame:
    return create_literal_df(spark, rows, DOCUMENTS_SCHEMA)


def create_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    return documents(
        spark, [(doc_id, text, "xx", "web", 0) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output and temporary columns, plus one that needs quoting."""
    return df.withColumns(
        {name: lit("mine") for name in (*names, "_result", "odd.name")}
    )


def collect_by_doc_id(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def write_corpus_tables(output_dir: Path, rows: Sequence[Sequence]) -> str:
    """Write the documents, labels and embeddings tables with one row per document, and return the output directory."""
    ids = pa.array([row[0] for row in rows], pa.int64())
    dtypes = {
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(dtypes.items(), 1)
    }
    flags = pa.array([(0, 1, None)[i % 3] for i in range(len(rows))], pa.int32())
    vectors = pa.array(
        [[i / 7, 1] if i % 5 < 4 else None for i in range(len(rows))],
        pa.list_(pa.float32()),
    )
    conflicting_columns = {
        name: flags
        for name in ("score", "held_out", "shard", "position", "spans", "label")
    }
    pq.write_table(
        pa.table({"doc_id": ids} | columns | conflicting_columns),
        output_dir / "documents.parquet",
    )
    pq.write_table(
        pa.table([ids, *[flags] * 3], ["doc_id", "quality", "toxic", "text"]),
        output_dir / "labels.parquet",
    )
    pq.write_table(
        pa.table({"vec_id": ids, "embedding": vectors} | conflicting_columns),
        output_dir / "embeddings.parquet",
    )
    return str(output_dir)
