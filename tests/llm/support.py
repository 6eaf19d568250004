"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tidemark.operators.staging import create_control_table
from tidemark.statements import read_job_sql

TABLES = ("documents", "benchmark", "labels", "pages", "embeddings", "conversations")

# Names that collide with the operators' internal columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "key",
    "KEY_",
    "row",
    "number",
    "fingerprint",
    "leads",
    "_salt",
    "words",
    "a.b",
    "c`d",
)


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sha vo ne di pa"
) -> str:
    """Generate deterministic text made of random pseudo-words."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, blank, long and non-ASCII texts, and null and duplicate ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (903, "one"),
        (904, "Ünï CÖDE 漢字 😀 İ\x00\x1c\x85 end"),
        (905, generate_text(905, 30_000)),
        (906, "x" * 50_000),
        (907, generate_text(907, 40)),
        (907, generate_text(907, 40)),
        (907, generate_text(908, 40)),
        (None, generate_text(909, 40)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus columns with conflicting names."""
    return with_conflicting_columns(
        create_control_table(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each name in ``CONFLICTING_COLUMNS``."""
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching ``tests.support.collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_reference_sql(data_dir: str, job: Callable) -> pa.Table:
    """Run the job's reference SQL in DuckDB and return the result."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(read_job_sql(job)).to_arrow_table()
