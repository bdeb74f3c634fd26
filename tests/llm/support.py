"""Small test corpora and pure Python reference implementations of several operators."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally.
CLASHING_COLUMNS = (
    """score label n key spans data row start left shard block area host rule list
    component_id n_shingles containment segment""".split()
)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_COLUMNS})


def make_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Build a multi-partition (ID, text) DataFrame with extra columns to expose name collisions."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def random_words(rng: random.Random, n: int, alphabet: str = "abcdefghé") -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words) + 1)
        words[index : index + rng.randint(0, 1)] = random_words(rng, rng.randint(0, 1))
    return words


def shingle_set(text: str | None, width: int = 5) -> frozenset:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    n_shingles = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[start : start + width]) for start in range(n_shingles))


def run_corpus_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL over the corpus tables in `data_dir`."""
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "pages", "conversations"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return pa.table(conn.sql(sql))
