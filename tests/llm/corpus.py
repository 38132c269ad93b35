"""Helpers for building small test corpora and checking results. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from roadtally.llm.tables import SCHEMAS
from tests.helpers import explain_plan

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def text_strategy(*fragments: str) -> st.SearchStrategy[str]:
    """Return a Hypothesis strategy for arbitrary concatenations of the given fragments."""
    return st.lists(st.sampled_from(fragments)).map("".join)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    ids, texts = list(zip(*rows)) or [(), ()]
    return spark.createDataFrame(
        pa.table(
            {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
        )
    )


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a column with the sentinel value ``mine`` for each name, plus one whose name needs quoting."""
    return df.select("*", *(lit("mine").alias(name) for name in (*names, "odd.name")))


def assert_columns_preserved(result: DataFrame, *names: str) -> None:
    assert len(set(result.columns)) == len(result.columns)
    assert {
        value for row in result.select(*names, "`odd.name`").collect() for value in row
    } == {"mine"}


def collect_by_doc_id(result: DataFrame) -> dict:
    return {row.doc_id: row for row in result.collect()}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_no_python_udf_or_cross_join(df: DataFrame) -> None:
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", explain_plan(df)
    )
