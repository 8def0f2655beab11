"""Small test corpora. All texts, pages and toxic words in this directory are synthetic."""

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

DOCUMENTS_SCHEMA = pa.schema(
    dict(doc_id=pa.int64(), text=pa.string(), lang=pa.string(), source=pa.string())
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key words count score block host token row rank hash place path size".split()
)

_TOXIC_WORDS = ["zorkish", "Zorkface", "vrax!", "«QUÖB»"]
_SYLLABLES = "ba ce di fo gu la me ni po ru sa te".split()
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def generate_prose(rng: random.Random, num_words: int) -> str:
    """Generate sentences and paragraphs of random pseudo-words."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    separators = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 8, 2], k=num_words)
    return (
        "".join(word + sep for word, sep in zip(words, separators)).rstrip(" ,.\n")
        + "."
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, long or unusual Unicode text, and null or duplicate IDs."""
    rng = random.Random(7)
    duplicate_text = generate_prose(rng, 40)
    return [
        (-5, None),
        (9001, ""),
        (9002, " \t\r\n\x0b\x0c"),
        (9003, "One"),
        (9004, "ÀB\u00a0c\x1cd \x00 😀 e\u0301 İ\u2003 中文 a\x85 b"),
        (9005, generate_prose(rng, 30_000)),
        (9006, "x" * 20_000),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, generate_prose(rng, 30)),
        (None, generate_prose(rng, 25)),
        (None, None),
        (2**62, duplicate_text.upper()),
    ]


def generate_toxic_text(rng, num_words, num_toxic_words):
    words = generate_prose(rng, num_words).split(" ")
    for _ in range(num_toxic_words):
        words.insert(rng.randrange(len(words)), rng.choice(_TOXIC_WORDS))
    return " ".join(words)


def generate_toxic_corpus(seed, num_docs):
    """Generate (doc_id, text) rows in which every eighth document is toxic."""
    rng = random.Random(seed)
    texts = (
        generate_toxic_text(rng, rng.randint(20, 300), 0 if n % 8 else 4)
        for n in range(num_docs)
    )
    return list(enumerate(texts))


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def create_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, lang, source]) rows and add conflicting columns."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    docs = spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA))
    return with_conflicting_columns(
        docs.withColumn("n_chars", length("text").cast("long"))
    )


def create_pages_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    schema = pa.schema(dict(page_id=pa.int64(), url=pa.string(), html=pa.string()))
    records = [dict(zip(schema.names, row)) for row in rows]
    return with_conflicting_columns(
        spark.createDataFrame(pa.Table.from_pylist(records, schema))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWER))


def collect_multiset(result: DataFrame | pa.Table) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def run_sql(sql: str, data_dir: str, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{Path(data_dir, name)}.parquet'")
        for name, table in extra_tables.items():
            conn.register(name, table)
        return conn.sql(sql).to_arrow_table()
