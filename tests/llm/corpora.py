"""Helpers for building small synthetic test corpora."""

import random

import duckdb

from pricetrail.plans.constants import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row entry document count size weight group first start key digest id region shingle words "
    "sequence cleaned graded listed_id _range _salt"
).split()


def generate_text(n_words, seed, vocabulary=50_000):
    """Generate a text of random words, nearly all distinct with the default vocabulary size."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(vocabulary):x}" for _ in range(n_words))


def replace_random_words(text, n_edits, seed):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.getrandbits(40):x}"
    return " ".join(words)


def documents(spark, rows, schema=DOCUMENT_SCHEMA):
    """Create a DataFrame from tuples, or from texts that are assigned IDs starting at 0.

    Extra columns are added to expose name collisions with the operators' internal columns.
    """
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    extra_columns = (f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return create_small_df(spark, rows, schema).selectExpr("*", *extra_columns)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_query_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(actual, folder, query):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{folder}/documents.parquet'"
        )
        expected = connection.execute(query).fetchall()
    assert sorted(map(tuple, actual.collect())) == sorted(expected)
