"""Small test corpora. All text, names, numbers and credentials are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from sortroom.operators.sizing import create_local_dataframe

SYLLABLES = (
    "an",
    "ber",
    "cor",
    "da",
    "el",
    "fin",
    "go",
    "hu",
    "is",
    "jé",
    "ko",
    "lu",
    "mar",
    "no",
    "ösh",
    "ti",
)
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "terms",
    "passages",
    "judged",
    "fitting",
    "document",
    "row",
    "original",
    "doc",
    "node",
    "label",
    "size",
    "words",
    "hash",
    "text_hash",
    "start",
    "rate",
    "copies",
    "score",
    "secrets",
    "fingerprint",
    "a.b",
)


def words(rng, count):
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed, sentences=6):
    rng = random.Random(seed)
    generated_sentences = (
        " ".join(words(rng, rng.randint(5, 14))).capitalize()
        + rng.choice([". ", ". ", ".\n"])
        for _ in range(sentences)
    )
    return "".join(generated_sentences).strip()


def create_documents_df(spark, texts):
    """Create a documents DataFrame from texts (assigned zero-based IDs) or (doc_id, text) pairs."""
    pairs = (
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    )
    return create_local_dataframe(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in pairs),
        "doc_id bigint, text string",
    )


def labels(spark, values):
    return create_local_dataframe(
        spark,
        ({"doc_id": n, "label": label} for n, label in enumerate(values)),
        "doc_id bigint, label int",
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def assert_input_columns_preserved(rows, replaced=()):
    assert rows and all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced
    )


def collect_ordered_column(df, column):
    return [
        row[column]
        for row in sorted(
            df.select("doc_id", column).collect(), key=lambda row: row.doc_id
        )
    ]


def read_column_by_id(data_dir, table, column):
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return dict(zip(arrow_table.column(0).to_pylist(), arrow_table[column].to_pylist()))


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "x",
    "\x00",
    "😀 \ufeff İß K",
    "twice the same",
    "twice the same",
    prose("long", 4000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "no id"),
    (None, None),
    (6, "twice the same"),
]
