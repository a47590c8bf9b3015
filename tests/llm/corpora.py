"""Small test corpora. All text is synthetic."""

import random
import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = "key match words line node root digest bucket draw copy verdict label part ids".split()

_EDGE_CASE_TEXT = (
    "\ufeffÜber 😀 漢字\u00a0x\u2028y \x00 İSTANBUL ΣΑΣ\r\n\r\n<|endoftext|> e\u0301\n"
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
_VOCABULARY = [
    *_SYLLABLES,
    *[a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]],
]
_FREQUENCIES = [1 / (rank + 10) for rank in range(len(_VOCABULARY))]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, length=120):
    """Generate sentences and lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _FREQUENCIES, k=length)
    separators = rng.choices([" ", ". ", ".\n"], [20, 2, 1], k=length)
    return "".join(
        word + separator for word, separator in zip(words, separators)
    ).strip()


def make_doc(doc_id, text, source="web"):
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "xx",
        "source": source,
        "n_chars": n_chars,
    }


def make_numbered_docs(texts):
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]


def edge_case_documents():
    """Return rows with nulls in each column, empty and long texts, and duplicate texts, ids and rows."""
    return [
        make_doc(1, None),
        make_doc(2, ""),
        make_doc(3, " \n\t\x0b\x0c\r "),
        make_doc(4, "one"),
        make_doc(5, _EDGE_CASE_TEXT, None),
        make_doc(6, prose("long", 30_000)),
        make_doc(7, prose("twin")),
        make_doc(8, prose("twin"), "news"),
        *[make_doc(9, prose("repeated row"))] * 3,
        make_doc(10, prose("first of an id")),
        make_doc(10, prose("second of an id")),
        make_doc(None, prose("no id"), None),
        make_doc(-(2**62), "x" * 70_000),
        dict.fromkeys(DOCUMENTS_SCHEMA.names),
    ]


def documents(spark, rows, clashing=False):
    table = pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA)
    for name in CONFLICTING_COLUMNS if clashing else []:
        table = table.append_column(name, pa.array([name] * len(rows), pa.string()))
    return spark.createDataFrame(table)


def make_labels_df(spark, labels):
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in labels]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def collect_by_id(df):
    rows = df.toArrow().to_pylist()
    assert len({row["doc_id"] for row in rows}) == len(rows)
    return {row["doc_id"]: row for row in rows}


def run_on_edge_cases(spark, operator):
    """Run a ``with_...`` operator on the edge cases, assert it preserves its input, and return the rows."""
    input_df = documents(spark, edge_case_documents(), clashing=True)
    result = operator(input_df)
    empty_result = operator(input_df.limit(0))
    assert empty_result.dtypes == result.dtypes and empty_result.isEmpty()
    table = result.toArrow()
    actual = table.select(input_df.columns).to_pylist()
    expected = input_df.toArrow().to_pylist()
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    return table.to_pylist()


def write_corpus(folder, rows, labels=()):
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENTS_SCHEMA), Path(folder) / "documents.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(list(labels), LABELS_SCHEMA),
        Path(folder) / "labels.parquet",
    )
    return str(folder)


def run_corpus_sql(folder, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
        return connection.sql(sql).to_arrow_table()
