"""Small synthetic corpora for the tests."""

import os
import random
import re
import string
import struct
import zlib
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from tokenizers import Tokenizer

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string()},
}

# Document schema with metadata columns, for operators that use more than the text.
DOCUMENT_METADATA_SCHEMA = SCHEMAS["documents"] | {
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}

# Extra columns added to every table, named to collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "digest",
    "salt",
    "size",
    "kept",
    "leaks",
    "repeats",
    "length",
    "host",
    "odd.name",
]

SYLLABLES = "ka lo mi ne su ta ri vo pe du an el is or um é ñu ßa".split()
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed, num_words, words_per_line=0):
    """Generate ``num_words`` random words, with a line break after every ``words_per_line`` words."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    step = words_per_line or max(num_words, 1)
    return "\n".join(
        " ".join(random_words[start : start + step])
        for start in range(0, num_words, step)
    )


def make_edge_case_documents():
    """Return documents with null, empty, blank, very long and duplicate texts, and null, duplicate and extreme IDs."""
    plain_text = random_text("plain", 120, 12)
    return [
        (-(2**63), "First of all"),
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\v\f "),
        (9004, "Word"),
        (
            9005,
            "no\u00a0break \u2003 İstanbul ÉTÉ \U0001f600 \x00 \x1c e\u0301 <|endoftext|>  it's 1,0.5\r\n\r\nend.",
        ),
        (9006, random_text("long", 30_000, 9)),
        (9007, "x" * 5000),
        (9008, "la " * 400),
        (9009, plain_text),
        (9009, plain_text),
        (9009, random_text("same id", 70, 10)),
        (9010, plain_text),
        (None, plain_text),
        (None, random_text("no id", 80, 10)),
        (None, None),
    ]


def add_metadata(
    rows,
    langs=("en", "en", "de", None, "", "É"),
    sources=("a", "a", "b", "ß", None, ""),
):
    """Add a random language, a random source and the text length to each document."""
    rng = random.Random(0)
    return [
        (doc_id, text, rng.choice(langs), rng.choice(sources), len(text or "") or None)
        for doc_id, text in rows
    ]


@cache
def huge_text():
    """Return multiline text that exceeds the chunk size tasks use to process text."""
    vocabulary = random_text("huge", 20_000).split()
    rng = random.Random(0)
    return "\n".join(" ".join(rng.choices(vocabulary, k=40)) for _ in range(18_000))


def write_table(data_dir, table, rows, num_files=3, columns=None):
    """Write rows across several Parquet files and return the data directory."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True)
    schema = pa.schema(
        (columns or SCHEMAS[table]) | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
    )
    for part in range(num_files):
        records = [
            dict(zip(schema.names, [*row, *CONFLICTING_COLUMNS], strict=True))
            for row in rows[part::num_files]
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"part-{part}.parquet"
        )
    return str(data_dir)


def create_dataframe(
    spark, data_dir, rows, table="documents", num_files=3, columns=None
):
    """Create a Parquet-backed DataFrame from the rows, including ``CONFLICTING_COLUMNS``."""
    return spark.read.parquet(
        f"{write_table(data_dir, table, rows, num_files, columns)}/{table}.parquet"
    )


def read_table_rows(data_dir, table):
    """Read a table's rows as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(SCHEMAS[table])
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def query_duckdb(data_dir, sql):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    for table in SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        if path.exists():
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(sql).fetchall()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def age(doc_id):
    """Return a sort key that orders IDs ascending, with nulls last."""
    return (doc_id is None, doc_id or 0)


@cache
def library_tokenizer(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def reference_token_ids(name, text):
    """Encode the whole text with the reference tokenizer and append the EOS token ID."""
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        0,
    ]


def token_checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
