"""Small corpora for tests. All text, addresses and personal data in them are synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "row_id",
    "count",
    "start",
    "score",
    "shard",
    "host",
    "rule",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words; different seeds share no word sequences."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("abcdefghé", k=rng.randint(2, 11))) for _ in range(n_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_every_nth_word(text: str, n: int, replacement: str = "x") -> str:
    """Return the text with every nth word replaced."""
    return " ".join(
        replacement if i % n == n - 1 else w for i, w in enumerate(text.split(" "))
    )


def words_of(text: str | None) -> list[str]:
    """Tokenize a text into lowercase words."""
    return re.findall(r"[^\x00-/:-`{-\xbf -⁯　-〿]+", (text or "").lower())


def get_shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct ``size``-word shingles; a shorter, non-empty text is one shingle."""
    words = words_of(text)
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from texts, with sequential ids from 0."""
    return spark.createDataFrame(_table("doc_id", "text", enumerate(texts)))


def labelled(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from (lang, source, text) rows, with sequential ids from 0."""
    return spark.createDataFrame(
        make_labelled_table((i, *row) for i, row in enumerate(rows))
    )


def make_labelled_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, lang, source, text) rows and add ``n_chars``."""
    fields = {"doc_id": "int64", "lang": "string", "source": "string", "text": "string"}
    table = pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )
    return table.append_column("n_chars", pc.utf8_length(table["text"]).cast("int64"))


def make_edge_case_labelled_table() -> pa.Table:
    """Build four copies of the edge-case documents, with edge-case language and source labels."""
    docs = to_tuples(make_edge_case_tables()["documents"].select(["doc_id", "text"]))
    labels = [
        ("en", "web"),
        ("en", None),
        (None, "web"),
        ("", ""),
        ("en", "web"),
        ("🙂", "web"),
    ]
    rows = [(doc_id, *labels[i % 6], text) for i, (doc_id, text) in enumerate(docs * 3)]
    table = make_labelled_table(
        rows + [(doc_id, "en", "books", text) for doc_id, text in docs]
    )
    for column in (
        *CONFLICTING_COLUMNS,
        "digest",
        "section",
        "lo",
        "pos",
        "term",
        "rank",
        "label",
        "draw",
    ):
        table = table.append_column(column, pa.array(["extra"] * len(table)))
    return table


def read(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table in ``data_dir`` as row tuples."""
    return to_tuples(
        pq.read_table(Path(data_dir, f"{table}.parquet"), columns=list(columns))
    )


def to_tuples(table: pa.Table) -> list[tuple]:
    """Convert an Arrow table to a list of row tuples."""
    return [tuple(row.values()) for row in table.to_pylist()]


def count_rows(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each distinct row, optionally selecting only ``columns``."""
    return Counter(to_tuples((df.select(*columns) if columns else df).toArrow()))


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build tables with nulls, empty and very long texts, duplicate rows and ids, and conflicting column names."""
    base_text = generate_text(1, 150)
    item_text = generate_text(2, 30)
    texts = [
        (None, base_text),
        (None, None),
        (-3, base_text.upper()),
        (1, None),
        (2, ""),
        (3, " \n\t"),
        (4, "?!"),
        (5, "Just three words"),
        (6, "just, THREE; words!"),
        (7, base_text),
        (7, base_text),
        (7, generate_text(3, 80)),
        (8, replace_every_nth_word(base_text, 75)),
        (9, f"{generate_text(4, 60_000)} {item_text}"),
        (10, "x" * 20_000),
        (11, "la " * 400),
        (12, f"“Ünï cödé” 漢字。 🙂\0 <|endoftext|> {item_text} mail ann@example.org"),
        (2**62, f"{generate_text(5, 40)} {base_text}"),
    ]
    urls = [
        (1, "https://WWW.Example.NET/en/a?b#c"),
        (1, "https://WWW.Example.NET/en/a?b#c"),
        (None, "http://example.net/EN/"),
        (2, None),
        (3, ""),
        (4, "example.net/en/"),
        (5, "http://a.net"),
        (6, "http://a.net?x=/y"),
        (7, "http://notexample.com/de/"),
        (8, "://.net/"),
        (9, "http://a.net:80/"),
        (10, "x?u=http://É.example.com/de/\n/://"),
        (11, f"http://{'a.' * 5000}org/fr/{'b/' * 5000}"),
    ]
    items = [(10, item_text), (10, item_text), (9, item_text), (None, "three words")]
    items += [(1, None), (2, "..."), (3, "la")]
    labels = [
        (None, 1),
        (5, None),
        (4, 0),
        (4, 1),
        (7, 0),
        (1, 1),
        (2, 0),
        (9, 0),
        (99, 1),
    ]
    tables = {
        "documents": _table("doc_id", "text", texts),
        "pages": _table("page_id", "url", urls),
        "benchmark": _table("item_id", "text", items),
        "labels": _table("doc_id", "toxic", labels, "int32"),
    }
    for name, table in tables.items():
        for column in CONFLICTING_COLUMNS:
            tables[name] = tables[name].append_column(
                column, pa.array(["extra"] * len(table))
            )
    return tables


def write(data_dir: Path, tables: dict[str, pa.Table]) -> str:
    """Write each table to ``data_dir`` as Parquet and return the directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _table(
    key_col: str, value_col: str, rows: Iterable[tuple], value_type: str = "string"
) -> pa.Table:
    schema = pa.schema({key_col: pa.int64(), value_col: value_type})
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
