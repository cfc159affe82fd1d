"""Small test corpora and helpers. All texts are synthetic, and some are intentionally garbled."""

import os
import random

import duckdb

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "7",
    "one",
    "two words",
    "  Leading and trailing  spaces   ",
    "UPPER lower ÄÖÜ İstanbul ǅ ß",
    "it's we'll they'VE '' 'l",
    "nul\x00inside and\x1cseparators\x85\xa0\u2028\u3000end",
    "漢字とかな 한국어 العربية हिन्दी e\u0301",
    "😀👨‍👩‍👧 \U0010ffff \ufffd ▁ ▁▁x",
    "a<|endoftext|> <|endoftext|><|endoftext <s> </s> <unk> <0x41>",
    "x" * 5000,
    "ab " * 4000,
    " " * 300 + "-" * 3000 + "\n" * 700 + "é" * 1500,
]

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly ou wh".split(),
    "de": "sch ein ch ung pf ü ge zu keit lich ö ß ie ver".split(),
    "es": "ción ñ os as que ado rr ll mente í ja ue ez co".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate random pseudo-words from syllables typical of `lang`."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents_df(spark, texts, partitions: int = 3):
    """Build a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, list(enumerate(texts))).repartition(
        partitions
    )


def with_conflicting_columns(df):
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = """
        row key weight range position first shard slot curve_index axis_0 steps score guess
        lang_pred fingerprint component_id token_ids decoded n_tokens held_out learn feature
        item_id part words host path token pattern verdict content page vector length rank a.b
    """
    return df.selectExpr(
        "*", *(f"'extra' as `{name}`" for name in column_names.split())
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect the rows as dicts indexed by `key`, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def read_texts(data_dir: str, table: str = "documents") -> dict[int, str]:
    """Read a Parquet table as a mapping from ID to text."""
    return dict(
        duckdb.sql(f"SELECT #1, text FROM '{data_dir}/{table}.parquet'").fetchall()
    )


def query_pages(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the `pages` table in `data_dir` and return the rows."""
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
    return connection.sql(sql).fetchall()


def tokenizer_file(name: str) -> str:
    """Return the path to a public tokenizer vocabulary file."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
