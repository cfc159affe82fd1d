"""Predefined pipelines that run the corpus operators on a table folder with production settings.

Each pipeline takes `(spark, folder)`. Those that tokenize load their vocabulary from the
`tokenizers` folder, which defaults to the TOKENIZER_DIR environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    substr,
)

from postbag.llm import (
    bpe,
    decontamination,
    language,
    neighbours,
    scoring,
    sharding,
    simhash,
)
from postbag.llm.token_counts import PieceCounter, count_tokens
from postbag.llm.url_filter import apply_url_rules
from postbag.llm.warc_reader import read_warc
from postbag.llm.warc_writer import write_warc
from postbag.sources.scratch import Scratch, materialize
from postbag.sources.tables import table_path

CONTEXT_TOKENS = 4096

# Allow/block rules keyed by host (including subdomains) and path prefix.
SITE_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}

# DuckDB reference query for the expected output of `url_verdicts`.
URL_VERDICTS_SQL = f"""
WITH rules AS (
    SELECT rule, verdict, split_part(rule, '/', 1) AS site, rule[strpos(rule, '/'):] AS prefix
    FROM (VALUES {", ".join(map(str, SITE_RULES.items()))}) AS listed(rule, verdict)
), urls AS (
    SELECT page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# DuckDB reference query for the expected output of `archive_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[i:i + 4])::INT + 1]
            FOR i IN range(1, 161, 5)],
        '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
"""


def shard_documents(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards with equal row counts, clustered by language, source and size."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_df = load(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = sharding.assign_hilbert_shards(
        materialize(metadata_df), ["lang", "source", "size"], shards
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find documents contaminated by a benchmark item, with the item and the matching passage."""
    docs = load(spark, folder, "documents")
    benchmark = load(spark, folder, "benchmark")
    return decontamination.find_contamination(docs, benchmark)


def archive_pages(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to a new folder, then read back each record's metadata."""
    store = store or Scratch(spark).new_path()
    write_warc(load(spark, folder, "pages"), store)
    return read_warc(spark, store, payloads=False).select(
        col("fields")["page-id"].cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("fields")["refers-to-page-id"].cast("bigint").alias("refers_to"),
    )


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Find the top `k` inner-product neighbours of each embedding whose id is divisible by 20."""
    embeddings = load(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % 20 == 0)
    return neighbours.search_index(neighbours.build_index(embeddings), queries, k)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a context-tree model trained on six of seven folds."""
    return scoring.score_documents(
        load(spark, folder, "documents"), learn_from=~held_out(7)
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents transitively linked by SimHash fingerprints within Hamming distance 3."""
    groups_df = simhash.find_near_duplicate_groups(load(spark, folder, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def encoded_documents(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return checksums of both results."""
    docs = load(spark, folder, "documents")
    encoded_df = bpe.encode_documents(
        docs, load_bpe_vocabulary(tokenizers), decode=True
    )
    return encoded_df.select("doc_id", *encoding_checksums())


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with prototypes trained on three of four folds."""
    docs = load(spark, folder, "documents")
    predictions_df = language.identify_languages(docs, build_language_model(docs))
    return predictions_df.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Count SentencePiece tokens per document and flag documents that exceed the context window."""
    counter = PieceCounter.from_file(_tokenizer_path(tokenizers, "piece_bpe_32k.model"))
    counts_df = count_tokens(load(spark, folder, "documents"), counter)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by the longest site rule matching its URL. Defaults to allow."""
    rule_structs = (
        struct(lit(f"||{site}"), lit(verdict)) for site, verdict in SITE_RULES.items()
    )
    rules_df = spark.tvf.inline(array(*rule_structs)).toDF("pattern", "verdict")
    verdicts_df = apply_url_rules(load(spark, folder, "pages"), rules_df)
    rule = substr("pattern", lit(3)).alias("rule")
    return verdicts_df.select("page_id", "host", "path", rule, "verdict")


def load(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the `documents`, `benchmark`, `pages` or `embeddings` table."""
    return spark.read.parquet(table_path(folder, table_name))


def held_out(num_folds: int) -> Column:
    """Check whether a document is in the holdout fold of a deterministic `num_folds`-way split."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        2
    )


def build_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train language prototypes on the documents, holding out one of four folds."""
    return language.train_language_model(docs.filter(~held_out(4)))


def load_bpe_vocabulary(tokenizers: str | None = None) -> bpe.Vocabulary:
    """Load the 50,257-token byte-level BPE vocabulary."""
    return bpe.Vocabulary.from_file(_tokenizer_path(tokenizers, "byte_bpe_50k.json"))


def encoding_checksums() -> list[Column]:
    """Return token count and checksum columns for comparing two encodings."""
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def _tokenizer_path(tokenizers: str | None, filename: str) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], filename)
