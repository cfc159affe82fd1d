"""Pipeline from raw documents to token IDs. Usage: python corpus_pipeline.py TABLES OUTPUT.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes
the full output of the previous stage. Filter stages return the retained rows unchanged, including
any extra columns. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from postbag.llm import bpe, decontamination, language, plans, simhash
from postbag.session import start_session
from postbag.sources import files
from postbag.sources.scratch import Scratch


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in the corpus.

    Rows are not dropped for a missing language label, and duplicate rows get the same result.
    """
    return language.keep_known_languages(docs, plans.build_language_model(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the lowest ID per near-duplicate group.

    Null and empty texts form a single group. Rows with a null ID are retained.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a benchmark item.

    Null and empty texts are retained. Rows sharing an ID, even null, are kept or dropped together.
    """
    return decontamination.drop_contaminated(
        docs, plans.load(spark, sf_dir, "benchmark")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs, with checksums of the IDs and of the decoded text.

    Null or empty text produces no tokens.
    """
    encoded_df = bpe.encode_documents(docs, plans.load_bpe_vocabulary(), decode=True)
    return encoded_df.select("doc_id", *plans.encoding_checksums(), "token_ids")


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, store: str | None = None) -> DataFrame:
    """Run all stages on the documents, checkpointing each stage's output as Parquet under `store`.

    A rerun with the same `store` resumes after the last completed stage.
    """
    store = store or Scratch(spark).new_path()
    docs = plans.load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        attempt_prefix = f"{store}/{name}/attempt-"
        if not files.glob_paths(spark, f"{attempt_prefix}*/_FINISHED"):
            path = (
                f"{attempt_prefix}{len(files.glob_paths(spark, f'{attempt_prefix}*'))}"
            )
            stage(spark, docs, sf_dir).write.parquet(path)
            files.touch(spark, f"{path}/_FINISHED")
        marker_path = min(files.glob_paths(spark, f"{attempt_prefix}*/_FINISHED"))
        docs = spark.read.parquet(marker_path.removesuffix("/_FINISHED"))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=run.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="the folder that gets each stage's result")
    arguments = parser.parse_args()
    run(start_session(), arguments.tables, arguments.output)
