"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output, and all but the last preserve the input schema. Empty input
produces empty output. See the operators in `staylake.llm` for details on how nulls, empty texts and
duplicate rows are handled.

As a script, it takes the directory containing `documents.parquet` and an output directory; see `resume`.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylake.llm.exact_dedup import drop_exact_duplicates
from staylake.llm.language_id import fit_languages, filter_known_languages
from staylake.llm.mixing import sample_mixture
from staylake.llm.near_dedup import drop_near_duplicates
from staylake.llm.packing import pack_documents
from staylake.llm.queries import read_documents
from staylake.session import build_session
from staylake.sources.scratch import materialize, release
from staylake.sources.warehouse import Table, Warehouse

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def _set_default_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set. Spark's default of 10,000 texts uses hundreds of MB off-heap."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters or match no labelled language, and fill in null `lang` values."""
    _set_default_batch_size(spark)
    return filter_known_languages(docs, fit_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id. Null text is treated as empty."""
    _set_default_batch_size(spark)
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts sharing 80% of their five-word shingles and keep each cluster's smallest id. Null ids are kept."""
    _set_default_batch_size(spark)
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, balancing sources, languages and topics. Null is treated as a rare category."""
    _set_default_batch_size(spark)
    return sample_mixture(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split and pack all documents into 4,096-token sequences, each with the same mix of sources."""
    _set_default_batch_size(spark)
    return pack_documents(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


def get_stage_table(name: str) -> Table:
    """Return the table where `resume` stores a stage's output."""
    return Table("corpus", name)


def _fingerprint_input_files(docs: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files that contain the rows of `docs`."""
    file_hash = F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return str(
        docs.select(file_hash.alias("file"))
        .distinct()
        .agg(F.bit_xor("file"))
        .first()[0]
    )


def resume(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Like `run`, but checkpoint each stage's output to a warehouse table that persists across applications.

    A stage is skipped if its table was built from its current input. An interrupted run therefore resumes at
    the unfinished stage, and a changed input file triggers a full rerun. Changes to stages or tokenizers
    are not detected and require a new warehouse.
    """
    docs = read_documents(warehouse.spark, data_dir)
    sources = (_fingerprint_input_files(docs),)
    for name, stage in STAGES:
        table = get_stage_table(name)
        new_sources, _ = warehouse.unseen_sources(table, sources)
        if new_sources:
            staged_write = warehouse.stage_replace(
                table, stage(warehouse.spark, docs, data_dir)
            )
            warehouse.publish(replace(staged_write, sources=sources))
        docs = warehouse.read(table)
        sources = warehouse.folders(table)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print how many rows each stage gave."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("warehouse", help="the root folder of the results")
    args = parser.parse_args(argv)
    warehouse = Warehouse(build_session("corpus-pipeline"), args.warehouse)
    resume(warehouse, args.data_dir)
    for name, _ in STAGES:
        print(f"{name}: {warehouse.read(get_stage_table(name)).count():,} rows")


if __name__ == "__main__":
    main()
