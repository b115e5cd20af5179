"""From raw documents to token ids for training.

Each stage takes the documents that the one before it kept:

1. ``toxicity`` removes documents that a classifier, fitted on the labelled ones, finds toxic.
2. ``exact_copies`` keeps one of the documents that are equal without white space.
3. ``near_copies`` keeps one of each class of documents that differ in at most a fifth of their words.
4. ``benchmark_passages`` removes documents that hold ten consecutive words of a benchmark item.
5. ``token_ids`` adds the ids of the SentencePiece model in the folder TOKENIZER_DIR.

    run(spark, "/data/corpus").write.parquet("/out/tokens")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.decontamination import drop_contaminated
from supportlens.llm.exact_dedup import drop_copies
from supportlens.llm.near_dedup import drop_near_duplicates
from supportlens.llm.pieces import encode_texts, load_pieces
from supportlens.llm.toxicity import score_toxicity, train
from supportlens.workspace import run_folder

#: Toxicity from which a document is removed.
TOXIC = 0.5


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def toxicity(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose whole text scores below :data:`TOXIC`."""
    model = train(docs, _table(spark, tables_dir, "labels"))
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("text"))
    return score_toxicity(packed, model).where(F.col("toxicity") < TOXIC).select("row.*")


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return drop_contaminated(docs, _table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their token ids."""
    return encode_texts(docs, load_pieces())


STAGES = [
    ("toxicity", toxicity),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("benchmark_passages", benchmark_passages),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written before the next stage reads it."""
    folder = run_folder(spark, "corpus")
    docs = _table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
