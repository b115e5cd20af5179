"""Corpus reports: each applies one operator to a whole table of a folder.

Every function takes the session and the folder that holds ``documents``, ``pages``,
``benchmark`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.llm.decontamination import find_passages, hit_words
from supportlens.llm.exact_dedup import mark_copies
from supportlens.llm.kd_shards import kd_shards
from supportlens.llm.licenses import scan_licenses
from supportlens.llm.main_text import extract_main_text
from supportlens.llm.main_text import train as train_labeller
from supportlens.llm.near_dedup import near_duplicates
from supportlens.llm.personal_data import scan_personal_data
from supportlens.llm.personal_data import train as train_field
from supportlens.llm.pieces import decode_texts, encode_texts, load_pieces
from supportlens.llm.token_alignment import align_tokenizers, load_pair
from supportlens.llm.toxicity import held_out, score_toxicity
from supportlens.llm.toxicity import train as train_toxicity
from supportlens.llm.url_filter import judge_urls, rule_table
from supportlens.llm.warc import read_archives, write_archives
from supportlens.workspace import run_folder

#: Shards into which the documents are dealt.
SHARDS = 40

#: Labels of the phrases that name a license outright.
NAMED_LICENSES = ("apache", "cc-by", "gpl", "mit")


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 40 shards of near-equal bytes, close together by source, language and length."""
    placed = kd_shards(_read(spark, tables_dir, "documents"), ["source", "lang", "n_chars"], shards=SHARDS)
    return placed.select(
        F.col("id").alias("doc_id"),
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _labels(notices: Column) -> Column:
    """The distinct labels of the notices, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in every document, exact ones counted and inexact ones added as labels."""
    found = scan_licenses(_read(spark, tables_dir, "documents"))
    exact = F.filter("notices", lambda n: (n["edits"] == 0) & n["label"].isin(*NAMED_LICENSES))
    first = F.transform(exact, lambda n: n["first_word"])
    return found.select(
        F.col("id").alias("doc_id"),
        "n_words",
        F.size(exact).cast("long").alias("n_base"),
        F.array_min(first).alias("first_word"),
        F.array_max(first).alias("last_word"),
        _labels(exact).alias("base_labels"),
        _labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["similarity"])), F.lit(0.0)).alias("score"),
        "notices",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats passages of benchmark items, and of which."""
    found = find_passages(_read(spark, tables_dir, "documents").select("doc_id", "text"), _read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are equal without white space, and which of them stays."""
    marked = mark_copies(_read(spark, tables_dir, "documents"))
    return marked.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def _page_number(record_id: str) -> Column:
    """The page id in a column of record ids, null if there is none."""
    return F.nullif(F.regexp_extract(record_id, r"^urn:page:(-?\d*)$", 1), F.lit("")).cast("long")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages in web archives, read them back and report each record."""
    path = run_folder(spark, "archives")
    write_archives(_read(spark, tables_dir, "pages"), path)
    return read_archives(spark, path).select(
        _page_number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page_number("refers_to").alias("refers_to"),
        "error",
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the URL rules let each page pass, and the rule that decides."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark)).select("page_id", "host", "path", "rule", "verdict")


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates to which each document belongs."""
    found = near_duplicates(_read(spark, tables_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "class_size", (F.col("id") == F.col("class_id")).alias("kept"))


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Token ids of every document, and whether they decode to the text exactly."""
    pieces = load_pieces(model_path)
    encoded = encode_texts(_read(spark, tables_dir, "documents").select("doc_id", "text"), pieces)
    return decode_texts(encoded, pieces).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, judged by a classifier that a fifth of the labels never reached."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_toxicity(docs, _read(spark, tables_dir, "labels")))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    pages = _read(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = extract_main_text(pages, train_labeller(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def token_links(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their pairs are in all."""
    texts, _ = align_tokenizers(_read(spark, tables_dir, "documents"), load_pair(tokenizer_dir))
    return texts.withColumnRenamed("id", "doc_id")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: what patterns find, with what a model adds."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan_personal_data(docs, train_field(docs))
    return found.select(
        F.col("id").alias("doc_id"), "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("exact_spans").cast("binary"), 256).alias("base_sha256"), "spans"
    )
