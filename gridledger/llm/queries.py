"""Each operator applied to the text tables of one folder, as a compact result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.decontamination import decontaminate
from gridledger.llm.components import cut_lineage
from gridledger.llm.language_id import identify_language, train_language_model
from gridledger.llm.line_cleaning import clean_lines
from gridledger.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from gridledger.llm.packing import pack_pieces, token_pieces
from gridledger.llm.pieces import default_folder
from gridledger.llm.ppm import score_texts, train_ppm
from gridledger.llm.quality_ranking import score_quality, train_quality
from gridledger.llm.source_divergence import source_divergence
from gridledger.llm.token_counts import count_tokens
from gridledger.llm.toxicity import score_toxicity, train_toxicity
from gridledger.llm.url_aliases import UrlRule, judge_urls
from gridledger.llm.vector_codes import encode_vectors, fit_codebooks
from gridledger.llm.word_baseline import unigram_baseline
from gridledger.sources.tables import bounded

URL_RULES = [
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The cross-validation fold of a row, from a checksum of its key."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Block or allow every page by its address, its rule and its aliases."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a PPM model and a unigram word model; fold 1 of 5 is held out.

    Rows are joined by id and text, as equal texts have equal scores, so that ids may repeat or be null.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    docs = docs.withColumn("row", F.struct("doc_id", F.xxhash64("text").alias("content")))
    training = docs.where(fold("doc_id", 5) != 1)
    base = unigram_baseline(docs, training, key="row")
    scores = score_texts(docs, train_ppm(training), key="row").dropDuplicates(["row"])
    return base.join(scores, "row").select("row.doc_id", "*").withColumn("held_out", fold("doc_id", 5) == 1).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in a passage of ten words of a benchmark item."""
    found = decontaminate(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; fold 2 of 4 is held out of the fitting."""
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(fold("doc_id", 4) != 2), f"{default_folder()}/piece_bpe_32k.model")
    return identify_language(docs, model).withColumn("held_out", fold("doc_id", 4) == 2).select(
        "doc_id", "held_out", "lang_pred", "score")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts of every document and whether it survives line cleaning."""
    return clean_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_share")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents, on shingles of four words."""
    return near_duplicates(read_table(spark, folder, "documents"), NearDuplicateSettings(shingle=4))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), default_folder())
    return pack_pieces(cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Exact token count of every document and whether it exceeds 4096."""
    docs = read_table(spark, folder, "documents")
    counted = count_tokens(docs.select(F.struct("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
                                                .alias("n_bytes")).alias("doc"), "text"),
                           f"{default_folder()}/piece_bpe_32k.model", key="doc")
    return counted.select("doc.doc_id", "doc.n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; fold 0 of 5 is held out of the fitting."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model, column="score").select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; fold 0 of 5 is held out of the fitting."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0).select("doc_id", "quality")
    model = train_quality(docs, labels)
    return score_quality(docs, model, column="score", cut=0.3).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error, the error of all with its label, and a digest of the codebooks."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", "embedding")
    books = fit_codebooks(vectors)
    coded = cut_lineage(encode_vectors(vectors, books))
    by_label = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(bounded(by_label), F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the ten words that mark each source most."""
    return source_divergence(read_table(spark, folder, "documents"))
