"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, folder), where
``docs`` is what the step before kept, and returns a DataFrame; all but the last
return the columns of ``docs``.  ``run`` writes each result as Parquet in the
shared checkpoint folder and reads it again, so a lost executor never sends a
run back beyond the step it is in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.components import store
from gridledger.llm.decontamination import decontaminate
from gridledger.llm.line_cleaning import clean_lines
from gridledger.llm.near_duplicates import near_duplicates
from gridledger.llm.packing import pack_pieces, token_pieces
from gridledger.llm.pieces import default_folder
from gridledger.llm.queries import read_table
from gridledger.llm.toxicity import score_toxicity, train_toxicity
from gridledger.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier fitted on the labelled ones finds toxic."""
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model, column="_toxicity").where("_toxicity < 0.5").select(docs.columns)


def clean_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that are not prose, and documents with little else."""
    kept = clean_lines(docs.select(F.struct(*docs.columns).alias("_document"), "text")).where("kept")
    changed = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("long")}
    return kept.select(*[changed.get(c, F.col(f"_document.{c}")).alias(c) for c in docs.columns])


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a number for each row, since ids may be missing or repeated."""
    return store(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    rows = numbered(docs)
    copies = near_duplicates(rows, key="_row").where("not kept").select("_row")
    return rows.join(copies, "_row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = numbered(docs)
    found = decontaminate(rows, read_table(spark, folder, "benchmark"), key="_row").where("contaminated").select("_row")
    return rows.join(found, "_row", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each piece of each document, and where it lies in sequences of 2048 tokens."""
    pieces = store(token_pieces(docs, default_folder()).withColumn("_piece", F.monotonically_increasing_id()), "pieces")
    placed = pack_pieces(pieces.select("_piece", "length"))  # the ids stay where they are until their place is known
    return pieces.join(placed.drop("length"), "_piece").drop("_piece")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", clean_text),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    target = new_run_dir(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
