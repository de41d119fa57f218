"""Pipeline that turns raw documents into packed training sequences.

Four stages filter documents and preserve the schema; the last one tokenizes and packs. Each stage
is materialized as Parquet in shared storage before the next reads it, so losing an executor only
recomputes part of one stage. Every stage returns empty output for empty input and accepts extra
columns with any name.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockloom.llm.decontamination import drop_contaminated
from stockloom.llm.language import calibrate_margin, fit_dictionaries, identify_language
from stockloom.llm.near_duplicates import drop_near_duplicates
from stockloom.llm.packing import pack_pieces
from stockloom.llm.queries import END_OF_DOCUMENT_ID, SEQUENCE_TOKENS, TOKENIZER
from stockloom.llm.tables import read_corpus_table, read_training_rows
from stockloom.llm.tokens import tokenize_into_pieces, get_tokenizer_path
from stockloom.llm.toxicity import fit_toxicity, score_toxicity
from stockloom.sources.scratch import materialize_as_parquet


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that confidently match a corpus language.

    Texts that are null or have no letters are dropped. Long texts are not truncated, and duplicate
    rows are all kept or all dropped.
    """
    training_df = read_training_rows(spark, sf_dir, "documents")
    dictionaries = fit_dictionaries(training_df)
    margin = calibrate_margin(training_df, dictionaries)
    predictions_df = identify_language(_wrapped(docs), dictionaries, margin)
    return predictions_df.filter("NOT rejected").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic. Without training labels, nothing is dropped.

    Null and empty texts are kept. Long texts are not truncated, and duplicate rows are all kept or
    all dropped.
    """
    corpus_df = read_corpus_table(spark, sf_dir, "documents")
    model = fit_toxicity(corpus_df, read_training_rows(spark, sf_dir, "labels"))
    return score_toxicity(_wrapped(docs), model).filter("predicted = 0").select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, 80% similarity).

    Texts without words never count as near-duplicates, and only one row is kept per id. Long texts
    are not truncated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept.

    Long texts are not truncated, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per piece, with its 16-bit token ids and position.

    Null text is treated as empty. Long texts are split into sequence-length pieces, and duplicate
    rows are each packed.
    """
    tokenizer_path = get_tokenizer_path(TOKENIZER)
    pieces_df = tokenize_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID, id_bytes=2
    )
    return pack_pieces(pieces_df, SEQUENCE_TOKENS)


def _wrapped(docs: DataFrame) -> DataFrame:
    """Select the text and the full row as a struct, so predictions cannot overwrite its columns."""
    return docs.select("text", F.struct("*").alias("row"))


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input gives empty output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
