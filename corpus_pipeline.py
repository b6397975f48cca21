"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last keep the columns of the documents table, and mixing adds the training
position, by which the result is sorted. :func:`run` writes the result of
every stage as Parquet and reads it back for the next one, so a lost executor
costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewise.llm.bpe import encode_documents, vocabulary_path
from casewise.llm.language import UNDETERMINED, identify_language, train_network
from casewise.llm.mixing import mix_sources
from casewise.llm.personal_data import mask_personal_data
from casewise.llm.samples import held_out
from casewise.llm.simhash import drop_near_duplicates
from casewise.llm.storage import stored
from casewise.sources.tables import read_table

# Below this the network is hardly surer of one language than of any other.
LEAST_LANGUAGE_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language cannot be told."""
    network = train_network(docs.where(~held_out("doc_id")))
    if network is None:
        return docs
    found = identify_language(docs, network)
    sure = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return found.where(sure).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_people(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source up to its target, in training order; documents may repeat."""
    return mix_sources(docs, position="position")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, in training order and with its position."""
    return encode_documents(docs.orderBy("position", "doc_id"), vocabulary_path(), carried=["position"])


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("personal data masking", mask_people),
    ("source mixing", mix),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
