"""From raw documents to token files.

Each stage takes (spark, docs, folder of tables) and returns a DataFrame, which is
written before the next stage reads it. All but the last return rows of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardlake.llm.decontamination import without_contaminated
from cardlake.llm.jaccard_join import one_per_component
from cardlake.llm.language_id import UNDETERMINED, identify_language, train_language_model
from cardlake.llm.mixture import mixed_documents
from cardlake.llm.tables import stored
from cardlake.llm.token_files import tokenized
from cardlake.tables import read


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a recognisable language: those with no text or no letter."""
    # columns of any name pass through: only the text keeps its own meanwhile
    names = [c if c == "text" else f"column_{k}" for k, c in enumerate(docs.columns)]
    found = identify_language(docs.toDF(*names), train_language_model(docs))
    return found.filter(found["lang_pred"] != UNDETERMINED).select(*names).toDF(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies, which share four fifths of their five-word shingles."""
    return one_per_component(docs, percent=80, n=5)


def without_test_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_contaminated(docs, read(spark, root, "benchmark"))


def weighted_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out documents so that the sources meet their weights."""
    return mixed_documents(docs)


def token_output(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the mix as token files and list their documents."""
    return tokenized(docs)


STAGES = [
    ("language", known_language),
    ("near copies", without_near_copies),
    ("test items", without_test_items),
    ("mixture", weighted_sources),
    ("token files", token_output),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in a folder of tables."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), "pipeline-" + name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
