"""Prepares a training corpus from the documents table in five stages, each over all that the last one kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridegrid.llm.language import keep_identified
from ridegrid.llm.mixing import mix_documents
from ridegrid.llm.near_duplicates import keep_one_of_each
from ridegrid.llm.secrets import redact_documents
from ridegrid.llm.tables import read_table, stored
from ridegrid.llm.tokens import tokenize_documents

#: Name and function of each stage; a function takes (spark, documents, data_dir).
STAGES = [
    ("identify languages", keep_identified),
    ("remove near-duplicates", keep_one_of_each),
    ("redact secrets", redact_documents),
    ("mix sources", mix_documents),
    ("encode", tokenize_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order; each result is written to the shared folder and read from there by the next."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        documents = stored(stage(spark, documents, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, documents, data_dir)
