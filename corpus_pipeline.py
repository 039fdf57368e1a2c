"""Prepare a corpus for language-model training, stage by stage.

Toxic documents go, one document of each group of near copies stays, long repeated passages are
cut out, sources are mixed to their target weights, and the result is encoded. Each stage is
written to the shared folder and read again, so that a stopped run loses one stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keymend.llm.mixing import mix
from keymend.llm.near_duplicates import drop_near_duplicates
from keymend.llm.pieces import encode
from keymend.llm.repeats import remove_repeats
from keymend.llm.toxicity import score_toxicity, train_on
from keymend.operators.materialize import checkpoint_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are more likely toxic than not, judged by the folder's labels."""
    model = train_on(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles."""
    return drop_near_duplicates(docs, width=5, percent=80)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages of over 50 words that occur more than once.

    Strings of 400 bytes go too, for scripts that put no spaces between words.
    """
    cut = remove_repeats(docs, length=400, n_words=51)
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out documents so that sources have their target shares."""
    return mix(docs, weights=(3, 1, 2), share=1.5, epochs=2.0)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the SentencePiece ids, with the model in the folder TOKENIZER_DIR."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("repeated passages", cut_repeats),
    ("source mixing", mix_sources),
    ("sentence pieces", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the folder's documents through all stages and return the encoded corpus."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
