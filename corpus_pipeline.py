"""Pipeline that turns raw documents into token shards in training order.

Each stage takes the session, the previous stage's output, and the directory containing the other
tables (see ``hireledger.llm.queries``). Its result is materialized as Parquet in the shared
folder, so losing an executor never causes more than one stage to be recomputed.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireledger.llm.decontamination import benchmark_overlap, remove_contaminated
from hireledger.llm.frames import materialize_parquet
from hireledger.llm.mixing import (
    PROVENANCE_TRUST,
    domain_memberships,
    fit_domain_model,
    fit_mixture,
    resample_documents,
)
from hireledger.llm.quality_classifier import remove_low_quality
from hireledger.llm.queries import quality_model, read_table
from hireledger.llm.simhash import near_duplicate_groups, remove_near_duplicates
from hireledger.llm.token_shards import read_index, write_token_shards
from hireledger.llm.tokenizer import Tokenizer
from hireledger.session import get_shared_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents accepted by the classifier trained on ``labels``, even empty ones."""
    return remove_low_quality(docs, quality_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash group. Empty texts form one group."""
    return remove_near_duplicates(docs, near_duplicate_groups(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% ``benchmark`` overlap. Empty texts are kept."""
    overlap = benchmark_overlap(docs, read_table(spark, sf_dir, "benchmark"))
    return remove_contaminated(docs, overlap)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources so that small ones reach their smoothed share of the tokens.

    Sampling rates are capped at 1 to avoid reintroducing duplicates. A document with a null
    ``source`` is assigned to domains based on its text alone.
    """
    model = fit_domain_model(docs, "source", trust=PROVENANCE_TRUST)
    memberships = domain_memberships(docs, model, Tokenizer.from_file())
    return resample_documents(docs, fit_mixture(memberships, model, max_rate=1.0))


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows as token shards to a new, persistent ``folder`` under the shared folder.

    Returns the shard index, which is empty if no documents remain.
    """
    folder = f"{get_shared_folder(spark)}/token-shards-{uuid.uuid4().hex}"
    write_token_shards(docs, folder, Tokenizer.from_file())
    return read_index(spark, folder).withColumn("folder", F.lit(folder))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the shard index."""
    df = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        df = materialize_parquet(stage(spark, df, sf_dir))
    return df
