"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Its result is checkpointed as Parquet in the
shared folder and read back, so losing an executor recomputes at most part of one stage, and an
interrupted run can resume after its last completed stage.

All stages process texts of any length without truncation and return empty output for empty input.
All but the last preserve every input column, regardless of its name.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm import jobs
from peakwatch.llm.decontamination import Decontaminator
from peakwatch.llm.jaccard import JaccardJoin
from peakwatch.llm.pseudonyms import pseudonymise
from peakwatch.sources.journal import Journal
from peakwatch.sources.workspace import resolve_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and keep rows scoring below the threshold.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If there are no
    labels, all rows are kept.
    """
    model = jobs.toxicity_model(docs, jobs.read_table(spark, sf_dir, "labels"))
    return model.keep_clean(docs, jobs.TOXIC_SCORE)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near duplicates.

    Duplicate rows are reduced to one. Null and empty texts form one cluster; null ids sort last.
    """
    return JaccardJoin().deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in which less than 5% of the text overlaps the benchmark.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. If the benchmark
    is empty, all rows are kept.
    """
    return Decontaminator().remove(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms without dropping any documents.

    Null and empty texts are unchanged, and duplicate rows produce identical output.
    """
    pseudonymised_df = pseudonymise(docs, jobs.get_pseudonym_key(spark))
    if "n_chars" not in docs.columns:
        return pseudonymised_df
    # Replacing a date that has a spelled-out month can change the text length.
    return pseudonymised_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the pieces with their token ids.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    return jobs.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    *,
    output_dir: str | None = None,
    trial: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``; see ``run_stages``."""
    *_, packed_df = run_stages(
        spark, sf_dir, output_dir=output_dir, trial=trial
    ).values()
    return packed_df


def run_stages(
    spark: SparkSession,
    sf_dir: str,
    *,
    output_dir: str | None = None,
    trial: bool = False
) -> dict[str, DataFrame]:
    """Run the pipeline and return each stage's output, keyed by stage name.

    Rerunning with the same ``output_dir``, input tables and key skips completed stages.
    Writing to an explicit ``output_dir`` requires a pseudonym key unless ``trial`` is set.
    """
    key = jobs.get_pseudonym_key(spark, required=output_dir is not None and not trial)
    tables = [
        jobs.read_table(spark, sf_dir, name)
        for name in ("documents", "labels", "benchmark")
    ]
    journal = Journal(spark, resolve_output_folder(spark, output_dir)).given(
        "corpus", *tables, key
    )
    results, docs = {}, tables[0]
    for name, stage in STAGES:
        results[name] = docs = journal.table(name, partial(stage, spark, docs, sf_dir))
    return results
