"""Jobs that run each corpus operator on a data directory with production settings."""

import logging
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peakwatch.llm import packing, sharding, token_store, url_filter
from peakwatch.llm.decontamination import Decontaminator
from peakwatch.llm.divergence import DivergenceAudit
from peakwatch.llm.fingerprints import sketch
from peakwatch.llm.frames import text_or_empty
from peakwatch.llm.jaccard import JaccardJoin
from peakwatch.llm.language import train_language_model
from peakwatch.llm.merkle import Manifest, build_manifest
from peakwatch.llm.passages import PassageFinder
from peakwatch.llm.pseudonyms import pseudonymise
from peakwatch.llm.tokens import TextEncoder, ids_checksum
from peakwatch.llm.toxicity import ToxicityModel, train_toxicity
from peakwatch.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

TOXIC_SCORE = 0.7

# Spark redacts the values of config keys that contain "secret".
PSEUDONYM_KEY_SETTING = "spark.peakwatch.pseudonymSecret"
_TRIAL_KEY = "public key for trial runs"

# Default crawl policy, used when no other rules are given.
URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def near_duplicates(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate class and link count, using five-word shingles."""
    return JaccardJoin(threshold).classes(read_table(spark, data_dir, "documents"))


def pseudonymised_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document's text with pseudonyms and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymise(docs, get_pseudonym_key(spark), count_as="n_pseudonyms")


def get_pseudonym_key(spark: SparkSession, required: bool = False) -> str:
    """Read the key from the session config, falling back to a public one unless ``required``."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key and required:
        raise ValueError(
            f"set {PSEUDONYM_KEY_SETTING} to a secret key, or ask for a trial run"
        )
    if not key:
        logger.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    return key or _TRIAL_KEY


def document_sketches(
    spark: SparkSession, data_dir: str, *, fraction: float = 1 / 8
) -> DataFrame:
    """Compute a mergeable sketch of each document that samples a fixed fraction of its shingles."""
    docs = read_table(spark, data_dir, "documents")
    return docs.select("doc_id", sketch("text", fraction).alias("sketch"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap, matched items and contamination flag."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    report = Decontaminator().report(docs, benchmark)
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.zeroifnull(F.array_max("matches.length")).alias("longest_match"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_words: int = 50
) -> DataFrame:
    """Find exact or near duplicates of passages in earlier documents, with both locations."""
    return PassageFinder(min_words).find(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and list offending sentences; a third of ids are held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return docs.select("doc_id", model.assess("text").alias("toxicity")).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.to_json("toxicity.sentences").alias("offending_sentences"),
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labels that are not held out."""
    return train_toxicity(docs, labels.filter(~_is_held_out()))


def token_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 0,
) -> DataFrame:
    """Write the documents to a token store, then read it back and summarise each document."""
    encoder = TextEncoder(
        spark, tokenizer_file or _get_tokenizer_path("byte_bpe_50k.json"), end_id
    )
    path = resolve_output_folder(spark, output_dir)
    token_store.write_tokens(read_table(spark, data_dir, "documents"), path, encoder)
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", ids_checksum("token_ids").alias("ids_crc32")
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, *, rules_path: str | None = None
) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES`` or a Parquet table of rules."""
    if rules_path is None:
        rules = spark.createDataFrame(pa.Table.from_pylist(list(URL_RULES)))
    else:
        rules = spark.read.parquet(rules_path)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.classify_urls(pages, rules).drop("url")


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and its checksum."""
    return pack(read_table(spark, data_dir, "documents"), tokenizer_file).drop(
        "token_ids"
    )


def pack(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning chunks with token ids (EOS id is 1)."""
    tokenizer_path = tokenizer_file or _get_tokenizer_path("word_bpe_49k.json")
    return packing.pack_documents(
        docs, TextEncoder(docs.sparkSession, tokenizer_path, end_id=1)
    ).select(
        "doc_id",
        "start",
        "length",
        ids_checksum("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "token_ids",
    )


def document_shards(
    spark: SparkSession, data_dir: str, *, n_shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot, and its shard if there were ``n_shards + 1``.

    ``size`` is the stored record size: the text's bytes plus an eight-byte id.
    """
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 8).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(records, n_shards)
    slotted = sharding.with_slots(sharded, ["doc_id", "text_crc32", "size"])
    return sharding.assign_shards(slotted, n_shards + 1, name="grown_shard")


def source_divergence(
    spark: SparkSession, data_dir: str, *, min_documents: int = 10, top_terms: int = 10
) -> DataFrame:
    """Report pairwise term divergence between sources, and each source's overrepresented terms."""
    docs = read_table(spark, data_dir, "documents")
    return DivergenceAudit(min_documents).profile(docs).report(top_terms)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with confidence and runner-up; a quarter are held out."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(n_folds=4, fold=2)
    model = train_language_model(docs.filter(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("of")
    )
    return predictions.select("doc_id", "held_out", "of.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the documents' Merkle manifest, and return each language's size and subtree root."""
    docs = read_table(spark, data_dir, "documents")
    return build_manifest(docs, resolve_output_folder(spark, output_dir)).sections()


def changed_documents(
    spark: SparkSession, data_dir: str, *, manifest_dir: str
) -> DataFrame:
    """Return the documents modified, removed or added since a manifest was written."""
    return Manifest.load(spark, manifest_dir).changes(
        read_table(spark, data_dir, "documents")
    )


def _is_held_out(n_folds: int = 3, fold: int = 1) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)
