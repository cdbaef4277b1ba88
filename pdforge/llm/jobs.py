"""The operators of this sub-package applied to whole tables of a folder, each a
function of ``(spark, data_dir)``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pdforge.llm.byte_pairs import encode_and_decode
from pdforge.llm.decontaminate import find_passages
from pdforge.llm.graph_search import nearest_neighbours, usable_vectors
from pdforge.llm.mixing import mixture_plan, with_copies
from pdforge.llm.page_text import extract_main_text
from pdforge.llm.personal_data import FORMATS as PERSONAL_FORMATS
from pdforge.llm.personal_data import find_personal_data
from pdforge.llm.secret_scan import FORMATS as SECRET_FORMATS
from pdforge.llm.secret_scan import scan_secrets
from pdforge.llm.sharding import place_on_ring
from pdforge.llm.simhash import near_duplicate_groups
from pdforge.llm.token_files import read_documents, write_token_files
from pdforge.llm.toxicity import fit_toxicity, score_toxicity
from pdforge.llm.vector_codes import encode_vectors, fit_codebooks
from pdforge.llm.vector_sums import finite_vectors
from pdforge.llm.whitening import fit_whitening, identity_error, whiten
from pdforge.sources.panel import read_table
from pdforge.sources.sinks import write_table

# One in so many labelled documents is held out from learning.
HOLD_OUT = 5
# Rows that share one label are joined in so many parts.
LABEL_PARTS = 64


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document: three-word shingles, at most three
    differing bits.  The fingerprint is shown as 16 hexadecimal digits."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def _held_out(doc_id: str) -> F.Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HOLD_OUT == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.  Documents whose id hashes into the held-out
    fifth lend no labels, so their scores can be compared with theirs."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_held_out("doc_id"))
    scored = score_toxicity(docs.select("doc_id", "text"), fit_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        _held_out("doc_id").alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def token_index(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place and checksum of every document in the corpus's token files.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in $TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_documents(write_token_files(read_table(spark, data_dir, "documents"), path, end_id=2))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document: sources weigh 3, 1, 2 in turn, the
    mix has half again as many words as the corpus, and none is taken over twice."""
    plan, sizes = mixture_plan(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies(sizes, plan, F.col("hash")).select("doc_id", "size", "source_size", "target", taken)


def ring_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document; row counts differ by at most one."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return place_on_ring(docs, "doc_id", shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def _span_digest(found: DataFrame, spans: str, formats: list[str]) -> DataFrame:
    """Counts per fixed format, a checksum of their spans, and all spans as text, in
    the order of the array."""

    def text(array: F.Column) -> F.Column:
        parts = F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    fixed = F.filter(spans, lambda s: s["kind"].isin(formats))
    kinds = F.transform(spans, lambda s: s["kind"])
    counts = [F.size(kinds) - F.size(F.array_remove(kinds, k)) for k in formats]
    return found.select(
        "doc_id", *(n.cast("long").alias(f"n_{k}") for n, k in zip(counts, formats)), F.sha2(text(fixed).cast("binary"), 256).alias("base_sha256"), text(F.col(spans)).alias("spans")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_digest(find_personal_data(docs), "personal_data", PERSONAL_FORMATS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_digest(scan_secrets(docs), "secrets", SECRET_FORMATS)


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document; clean documents have no row."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.inline("passages"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth id."""
    vectors = usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = nearest_neighbours(vectors, vectors.where("id % 50 = 0"), k=5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and a checksum of the bytes
    that they decode to.

    ``ranks_path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in $TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    found = read_table(spark, data_dir, "documents").select("doc_id", encode_and_decode(F.col("text"), path).alias("found"))
    return found.select(
        "doc_id",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the first 32 principal components, one row per component."""
    vectors = finite_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    fitted = fit_whitening(vectors, "embedding", components=32)
    error = identity_error(vectors, "embedding", fitted)
    explained = F.lit((fitted.variances / (fitted.total_variance or 1)).tolist())
    found = vectors.select("vec_id", whiten(F.col("embedding"), fitted).alias("found"))
    return found.select("vec_id", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.rows).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("place")].cast("double").alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-byte code of every embedding, its error, and the error of all embeddings with
    the same label."""
    vectors = finite_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    books = fit_codebooks(vectors, "vec_id", "embedding", parts=4, entries=256, rounds=4)
    components = ",".join(str(c) for part in books.slices() for entry in books.entries for c in entry[part])
    coded = write_table(vectors.select("vec_id", "label", encode_vectors(F.col("embedding"), books).alias("found")), "vector_codes")
    per_label = coded.groupBy("label").agg(F.sum("found.error").alias("label_error"))
    parts = per_label.select(F.col("label").alias("of"), "label_error", F.explode(F.sequence(F.lit(0), F.lit(LABEL_PARTS - 1))).alias("part"))
    same = F.col("label").eqNullSafe(F.col("of")) & (F.pmod(F.xxhash64("vec_id"), F.lit(LABEL_PARTS)) == F.col("part"))
    digits = F.transform("found.code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(parts, same).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "found.error",
        "label_error",
        F.lit(hashlib.sha256(components.encode()).hexdigest()).alias("codebooks_sha256"),
    )
