"""The operators applied to whole tables with production settings.

Every function takes a session and the folder of the Parquet tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfit.llm.bpe import encode_texts
from blockfit.llm.centroids import cluster
from blockfit.llm.exact import exact_duplicates
from blockfit.llm.forest import nearest
from blockfit.llm.lattice import score_texts
from blockfit.llm.lines import drop_common_lines
from blockfit.llm.mixing import mix_sources
from blockfit.llm.pages import extract_text
from blockfit.llm.quality import fit_quality, quality_score
from blockfit.llm.repeats import remove_repeats
from blockfit.llm.simhash import near_duplicates
from blockfit.llm.whitening import finite, fit_whitening, identity_error, usable, whiten
from blockfit.sources.tables import read_table

#: Quality from which a document counts as good.
GOOD = 0.3


def vocabulary() -> str:
    """The lower-case word-piece vocabulary in the folder of public tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(doc_id: str = "doc_id") -> Column:
    """A document's fold from 0 to 4, from its id alone; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in at most two bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"), shingle=3, radius=2)


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a subword lattice that four of five folds train."""
    return score_texts(read_table(spark, data_dir, "documents"), vocabulary(), held_out=fold() == 1, class_of=F.col("lang"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels of four of five folds."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    trees = fit_quality(docs, labels.where(fold() != 0))
    scored = docs.select("doc_id", F.coalesce(fold() == 0, F.lit(False)).alias("held_out"), quality_score(trees).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the text decoded from them."""
    coded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary())
    ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 100 bytes that occur earlier."""
    done = remove_repeats(read_table(spark, data_dir, "documents"), length=100)
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, searched among all."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without lines that ten or more documents hold."""
    done = drop_common_lines(read_table(spark, data_dir, "documents"), documents=10)
    return done.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document enters a mix of the sources by weight that has as many words as all documents."""
    return mix_sources(read_table(spark, data_dir, "documents"), weights=(5, 2, 1), share=1.0, repeats=3)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without menus, adverts and other parts of its site's template."""
    return extract_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along the eight leading principal components, scaled to variance one.

    Entries are first rounded down to 1024ths and moved to positive whole numbers, so that
    sums are exact.  ``deviation`` is null where it exceeds a long.
    """
    rows = usable(read_table(spark, data_dir, "embeddings"), "embedding")
    rows = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024) + 100_000).alias("x"))
    model = fit_whitening(rows, "x", components=8)
    whitened = whiten(rows, "x", model)
    error = identity_error(whitened, components=len(model.variances))
    n, sums = F.lit(model.count).cast("long"), F.array(*[F.lit(int(s)).cast("long") for s in model.sums])
    apart = F.zip_with("x", sums, lambda x, s: F.try_subtract(F.try_multiply(n, x), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, a: F.try_add(total, F.try_multiply(a, a)))
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances]).cast("array<double>")
    entries = whitened.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return entries.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), n.alias("n"), "deviation", "whitened",
                          F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the embeddings of 64 components, in 64ths, after three rounds."""
    rows = read_table(spark, data_dir, "embeddings").where(finite("embedding") & (F.size("embedding") == 64))
    rows = rows.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64)).alias("x"))
    draw = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    start = [r["x"] for r in rows.orderBy(draw.asc_nulls_last(), "x").limit(16).select("x").collect()]
    placed, centroids, inertia = cluster(rows, "vec_id", "x", start, rounds=3)
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return placed.withColumns({
        "cluster_inertia": F.get(F.array(*[F.lit(i) for i in inertia]).cast("array<long>"), F.col("cluster")),
        "inertia": F.lit(sum(inertia)).cast("long"),
        "centroid_sha256": F.get(F.array(*[F.lit(name) for name in names]).cast("array<string>"), F.col("cluster")),
    })
