"""Which documents are fit for training: text evidence weighed with the record of their site.

Two text classifiers (junk and toxic) are fitted on labelled documents.
Their probabilities are then summed per host and per first path segment. A
site's rate is shrunk toward its parent's, path to host and host to the
whole corpus, by a strength estimated from how much sites really differ
(empirical Bayes). Each document's log-odds move by its site's, judged
without the document itself, so a sparse site hardly counts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nftlake.llm.storage import written

KINDS = {"low_quality": "quality = 0", "toxic": "toxic = 1"}
# Tables of site statistics up to this many rows are broadcast; larger ones are joined by shuffle.
SMALL_TABLE = 200_000


def _tokens(text: Column) -> Column:
    """Distinct lower-case words, their first four letters and symbol runs, and the shape of the text in tenths."""
    size = F.greatest(F.length(text), F.lit(1))
    words = F.regexp_extract_all(F.lower(text), F.lit(r"(\p{L}+|[^\s\p{L}]+)"), F.lit(1))
    known = F.array_distinct(words)

    def tenths(name: str, share: Column) -> Column:
        return F.concat(F.lit(f"{name} "), F.floor(share * 10).cast("string"))

    stems = F.array_distinct(F.transform(known, lambda w: F.concat(F.substring(w, 1, 4), F.lit("-"))))
    return F.concat(known, stems, F.array(
        tenths("capitals", F.length(F.regexp_replace(text, r"[^\p{Lu}]+", "")) / size),
        tenths("symbols", F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")) / size),
        tenths("fresh words", F.size(known) / F.greatest(F.size(words), F.lit(1))),
        tenths("length", F.log10(size))))


def _features(docs: DataFrame, size: int) -> DataFrame:
    tokens = docs.withColumn("__tokens", _tokens(F.coalesce(F.col("text").cast("string"), F.lit(""))))
    return HashingTF(numFeatures=size, binary=True, inputCol="__tokens", outputCol="__features").transform(
        tokens).drop("__tokens")


def fit_classifiers(docs: DataFrame, labels: DataFrame, most: int = 12_000, size: int = 1 << 16,
                    penalty: float = 0.002) -> dict[str, Model]:
    """A text classifier for each kind of unfit document.

    Learns from at most about ``most`` labelled documents, chosen by a hash
    of their id. The penalty on absolute weights leaves out chance words. A kind whose labels are all alike gets no classifier.
    """
    labels = labels.select("doc_id", "quality", "toxic").where("doc_id is not null").dropDuplicates(["doc_id"])
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    rows = _features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), size)
    rows = rows.select("__features", *[F.expr(f"cast({rule} as double)").alias(k) for k, rule in KINDS.items()])
    # A bounded sample: few partitions send few sums to the driver in each step of the fit.
    rows = rows.coalesce(6).persist(StorageLevel.MEMORY_AND_DISK)
    models = {}
    for kind in KINDS:
        known = rows.where(F.col(kind).isNotNull())
        if known.select(kind).distinct().count() == 2:
            models[kind] = LogisticRegression(featuresCol="__features", labelCol=kind, regParam=penalty,
                                              elasticNetParam=1.0, maxIter=30).fit(known)
    rows.unpersist()
    return models


def _text_evidence(docs: DataFrame, models: dict[str, Model], size: int) -> DataFrame:
    """Adds each kind's probability by the text alone, kept off 0 and 1."""
    out = _features(docs, size)
    for kind in KINDS:
        if kind in models:
            m = models[kind].copy()
            m.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("__p")
            out = m.transform(out).withColumn(f"__{kind}", vector_to_array("__p")[1]).drop("__p")
        else:
            out = out.withColumn(f"__{kind}", F.lit(0.0))
        out = out.withColumn(f"__{kind}", F.least(F.greatest(f"__{kind}", F.lit(1e-6)), F.lit(1 - 1e-6)))
    return out.drop("__features")


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def _strength(sites: DataFrame, parent_rate: Column, n: str, total: str) -> float:
    """How many documents a parent's rate counts for, from the spread of rates beyond chance."""
    rate, weight = F.col(total) / F.col(n), F.col(n)
    r = sites.agg(F.sum(weight * (rate - parent_rate) ** 2), F.sum(parent_rate * (1 - parent_rate)),
                  F.sum(weight * parent_rate * (1 - parent_rate)), F.sum(weight)).first()
    if not r[3]:
        return 1.0
    spread = max((r[0] - r[1]) / r[3], 1e-9)
    return min(max(r[2] / r[3] / spread - 1, 1.0), 1e6)


def judge_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5, size: int = 1 << 16) -> DataFrame:
    """Adds p_low_quality, p_toxic and rejected (either reaches ``threshold``) to ``docs``.

    ``docs`` needs doc_id, text and source, a URL or a host name. NULL text
    counts as empty, and a document without a source is judged by its text
    alone. Without labels nothing is rejected. Repeated rows are judged each.
    Columns of the results' names are replaced and all others kept; names that
    start with two underscores are reserved.
    """
    docs = docs.drop(*[f"p_{k}" for k in KINDS], "rejected")
    models = fit_classifiers(docs, labels, size=size)
    source = F.regexp_replace(F.lower("source"), "^[a-z]+://", "")
    evidence = _text_evidence(docs, models, size).withColumn("__host", F.regexp_extract(source, "^([^/?#]+)", 1)) \
        .withColumn("__path", F.regexp_extract(source, "^[^/?#]+/([^/?#]+)", 1))
    scored = written(evidence, "evidence")
    sums = [F.sum(f"__{k}").alias(f"__{k}_path") for k in KINDS]
    paths = scored.where("__host <> ''").groupBy("__host", "__path").agg(F.count(F.lit(1)).alias("__n_path"), *sums)
    hosts = paths.groupBy("__host").agg(
        F.sum("__n_path").alias("__n_host"), *[F.sum(f"__{k}_path").alias(f"__{k}_host") for k in KINDS])
    sites = written(paths.join(hosts, "__host"), "sites")
    whole = scored.agg(*[F.avg(f"__{k}") for k in KINDS]).first()
    few = sites.count() <= SMALL_TABLE
    judged = scored.join(F.broadcast(sites) if few else sites, ["__host", "__path"], "left")
    for kind, rate in zip(KINDS, whole, strict=True):
        base = F.lit(float(rate or 0.5))
        on_path, on_host = f"__{kind}_path", f"__{kind}_host"
        host_strength = _strength(sites.select("__host", "__n_host", on_host).distinct(), base, "__n_host", on_host)
        path_strength = _strength(sites.where("__path <> ''"), F.col(on_host) / F.col("__n_host"), "__n_path", on_path)
        own = F.col(f"__{kind}")
        at_host = (F.col(on_host) - own + host_strength * base) / (F.col("__n_host") - 1 + host_strength)
        at_path = F.when(F.col("__path") == "", at_host).otherwise(
            (F.col(on_path) - own + path_strength * at_host) / (F.col("__n_path") - 1 + path_strength))
        prior = F.least(F.greatest(F.coalesce(at_path, base), F.lit(1e-6)), F.lit(1 - 1e-6))
        odds = _logit(own) + _logit(prior) - _logit(base)
        judged = judged.withColumn(f"p_{kind}", F.lit(0.0) if kind not in models else 1 / (1 + F.exp(-odds)))
    rejected = F.greatest(*[F.col(f"p_{k}") for k in KINDS]) >= threshold
    return judged.select(*docs.columns, *[f"p_{k}" for k in KINDS], rejected.alias("rejected"))
