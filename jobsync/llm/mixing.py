"""Document rates that bring a corpus to target shares of its domains.

A document's source says where it came from, not what it is, so membership is soft:
a naive Bayes classifier, learnt from labelled documents, gives every document a
probability for each domain.  The rates r (how often a document is used, 1 before
mixing) then solve a least-squares problem: stay as close to 1 as possible, count each
document by its tokens, never fall below ``least``, and let the expected tokens of each
domain, ``sum(r * tokens * p)``, equal its target.

The solver is projected gradient over the whole corpus.  Each step is one aggregation
of a small table (tokens and probabilities by document); the driver holds one number a
domain, and every rate follows from those numbers:
``r = max(least, 1 - sum(y * p))``.  Everything runs as DataFrame expressions.

The classifier is fitted on at most ``SAMPLE`` labelled documents a domain, chosen by a
hash of their id, and on their ``WORDS`` most frequent words; all else covers every
document and its whole text.

Defined results: a null text counts as empty; a document without known words has the
domains' shares among the sample as probabilities; target shares of domains without
labelled documents are spread over the others; without any labelled document every rate
is 1; repeated rows are rated each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsync.sinks import stage
from jobsync.sources.tables import read_table

SAMPLE = 2_000
WORDS = 4_000
EVIDENCE = 10.0  # words of a text are not independent: all together count as at most so many
STEPS = 60
CLOSE = 1e-3  # largest deviation from a target, as a share of all tokens
LANGUAGE_SHARES = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def words(text: Column | str) -> Column:
    """The words of a text, split at white space."""
    plain = F.translate(F.lower(F.coalesce(text, F.lit(""))), "\n\t\r.,", "     ")
    return F.filter(F.split(plain, " "), lambda w: w != "")


def log_odds(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``word`` with a column ``w0``, ``w1`` ... for each domain: the log of its frequency there."""
    by_hash = Window.partitionBy("domain").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = labelled.withColumn("n", F.row_number().over(by_hash)).filter(F.col("n") <= SAMPLE).select("doc_id", "domain")
    used = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("domain", F.explode(words("text")).alias("word"))
    counts = used.groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(F.col("domain") == d).alias(f"c{k}") for k, d in enumerate(domains)])
    known = stage(counts.orderBy(F.desc("n"), "word").limit(WORDS), "mixing_words")
    total = known.agg(F.count(F.lit(1)), *[F.sum(f"c{k}") for k in range(len(domains))]).first()
    return known.select("word", *[
        F.log((F.col(f"c{k}") + 1) / F.lit(float((total[k + 1] or 0) + total[0]))).alias(f"w{k}") for k in range(len(domains))])


def memberships(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """``row``, ``doc_id``, ``n_tokens`` and a probability ``p0``, ``p1`` ... for each domain, by document."""
    ks = range(len(domains))
    sizes = {r["domain"]: min(r["count"], SAMPLE) for r in labelled.groupBy("domain").count().collect()}
    prior = [sizes[d] / sum(sizes.values()) for d in domains]
    rows = documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    each = rows.select("doc_id", "row", F.explode_outer(words("text")).alias("word"))
    sums = (each.join(F.broadcast(log_odds(documents, labelled, domains)), "word", "left")
            .groupBy("row", "doc_id").agg(F.count("word").alias("n_tokens"), F.count("w0").alias("known"), *[F.sum(f"w{k}").alias(f"s{k}") for k in ks]))
    weight = F.least(F.lit(1.0), EVIDENCE / F.greatest("known", F.lit(1)))
    logs = sums.select("row", "doc_id", "n_tokens", *[
        (F.coalesce(F.col(f"s{k}"), F.lit(0.0)) * weight + F.log(F.lit(prior[k]))).alias(f"l{k}") for k in ks])
    top = F.array_max(F.array(*[f"l{k}" for k in ks]))
    parts = logs.select("row", "doc_id", "n_tokens", *[F.exp(F.col(f"l{k}") - top).alias(f"e{k}") for k in ks])
    total = sum((F.col(f"e{k}") for k in ks), F.lit(0.0))
    return parts.select("row", "doc_id", "n_tokens", *[(F.col(f"e{k}") / total).alias(f"p{k}") for k in ks])


def rate(prices: list[float], least: float) -> Column:
    """A document's rate for the given price of each domain's tokens."""
    return F.greatest(F.lit(float(least)), 1 - sum((F.lit(float(y)) * F.col(f"p{k}") for k, y in enumerate(prices)), F.lit(0.0)))


def solve(members: DataFrame, goal: list[float], size: list[float], least: float) -> list[float]:
    """The domains' prices at which the expected tokens meet ``goal``; ``size`` has them at rate 1."""
    prices = [0.0] * len(goal)
    for _ in range(STEPS):
        r = rate(prices, least)
        got = members.agg(*[F.sum(r * F.col("n_tokens") * F.col(f"p{k}")) for k in range(len(goal))]).first()
        if max(abs(a - b) for a, b in zip(got, goal)) <= CLOSE * sum(goal):
            break
        prices = [y + (a - b) / max(s, 1.0) for y, a, b, s in zip(prices, got, goal, size)]
    return prices


def mix(documents: DataFrame, labelled: DataFrame, shares: dict[str, float] | None = None,
        flatten: float = 0.7, least: float = 0.0) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``domains`` (map of probabilities), ``rate`` and ``copies``,
    the rate rounded up or down by a hash of the id so that it holds on average.

    ``labelled`` has ``doc_id`` and ``domain``.  With ``shares`` the corpus keeps its number of
    tokens.  Without, the domains' own shares are raised to the power ``flatten`` and the corpus
    grows until no domain loses tokens."""
    labelled = labelled.filter("doc_id IS NOT NULL AND domain IS NOT NULL").select("doc_id", "domain").distinct()
    labelled = stage(labelled.join(documents.select("doc_id").distinct(), "doc_id", "left_semi"), "mixing_labels")
    domains = sorted(r["domain"] for r in labelled.select("domain").distinct().collect())
    if not domains:
        return documents.select("doc_id", F.size(words("text")).cast("long").alias("n_tokens"),
                                F.create_map().cast("map<string,double>").alias("domains"),
                                F.lit(1.0).alias("rate"), F.lit(1).alias("copies"))
    members = stage(memberships(documents, labelled, domains), "mixing_members")
    size = [x or 0.0 for x in members.agg(*[F.sum(F.col("n_tokens") * F.col(f"p{k}")) for k in range(len(domains))]).first()]
    wanted = [shares.get(d, 0.0) for d in domains] if shares else [s**flatten for s in size]
    wanted = [w / (sum(wanted) or 1.0) for w in wanted]
    total = sum(size) if shares else max((s / w for s, w in zip(size, wanted) if w), default=0.0)
    prices = solve(members, [w * total for w in wanted], size, least)
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    return members.select("doc_id", "n_tokens", F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*[f"p{k}" for k in range(len(domains))])).alias("domains"),
                          rate(prices, least).alias("rate")).withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))


def languages(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The domain of labelled documents: the language of those marked as good text."""
    good = labels.filter("quality = 1").select("doc_id")
    return documents.select("doc_id", F.col("lang").alias("domain")).join(good, "doc_id", "left_semi")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's language probabilities, and the rate at which to use it so that the
    corpus reaches LANGUAGE_SHARES."""
    documents = read_table(spark, tables, "documents")
    return mix(documents, languages(documents, read_table(spark, tables, "labels")), LANGUAGE_SHARES)


def repeat_to_balance(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with those of rarer languages repeated, so that languages are spread more
    evenly; every document stays at least once."""
    copies = mix(documents, languages(documents, labels), least=1.0).groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    more = copies.filter("_copies > 1").withColumnRenamed("doc_id", "_repeated")
    return (documents.join(more, F.col("doc_id") == F.col("_repeated"), "left")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))))
            .select(documents.columns))
