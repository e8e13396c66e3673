"""Offline evaluation: served-list accuracy against held-out truth, retrieval
recall of the candidate pool, beyond-accuracy measures, the stacked report
and the served-log checks.

Every metric is an aggregate over per-account rows; lists are bounded (a
served list has at most a few dozen entries), so per-account work is
constant and the plans are joins and hash aggregates keyed by account.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from uptake.functions.frames import attach_totals, bounded_broadcast
from uptake.functions.columns import parse_tag_list

RANKING_KS = (1, 3, 5, 10, 15)
LIST_DEPTH = 10

SERVED_COLUMNS = ["request_id", "account_id", "served_at", "model_version", "rank", "feature_id",
                  "relevance_score", "cold_start_used", "reason_code"]


# Served-log checks ----------------------------------------------------------

def check_served_log(served: DataFrame, features: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct served rows with a per-request ``reject_reason`` (null when the
    request is accepted): ranks not exactly 1..n, a repeated feature, an
    unknown feature, or an unknown account, first failing reason first."""
    rows = served.select(*SERVED_COLUMNS).distinct()
    known_f = bounded_broadcast(features.select("feature_id").distinct().withColumn("_kf", F.lit(1)))
    known_a = accounts.select("account_id").distinct().withColumn("_ka", F.lit(1))
    flagged = rows.join(known_f, "feature_id", "left").join(known_a, "account_id", "left")
    per_req = flagged.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_distinct("rank").alias("_nr"),
        F.min("rank").alias("_min"),
        F.max("rank").alias("_max"),
        F.count_distinct("feature_id").alias("_nf"),
        F.count_if(F.col("_kf").isNull()).alias("_unknown_f"),
        F.count_if(F.col("_ka").isNull()).alias("_unknown_a"),
    )
    reason = (
        F.when((F.col("_nr") != F.col("_n")) | (F.col("_min") != 1) | (F.col("_max") != F.col("_n")), F.lit("bad_ranks"))
        .when(F.col("_nf") != F.col("_n"), F.lit("repeated_feature"))
        .when(F.col("_unknown_f") > 0, F.lit("unknown_feature"))
        .when(F.col("_unknown_a") > 0, F.lit("unknown_account"))
    )
    verdict = per_req.select("request_id", reason.alias("reject_reason"))
    return rows.join(verdict, "request_id")


def served_log_validation(served: DataFrame, features: DataFrame, accounts: DataFrame) -> DataFrame:
    return check_served_log(served, features, accounts).where(F.col("reject_reason").isNull()).select(*SERVED_COLUMNS)


def latest_served_lists(served: DataFrame, by_version: bool = False) -> DataFrame:
    """Entries (account_id, [model_version,] rank, feature_id, relevance_score)
    of each account's latest request (highest served_at, then request_id),
    per model version when ``by_version``. Repeated log rows count once."""
    rows = served.select(*SERVED_COLUMNS).distinct()
    keys = ["account_id", "model_version"] if by_version else ["account_id"]
    latest = rows.groupBy(*keys).agg(
        F.max_by("request_id", F.struct("served_at", "request_id")).alias("request_id")
    )
    return rows.join(latest, keys + ["request_id"]).select(
        *keys, "rank", "feature_id", "relevance_score"
    )


# Accuracy -------------------------------------------------------------------

def _ideal_dcg(n: Column) -> Column:
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(i <= n, F.lit(1.0) / F.log2(i + F.lit(1.0))).otherwise(F.lit(0.0)),
    )


def per_account_metrics(lists: DataFrame, truth: DataFrame, ks=RANKING_KS,
                        keys: tuple[str, ...] = ("account_id",), evaluated_only: bool = False) -> DataFrame:
    """Precision, recall, NDCG and hit rate at each k, and MRR, per account.

    Every account in ``truth`` gets a row (an empty list scores 0) unless
    ``evaluated_only``, which keeps only accounts that have a list (for
    per-version comparisons). ``lists`` has keys, rank and feature_id.
    """
    t = truth.select("account_id", "n_held_out", F.explode("held_out").alias("feature_id"))
    entries = lists.select(*keys, "rank", "feature_id")
    hits = entries.join(t.select("account_id", "feature_id"), ["account_id", "feature_id"]).groupBy(*keys).agg(
        F.collect_list("rank").alias("_hit_ranks")
    )
    sizes = entries.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    base = truth.select("account_id", "n_held_out")
    if evaluated_only:
        per = sizes.join(base, "account_id")
    else:
        per = base.join(sizes, "account_id", "left")
    per = per.join(hits, list(keys), "left").fillna(0, ["_n"])
    hr = F.coalesce(F.col("_hit_ranks"), F.array().cast("array<int>"))
    cols = [F.col(c) for c in keys]
    for k in ks:
        h = F.size(F.filter(hr, lambda r: r <= k))
        dcg = F.aggregate(
            F.filter(hr, lambda r: r <= k), F.lit(0.0), lambda acc, r: acc + F.lit(1.0) / F.log2(r + F.lit(1.0))
        )
        cols += [
            F.when(F.col("_n") == 0, F.lit(0.0)).otherwise(h / F.least(F.lit(k), F.col("_n"))).alias(f"precision@{k}"),
            (h / F.col("n_held_out")).alias(f"recall@{k}"),
            (dcg / _ideal_dcg(F.least(F.col("n_held_out"), F.lit(k)))).alias(f"ndcg@{k}"),
            (h > 0).cast("double").alias(f"hit_rate@{k}"),
        ]
    cols.append(
        F.when(F.size(hr) > 0, F.lit(1.0) / F.array_min(hr)).otherwise(F.lit(0.0)).alias("mrr")
    )
    return per.select(*cols)


def _long_means(per: DataFrame, ks, group: list[str] | None = None) -> DataFrame:
    group = group or []
    aggs = []
    for k in ks:
        for m in ("precision", "recall", "ndcg", "hit_rate"):
            aggs.append(F.coalesce(F.avg(f"`{m}@{k}`"), F.lit(0.0)).alias(f"{m}@{k}"))
    aggs.append(F.coalesce(F.avg("mrr"), F.lit(0.0)).alias("mrr"))
    aggs.append(F.count(F.lit(1)).alias("n_accounts"))
    wide = per.groupBy(*group).agg(*aggs)
    entries = []
    for m in ("precision", "recall", "ndcg", "hit_rate"):
        for k in ks:
            entries.append(F.struct(F.lit(m).alias("metric"), F.lit(k).alias("k"), F.col(f"`{m}@{k}`").alias("value")))
    entries.append(F.struct(F.lit("mrr").alias("metric"), F.lit(None).cast("int").alias("k"), F.col("mrr").alias("value")))
    return wide.select(*group, "n_accounts", F.explode(F.array(*entries)).alias("_e")).select(
        *group, "_e.metric", "_e.k", "_e.value", "n_accounts"
    )


def ranking_metrics(lists: DataFrame, truth: DataFrame, ks=RANKING_KS) -> DataFrame:
    """The 21 accuracy rows: precision, recall, NDCG and hit rate at each k,
    and MRR (k null), each a mean over accounts with truth."""
    return _long_means(per_account_metrics(lists, truth, ks), ks).select("metric", "k", "value")


def metrics_by_model_version(served: DataFrame, truth: DataFrame, ks=(5, 10)) -> DataFrame:
    """Accuracy of each model version's latest list per evaluated account."""
    lists = latest_served_lists(served, by_version=True)
    per = per_account_metrics(lists, truth, ks, keys=("account_id", "model_version"), evaluated_only=True)
    return _long_means(per, ks, ["model_version"]).select("model_version", "metric", "k", "value", "n_accounts")


def cold_warm_metrics(lists: DataFrame, truth: DataFrame, routes: DataFrame, k: int = 5) -> DataFrame:
    """Hit rate@k, NDCG@k and MRR for cold and warm evaluated accounts; an
    empty segment still reports zeros."""
    per = per_account_metrics(lists, truth, (k,)).join(routes.select("account_id", "cold"), "account_id", "left")
    seg = F.when(F.coalesce(F.col("cold"), F.lit(False)), F.lit("cold")).otherwise(F.lit("warm"))
    means = per.groupBy(seg.alias("segment")).agg(
        F.avg(f"`hit_rate@{k}`").alias("h"), F.avg(f"`ndcg@{k}`").alias("n"), F.avg("mrr").alias("m")
    )
    segments = per.sparkSession.createDataFrame([("cold",), ("warm",)], "segment string")
    rows = segments.join(means, "segment", "left")
    metric = F.array(
        F.struct(F.lit(f"hit_rate@{k}").alias("metric"), F.coalesce("h", F.lit(0.0)).alias("value")),
        F.struct(F.lit(f"ndcg@{k}").alias("metric"), F.coalesce("n", F.lit(0.0)).alias("value")),
        F.struct(F.lit("mrr").alias("metric"), F.coalesce("m", F.lit(0.0)).alias("value")),
    )
    return rows.select("segment", F.explode(metric).alias("_e")).select("segment", "_e.metric", "_e.value")


def retrieval_metrics(pool: DataFrame, truth: DataFrame) -> DataFrame:
    """Pool recall@10, recall@50 and hit rate@50 over accounts with truth."""
    per = per_account_metrics(pool.select("account_id", "rank", "feature_id"), truth, (10, 50))
    s = per.agg(
        F.coalesce(F.avg("`recall@10`"), F.lit(0.0)).alias("r10"),
        F.coalesce(F.avg("`recall@50`"), F.lit(0.0)).alias("r50"),
        F.coalesce(F.avg("`hit_rate@50`"), F.lit(0.0)).alias("h50"),
    )
    rows = F.array(
        F.struct(F.lit("stage1_recall_at_10").alias("metric"), F.col("r10").alias("value")),
        F.struct(F.lit("stage1_recall_at_50").alias("metric"), F.col("r50").alias("value")),
        F.struct(F.lit("candidate_hit_rate").alias("metric"), F.col("h50").alias("value")),
    )
    return s.select(F.explode(rows).alias("_e")).select("_e.metric", "_e.value")


# Beyond accuracy --------------------------------------------------------------

def evaluated_entries(lists: DataFrame, truth: DataFrame, depth: int = LIST_DEPTH) -> DataFrame:
    """List entries at rank <= depth of accounts with truth."""
    return lists.where(F.col("rank") <= depth).join(truth.select("account_id"), "account_id", "left_semi")


def catalog_coverage(entries: DataFrame, features: DataFrame) -> DataFrame:
    distinct = entries.agg(F.count_distinct("feature_id").alias("_d"))
    n = features.agg(F.count(F.lit(1)).alias("_n"))
    return attach_totals(distinct, n).select((F.col("_d") / F.col("_n")).alias("coverage"))


def _jaccard_distance(a: Column, b: Column) -> Column:
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.lit(1.0) - F.size(F.array_intersect(a, b)) / union)


def intra_list_diversity(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Mean over lists of the mean tag distance between their entries.

    Pairwise distances are computed inside each account's (bounded) list
    with array functions; no pair rows are emitted.
    """
    tags = bounded_broadcast(features.select("feature_id", parse_tag_list("tags").alias("_tags")))
    lists = entries.join(tags, "feature_id", "left").groupBy("account_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", F.coalesce("_tags", F.array().cast("array<string>")).alias("t")))),
            lambda s: s["t"],
        ).alias("_l")
    )
    n = F.size("_l")
    idx = F.sequence(F.lit(0), n - 1)
    total = F.aggregate(
        idx, F.lit(0.0),
        lambda acc, i: acc + F.aggregate(
            idx, F.lit(0.0),
            lambda acc2, j: acc2 + F.when(j > i, _jaccard_distance(F.element_at("_l", i + 1), F.element_at("_l", j + 1))).otherwise(F.lit(0.0)),
        ),
    )
    per = lists.where(n > 0).select(
        F.when(n == 1, F.lit(0.0)).otherwise(total / (n * (n - 1) / 2)).alias("_d")
    )
    return per.agg(F.coalesce(F.avg("_d"), F.lit(0.0)).alias("diversity"))


def popularity_bias(entries: DataFrame, features: DataFrame) -> DataFrame:
    """Pearson correlation of per-feature recommendation counts (zeros
    included) with the declared adoption rate; 0 when undefined."""
    counts = entries.groupBy("feature_id").agg(F.count(F.lit(1)).alias("_c"))
    per = features.select("feature_id", "avg_adoption_rate").join(counts, "feature_id", "left").fillna(0, ["_c"])
    s = per.agg(
        F.covar_pop(F.col("_c").cast("double"), "avg_adoption_rate").alias("_cov"),
        F.stddev_pop(F.col("_c").cast("double")).alias("_sx"),
        F.stddev_pop("avg_adoption_rate").alias("_sy"),
    )
    return s.select(
        F.coalesce(F.try_divide(F.col("_cov"), F.col("_sx") * F.col("_sy")), F.lit(0.0)).alias("bias")
    )


def with_novelty(entries: DataFrame, adoption: DataFrame, current: DataFrame) -> DataFrame:
    """Add novelty = -log2(max(adoption rate, 1/U)) and serendipity =
    novelty x relevance_score to each entry."""
    n_acc = current.agg(F.count(F.lit(1)).alias("_u"))
    rates = bounded_broadcast(adoption.select("feature_id", "adoption_rate"))
    rows = attach_totals(entries.join(rates, "feature_id", "left"), n_acc)
    nov = -F.log2(F.greatest(F.col("adoption_rate"), F.lit(1.0) / F.col("_u")))
    return rows.withColumn("novelty", nov).withColumn("serendipity", F.col("novelty") * F.col("relevance_score"))


def novelty_serendipity(entries: DataFrame, adoption: DataFrame, current: DataFrame) -> DataFrame:
    rows = with_novelty(entries, adoption, current)
    return rows.agg(
        F.coalesce(F.avg("novelty"), F.lit(0.0)).alias("novelty"),
        F.coalesce(F.avg("serendipity"), F.lit(0.0)).alias("serendipity"),
    )


def exposure_by_feature(entries: DataFrame, adoption: DataFrame, current: DataFrame,
                        features: DataFrame) -> DataFrame:
    rows = with_novelty(entries, adoption, current)
    per = rows.groupBy("feature_id").agg(
        F.count(F.lit(1)).alias("recommendation_count"),
        F.avg("novelty").alias("novelty"),
        F.avg("serendipity").alias("serendipity"),
    )
    return (
        features.select("feature_id", "feature_name", "avg_adoption_rate")
        .join(per, "feature_id", "left")
        .select(
            "feature_id", "feature_name",
            F.coalesce("recommendation_count", F.lit(0)).cast("bigint").alias("recommendation_count"),
            "avg_adoption_rate",
            F.coalesce("novelty", F.lit(0.0)).alias("novelty"),
            F.coalesce("serendipity", F.lit(0.0)).alias("serendipity"),
        )
    )


# Report ---------------------------------------------------------------------

def _rows(df: DataFrame, named: list[tuple[str, str, int | None]]) -> DataFrame:
    """Turn columns of a one-row frame into (metric, k, value) rows."""
    entries = [
        F.struct(F.lit(m).alias("metric"), F.lit(k).cast("int").alias("k"), F.col(c).cast("double").alias("value"))
        for c, m, k in named
    ]
    return df.select(F.explode(F.array(*entries)).alias("_e")).select("_e.metric", "_e.k", "_e.value")


def evaluation_report(retrieval: DataFrame, ranking: DataFrame, coverage: DataFrame, diversity: DataFrame,
                      bias: DataFrame, novelty: DataFrame, lift: DataFrame, welch: DataFrame) -> DataFrame:
    """The 35-row long report: retrieval (k null), accuracy at each k and MRR,
    five beyond-accuracy figures and six experiment figures (k 10)."""
    parts = [
        retrieval.select("metric", F.lit(None).cast("int").alias("k"), "value"),
        ranking.select("metric", F.col("k").cast("int"), "value"),
        _rows(coverage, [("coverage", "catalog_coverage", 10)]),
        _rows(diversity, [("diversity", "intra_list_diversity", 10)]),
        _rows(bias, [("bias", "popularity_bias", 10)]),
        _rows(novelty, [("novelty", "novelty", 10), ("serendipity", "serendipity", 10)]),
        _rows(attach_totals(lift, welch), [
            ("treatment_adoption_rate", "treatment_adoption_rate", 10),
            ("control_adoption_rate", "control_adoption_rate", 10),
            ("adoption_lift_pct", "adoption_lift_pct", 10),
            ("t_stat", "t_stat", 10),
            ("p_value", "p_value", 10),
            ("projected_churn_reduction_pp", "projected_churn_reduction_pp", 10),
        ]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def report_summary(report: DataFrame) -> DataFrame:
    """Headline figures of the report, 0 when the report lacks one."""
    def pick(metric: str, k: int | None) -> Column:
        cond = F.col("metric") == metric
        cond = cond & (F.col("k").isNull() if k is None else (F.col("k") == k))
        return F.coalesce(F.max(F.when(cond, F.col("value"))), F.lit(0.0))

    return report.agg(
        pick("ndcg", 10).alias("ndcg_at_10"),
        pick("mrr", None).alias("mrr"),
        pick("hit_rate", 10).alias("hit_rate_at_10"),
        pick("catalog_coverage", 10).alias("coverage"),
        pick("adoption_lift_pct", 10).alias("lift"),
    )


def metric_by_k(report: DataFrame, ks=(5, 10)) -> DataFrame:
    """Accuracy metrics pivoted by k (one column per k)."""
    acc = report.where(F.col("metric").isin("precision", "recall", "ndcg", "hit_rate"))
    return acc.groupBy("metric").pivot("k", list(ks)).agg(F.first("value"))


# Reference SQL (DuckDB dialect) over the raw input tables.
SERVED_CTE = """served_rows AS (SELECT DISTINCT * FROM served_recommendations),
latest AS (
    SELECT account_id, request_id FROM (
      SELECT account_id, request_id,
             row_number() OVER (PARTITION BY account_id ORDER BY served_at DESC, request_id DESC) AS rn
      FROM (SELECT DISTINCT account_id, request_id, served_at FROM served_rows))
    WHERE rn = 1),
lists AS (
    SELECT s.account_id, s.rank, s.feature_id, s.relevance_score
    FROM served_rows s JOIN latest l USING (account_id, request_id)),
entries AS (
    SELECT * FROM lists WHERE rank <= 10 AND account_id IN (SELECT account_id FROM truth))"""


def per_account_sql(lists: str = "lists", keys: str = "account_id", ks=RANKING_KS,
                    evaluated_only: bool = False) -> str:
    """SQL of per-account accuracy over a list table with (keys, rank, feature_id)."""
    cols = []
    for k in ks:
        hits = f"len(list_filter(coalesce(ranks, []), lambda r: r <= {k}))"
        dcg = f"coalesce(list_sum(list_transform(list_filter(coalesce(ranks, []), lambda r: r <= {k}), lambda r: 1 / log2(r + 1))), 0)"
        idcg = f"list_sum(list_transform(range(1, least(nt, {k}) + 1), lambda i: 1 / log2(i + 1)))"
        cols += [
            f'CASE WHEN n = 0 THEN 0.0 ELSE {hits} / least({k}, n) END AS "precision@{k}"',
            f'{hits} / nt AS "recall@{k}"',
            f'{dcg} / {idcg} AS "ndcg@{k}"',
            f'CAST({hits} > 0 AS DOUBLE) AS "hit_rate@{k}"',
        ]
    cols.append("CASE WHEN len(coalesce(ranks, [])) > 0 THEN 1 / list_min(ranks) ELSE 0.0 END AS mrr")
    join = "JOIN" if evaluated_only else "LEFT JOIN"
    size_src = f"(SELECT {keys}, count(*) AS n FROM {lists} GROUP BY {keys})"
    if evaluated_only:
        base = f"{size_src} n JOIN truth t USING (account_id)"
    else:
        base = f"truth t {join} {size_src} n USING (account_id)"
    return f"""SELECT {keys}, t.n_held_out AS nt, coalesce(n.n, 0) AS n, h.ranks FROM {base}
        LEFT JOIN (SELECT {', '.join('l.' + c.strip() for c in keys.split(','))}, list(l.rank) AS ranks
                   FROM {lists} l JOIN (SELECT account_id, unnest(held_out) AS feature_id FROM truth) ti
                   USING (account_id, feature_id) GROUP BY {keys}) h USING ({keys})""", cols


def _per_account_cte(name: str, lists: str = "lists", keys: str = "account_id", ks=RANKING_KS,
                     evaluated_only: bool = False) -> str:
    inner, cols = per_account_sql(lists, keys, ks, evaluated_only)
    return f"""{name} AS (SELECT {keys}, {', '.join(cols)} FROM ({inner}))"""


def _long_sql(source: str, ks, group: str | None = None) -> str:
    g = f"{group}, " if group else ""
    parts = []
    for m in ("precision", "recall", "ndcg", "hit_rate"):
        for k in ks:
            parts.append(
                f"SELECT {g}'{m}' AS metric, {k} AS k, coalesce(avg(\"{m}@{k}\"), 0) AS value, count(*) AS n_accounts FROM {source}"
                + (f" GROUP BY {group}" if group else "")
            )
    parts.append(
        f"SELECT {g}'mrr', CAST(NULL AS INTEGER), coalesce(avg(mrr), 0), count(*) FROM {source}"
        + (f" GROUP BY {group}" if group else "")
    )
    return "\nUNION ALL\n".join(parts)


def _evaluation_ctes():
    from uptake.operators.splits import SPLIT_CTES
    return SPLIT_CTES + (SERVED_CTE,)


def _sql(*extra: str) -> str:
    from uptake.operators.usage import with_ctes
    return with_ctes(*_evaluation_ctes(), *extra)


RANKING_METRICS_SQL = _sql(_per_account_cte("per_acc")) + (
    "SELECT metric, k, value FROM (" + _long_sql("per_acc", RANKING_KS) + ")"
)

CATALOG_COVERAGE_SQL = _sql() + """
SELECT (SELECT count(DISTINCT feature_id) FROM entries) / (SELECT count(*) FROM features) AS coverage
"""

POPULARITY_BIAS_SQL = _sql() + """
SELECT coalesce(CASE WHEN stddev_pop(c) * stddev_pop(a) = 0 THEN NULL
                     ELSE covar_pop(c, a) / (stddev_pop(c) * stddev_pop(a)) END, 0) AS bias
FROM (SELECT f.feature_id, CAST(count(e.feature_id) AS DOUBLE) AS c, f.avg_adoption_rate AS a
      FROM features f LEFT JOIN entries e USING (feature_id) GROUP BY f.feature_id, f.avg_adoption_rate)
"""

_NOVELTY_CTE = """fa AS (
    SELECT f.feature_id, count(i.account_id) / (SELECT count(*) FROM current_accounts) AS rate
    FROM features f LEFT JOIN interactions i USING (feature_id) GROUP BY f.feature_id),
nov AS (
    SELECT e.*, -log2(greatest(coalesce(fa.rate, 0), 1.0 / (SELECT count(*) FROM current_accounts))) AS novelty
    FROM entries e LEFT JOIN fa USING (feature_id))"""

NOVELTY_SERENDIPITY_SQL = _sql(_NOVELTY_CTE) + """
SELECT coalesce(avg(novelty), 0) AS novelty, coalesce(avg(novelty * relevance_score), 0) AS serendipity FROM nov
"""

EXPOSURE_BY_FEATURE_SQL = _sql(_NOVELTY_CTE) + """
SELECT f.feature_id, f.feature_name, count(n.feature_id) AS recommendation_count, f.avg_adoption_rate,
       coalesce(avg(n.novelty), 0) AS novelty, coalesce(avg(n.novelty * n.relevance_score), 0) AS serendipity
FROM features f LEFT JOIN nov n USING (feature_id)
GROUP BY f.feature_id, f.feature_name, f.avg_adoption_rate
"""

INTRA_LIST_DIVERSITY_SQL = _sql() + """
, tags AS (
    SELECT feature_id, list_filter(parts, lambda x, i: list_position(parts, x) = i) AS t
    FROM (SELECT feature_id, list_filter(list_transform(string_split(coalesce(tags, ''), '|'),
                                                        lambda x: trim(x)), lambda x: x <> '') AS parts
          FROM features)),
pairs AS (
    SELECT a.account_id,
           CASE WHEN len(list_distinct(list_concat(ta.t, tb.t))) = 0 THEN 1.0
                ELSE 1 - len(list_intersect(ta.t, tb.t)) / len(list_distinct(list_concat(ta.t, tb.t))) END AS d
    FROM entries a JOIN entries b ON a.account_id = b.account_id AND a.rank < b.rank
    LEFT JOIN tags ta ON ta.feature_id = a.feature_id
    LEFT JOIN tags tb ON tb.feature_id = b.feature_id),
per_list AS (
    SELECT e.account_id, CASE WHEN count(*) = 1 THEN 0.0
                              ELSE (SELECT avg(d) FROM pairs p WHERE p.account_id = e.account_id) END AS div
    FROM entries e GROUP BY e.account_id)
SELECT coalesce(avg(div), 0) AS diversity FROM per_list
""".replace("\n, tags AS", ", tags AS", 1)

METRICS_BY_MODEL_VERSION_SQL = _sql(
    """vlatest AS (
    SELECT account_id, model_version, request_id FROM (
      SELECT account_id, model_version, request_id,
             row_number() OVER (PARTITION BY account_id, model_version ORDER BY served_at DESC, request_id DESC) AS rn
      FROM (SELECT DISTINCT account_id, model_version, request_id, served_at FROM served_rows))
    WHERE rn = 1),
vlists AS (
    SELECT s.account_id, s.model_version, s.rank, s.feature_id
    FROM served_rows s JOIN vlatest l USING (account_id, model_version, request_id))""",
    _per_account_cte("per_ver", "vlists", "account_id, model_version", (5, 10), evaluated_only=True),
) + "SELECT model_version, metric, k, value, n_accounts FROM (" + _long_sql("per_ver", (5, 10), "model_version") + ")"

def _cold_warm_sql() -> str:
    from uptake.operators.usage import ROUTE_ACCOUNTS_CTE
    body = """
SELECT s.segment, m.metric, coalesce(
         CASE m.metric WHEN 'hit_rate@5' THEN avg("hit_rate@5") WHEN 'ndcg@5' THEN avg("ndcg@5") ELSE avg(mrr) END, 0) AS value
FROM (VALUES ('cold'), ('warm')) s(segment)
CROSS JOIN (VALUES ('hit_rate@5'), ('ndcg@5'), ('mrr')) m(metric)
LEFT JOIN (SELECT p.*, CASE WHEN coalesce(r.cold, false) THEN 'cold' ELSE 'warm' END AS segment
           FROM per_acc p LEFT JOIN route_accounts r USING (account_id)) p ON p.segment = s.segment
GROUP BY s.segment, m.metric
"""
    return _sql(ROUTE_ACCOUNTS_CTE, _per_account_cte("per_acc", ks=(5,))) + body


COLD_WARM_METRICS_SQL = _cold_warm_sql()

SERVED_LOG_VALIDATION_SQL = """
WITH rows AS (SELECT DISTINCT * FROM served_recommendations),
req AS (
    SELECT request_id,
      CASE WHEN count(DISTINCT rank) <> count(*) OR min(rank) <> 1 OR max(rank) <> count(*) THEN 'bad_ranks'
           WHEN count(DISTINCT feature_id) <> count(*) THEN 'repeated_feature'
           WHEN count(*) FILTER (WHERE feature_id NOT IN (SELECT feature_id FROM features)) > 0 THEN 'unknown_feature'
           WHEN count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM accounts)) > 0 THEN 'unknown_account'
      END AS reason
    FROM rows GROUP BY request_id)
SELECT request_id, account_id, served_at, model_version, rank, feature_id, relevance_score, cold_start_used, reason_code
FROM rows JOIN req USING (request_id) WHERE reason IS NULL
"""
