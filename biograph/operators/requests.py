"""Analytics over user lookup requests and the landing manifest.

A redelivered request repeats its whole row, so one row per request_id is the
request. Typed disease ids are cleaned only of edge white space: case,
prefixes, full-width letters and zero-width spaces stay, so such ids miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from biograph.functions.ids import clean_ref, normal_ref, strip_space
from biograph.functions.reports import EMPTY_ID_MESSAGE, NO_CANDIDATES_MESSAGE, candidates_report, profile_report
from biograph.graph import Graph
from biograph.operators.candidates import candidate_periods, candidate_sweep, candidates_for
from biograph.operators.profiles import graph_profiles

LOOKUP_ACTIONS = ("profile", "candidates")
_MICROS = 1_000_000


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id (redelivered copies are equal rows)."""
    return requests.dropDuplicates(["request_id"])


def lookups(requests: DataFrame) -> DataFrame:
    """Profile and candidate requests, one per request_id, with the cleaned id
    as ``disease_id`` (null when blank)."""
    return (distinct_requests(requests.where(F.col("action").isin(list(LOOKUP_ACTIONS))))
            .withColumn("disease_id", clean_ref(F.col("disease_ref"))))


def late_requests(requests: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Requests received more than ``threshold_seconds`` after they were made,
    with the delay in whole seconds (rounded down)."""
    delay = F.unix_micros("received_at") - F.unix_micros("requested_at")
    return (distinct_requests(requests)
            .where(delay > threshold_seconds * _MICROS)
            .select("request_id", "requested_at", "received_at",
                    F.floor(delay / F.lit(_MICROS)).cast("long").alias("delay_seconds")))


def request_counts_by_hour(requests: DataFrame) -> DataFrame:
    """Distinct requests per UTC hour of request time and action."""
    return (distinct_requests(requests)
            .groupBy(F.window("requested_at", "1 hour").start.alias("window_start"), "action")
            .agg(F.count(F.lit(1)).alias("requests")))


def top_requested_diseases(requests: DataFrame, k: int = 20) -> DataFrame:
    """The k cleaned disease ids asked about in the most requests, ties by id."""
    counts = (lookups(requests).where(F.col("disease_id").isNotNull())
              .groupBy("disease_id").agg(F.count(F.lit(1)).alias("requests")))
    top = counts.orderBy(F.col("requests").desc(), F.col("disease_id").asc()).limit(k)
    return (top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("requests").desc(), F.col("disease_id").asc())))
        .select("rank", "disease_id", "requests"))


def unknown_id_requests(requests: DataFrame, graph: Graph) -> DataFrame:
    """Lookup requests whose id is blank or names no stored disease."""
    known = graph.diseases().select(F.col("id").alias("disease_id"), F.lit(True).alias("known"))
    return (lookups(requests).join(known, "disease_id", "left")
            .withColumn("reason", F.when(F.col("disease_id").isNull(), F.lit("blank"))
                        .when(F.col("known").isNull(), F.lit("unknown")))
            .where(F.col("reason").isNotNull())
            .select("request_id", "disease_ref", "reason"))


def request_reports(requests: DataFrame, graph: Graph) -> DataFrame:
    """The terminal report for every profile or candidate request.

    Profiles are computed only for the ids of profile requests and candidates
    only for the ids of candidate requests: the requested ids narrow the edges
    through semi-joins before any list is built. Both kinds of text then form
    one table, so requests join once, on a key that skew handling can split."""
    reqs = lookups(requests)

    def asked(action: str) -> DataFrame:
        return (reqs.where((F.col("action") == action) & F.col("disease_id").isNotNull())
                .select(F.col("disease_id").alias("id")).distinct())

    profiles = graph_profiles(graph, disease_ids=asked("profile")).select(
        F.lit("profile").alias("action"), F.col("id").alias("disease_id"),
        profile_report(F.col("name"), F.col("drugs"), F.col("locations"), F.col("genes")).alias("text"))
    compounds = (candidates_for(graph, asked("candidates"))
                 .groupBy("disease_id")
                 .agg(F.sort_array(F.collect_list(F.struct(F.col("compound_id").alias("id"),
                                                           F.col("compound_name").alias("name"))))
                      .alias("compounds"))
                 .select(F.lit("candidates").alias("action"), "disease_id",
                         candidates_report(F.col("compounds")).alias("text")))
    report = (F.when(F.col("disease_id").isNull(), F.lit(EMPTY_ID_MESSAGE))
              .when(F.col("action") == "candidates", F.coalesce("text", F.lit(NO_CANDIDATES_MESSAGE)))
              .otherwise(F.col("text")))
    return (reqs.join(profiles.unionByName(compounds), ["action", "disease_id"], "left")
            .select("request_id", "action", "disease_id", report.alias("report")))


def profile_reports(graph: Graph) -> DataFrame:
    """(disease_id, report): the profile report of every stored disease."""
    return graph_profiles(graph).select(
        F.col("id").alias("disease_id"),
        profile_report(F.col("name"), F.col("drugs"), F.col("locations"), F.col("genes")).alias("report"))


def candidate_reports(graph: Graph) -> DataFrame:
    """(disease_id, report): the candidate report of every stored disease."""
    return candidate_sweep(graph).select("disease_id", candidates_report(F.col("compounds")).alias("report"))


def late_files(load_batches: DataFrame) -> DataFrame:
    """Files that landed after a file of the same kind with a higher batch number,
    with how many such files overtook each.

    This counts, per file f, the files g of its kind with batch_no(g) > batch_no(f)
    and landed_at(g) < landed_at(f), without pairing files. Files are ranked by
    batch number, highest first, so the overtaking candidates of f are exactly
    the ranks below rank(f). That rank range splits into power-of-two blocks
    (one per set bit of rank(f)); every file is a point in one block per level,
    and every file asks one question per set bit of its rank. Inside a block a
    running count ordered by landing time answers each question. Work is
    O(n log n) rows, and no group ever holds a pair of files.
    """
    by_batch = Window.partitionBy("file_kind").orderBy(F.col("batch_no").desc())
    files = (load_batches.select("batch_no", "file_kind", "landed_at")
             .withColumn("rank", F.row_number().over(by_batch) - 1)
             .withColumn("files", F.count(F.lit(1)).over(Window.partitionBy("file_kind"))))
    # Ranks run to files - 1; its binary length is the number of levels.
    top = F.length(F.bin(F.col("files") - 1)) - 1
    files = files.withColumn("level", F.explode(F.sequence(F.lit(0), top)))
    shifted = F.expr("shiftright(rank, level)")
    points = files.select("file_kind", "level", shifted.alias("block"), "landed_at",
                          F.lit(None).cast("long").alias("asker"), F.lit(1).alias("point"))
    # Bit `level` of the rank set means the block just below rank >> level lies
    # wholly under the rank.
    questions = (files.where(shifted % 2 == 1)
                 .select("file_kind", "level", (shifted - 1).alias("block"), "landed_at",
                         F.col("batch_no").alias("asker"), F.lit(0).alias("point")))
    # At equal landing times questions sort before points, so only strictly
    # earlier landings are counted.
    running = (Window.partitionBy("file_kind", "level", "block").orderBy("landed_at", "point")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    answers = (points.unionByName(questions)
               .withColumn("earlier", F.sum("point").over(running))
               .where(F.col("asker").isNotNull())
               .groupBy(F.col("asker").alias("batch_no"))
               .agg(F.sum("earlier").alias("overtaken_by"))
               .where(F.col("overtaken_by") > 0))
    return (load_batches.select("batch_no", "file_kind", "landed_at")
            .join(answers, "batch_no")
            .select("batch_no", "file_kind", "landed_at", F.col("overtaken_by").cast("long")))


def resolve_disease_refs(requests: DataFrame, graph: Graph) -> DataFrame:
    """Which stored disease each profile or candidate request means:
    (request_id, disease_ref, disease_id, status).

    ``exact`` ids match but for white space around them; ``repaired`` ones match a
    single disease once case, width, prefix and invisible characters are ignored,
    ``ambiguous`` ones several. Misspelt ids are ``unknown``, never guessed."""
    asked = (distinct_requests(requests.where(F.col("action").isin(list(LOOKUP_ACTIONS))))
             .select("request_id", "disease_ref", strip_space(F.col("disease_ref")).alias("_exact"),
                     normal_ref(F.col("disease_ref")).alias("_normal")))
    ids = graph.diseases().select("id")
    similar = (ids.groupBy(normal_ref(F.col("id")).alias("_normal"))
               .agg(F.count(F.lit(1)).alias("_diseases"), F.min("id").alias("_similar")))
    found = (asked.join(ids.select(F.col("id").alias("_exact"), F.lit(True).alias("_stored")), "_exact", "left")
             .join(similar, "_normal", "left"))
    status = (F.when(F.coalesce("_normal", F.lit("")) == "", "blank").when(F.col("_stored"), "exact")
              .when(F.col("_diseases") == 1, "repaired").when(F.col("_diseases") > 1, "ambiguous")
              .otherwise("unknown"))
    disease = F.when(status == "exact", F.col("_exact")).when(status == "repaired", F.col("_similar"))
    return found.select("request_id", "disease_ref", disease.alias("disease_id"), status.alias("status"))


def outdated_candidate_answers(requests: DataFrame, graph: Graph) -> DataFrame:
    """Candidate requests whose answer has changed since: (request_id, disease_id,
    requested_at, candidates_then, candidates_now, added, removed).

    The graph's edges carry ``seen``, when each first landed. Candidates are never
    paired with requests: each disease gets its counts for every span of time
    between changes, and a request looks up the span it falls into, by disease
    and day, so that a much requested disease is spread over its days."""
    asked = lookups(requests.where(F.col("action") == "candidates")).select("request_id", "disease_id", "requested_at")
    days = asked.agg(F.min("requested_at"), F.max("requested_at")).first()
    first, last = F.lit(days[0]).cast("timestamp"), F.lit(days[1]).cast("timestamp")
    lasting = F.col("closed").isNull().cast("long")
    periods = candidate_periods(graph)
    opened = periods.select("disease_id", F.col("opened").alias("start"), lasting.alias("_lasting"),
                            (1 - lasting).alias("_passing"))
    closed = (periods.where(F.col("closed").isNotNull())
              .select("disease_id", F.col("closed").alias("start"), F.lit(0).cast("long").alias("_lasting"),
                      F.lit(-1).cast("long").alias("_passing")))
    # What holds before anything has landed, for requests of that time.
    nothing = opened.select("disease_id").distinct().select(
        "disease_id", F.lit(None).cast("timestamp").alias("start"), F.lit(0).cast("long").alias("_lasting"),
        F.lit(0).cast("long").alias("_passing"))
    changes = (opened.unionByName(closed).unionByName(nothing).groupBy("disease_id", "start")
               .agg(F.sum("_lasting").alias("_lasting"), F.sum("_passing").alias("_passing")))
    # One row per disease and landing time: at most one per landed file.
    order = Window.partitionBy("disease_id").orderBy(F.col("start").asc_nulls_first())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select(
        "disease_id", "start", F.lead("start").over(order).alias("end"),
        F.sum("_lasting").over(so_far).alias("kept"), F.sum("_passing").over(so_far).alias("removed"),
        F.sum("_lasting").over(Window.partitionBy("disease_id")).alias("candidates_now"))
    spans = (spans.withColumn("added", F.col("candidates_now") - F.col("kept"))
             .where((F.col("added") > 0) | (F.col("removed") > 0))
             .where((F.coalesce("start", first) <= last) & (F.coalesce("end", last) >= first)))
    day = F.explode(F.sequence(F.to_date(F.greatest("start", first)), F.to_date(F.least("end", last))))
    within = ((F.col("start").isNull() | (F.col("start") <= F.col("requested_at")))
              & (F.col("end").isNull() | (F.col("requested_at") < F.col("end"))))
    return (asked.withColumn("_day", F.to_date("requested_at")).join(spans.withColumn("_day", day), ["disease_id", "_day"])
            .where(within)
            .select("request_id", "disease_id", "requested_at",
                    (F.col("kept") + F.col("removed")).alias("candidates_then"), "candidates_now", "added", "removed"))
