"""Read queries on the keyed store: pages of recent events, user profiles, and lookup responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adtrail.functions.row_keys import key_prefix
from adtrail.operators.cells import RECORD_KEY, cells_to_records, cell_precedence
from adtrail.operators.joins import lookup_join, prefilter, salted_join, union_by_name
from adtrail.operators.loads import Load, spread
from adtrail.operators.ranking import top_n_per_group
from adtrail.operators.timeline import Frame, Timeline, running_max
from adtrail.schemas import EVENT_QUALIFIERS
from adtrail.session import get_shuffle_partitions
from adtrail.sources.scratch import materialize

PAGE_SIZE = 5

# Maximum number of tasks that the versions of a single row key are distributed across.
_MAX_ORIGINS = 256

STATUS_OK = 200
STATUS_BAD_REQUEST = 400
STATUS_NOT_FOUND = 404
ERROR_MESSAGES = {
    STATUS_BAD_REQUEST: "user_id is required",
    STATUS_NOT_FOUND: "no events for this user",
}

PAGE_FIELDS = ("row_key", *EVENT_QUALIFIERS)
PAGE_TYPE = f"array<struct<{', '.join(f'{name}: string' for name in PAGE_FIELDS)}>>"
PROFILE_SCHEMA = f"user_id string, event_count bigint, recent_events {PAGE_TYPE}"
RESPONSES_SCHEMA = f"request_id bigint, user_id string, status int, event_count bigint, recent_events {PAGE_TYPE}, body string"


def recent_events(records: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return each user's latest records (those with the smallest row keys), with a 1-based ``position``."""
    return top_n_per_group(records, ["user_id"], ["row_key"], limit)


def get_latest_records(cells: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Compute :func:`recent_events` directly from cells, pruning to each user's smallest row keys within each task.

    The remaining cells are partially aggregated per task, so a row key with many versions is processed in parallel.
    The partial records are then merged per user. Users are sampled up front to size the tasks.
    """
    load = Load.of(cells, ["user_id"])
    latest_cells = (F.max(cell_precedence(q)).alias(q) for q in EVENT_QUALIFIERS)
    partials = (
        _prune_to_top_keys(cells, ["user_id"], limit, load)
        .groupBy("user_id", "origin", "row_key")
        .agg(*latest_cells)
    )
    by_user = (
        spread(partials, load.tasks, "user_id")
        if load.tasks
        else partials.repartition("user_id")
    )
    values = (F.max(q)["cell_value"].alias(q) for q in EVENT_QUALIFIERS)
    return recent_events(by_user.groupBy(*RECORD_KEY).agg(*values), limit)


def _prune_to_top_keys(
    cells: DataFrame, keys: list[str], limit: int, load: Load | None = None
) -> DataFrame:
    """Keep the cells of the ``limit`` smallest row keys per group and ``origin``, a salt covering one or a few tasks.

    Spark applies the limit before the shuffle, which sorts an entire file split. A large ``load`` is therefore
    repartitioned first, with hot keys salted across all tasks.
    """
    partition_cols = [*keys, "origin"]
    if load and load.tasks:
        salt = F.pmod(
            F.xxhash64("row_key", "cell_ts", "seq", F.spark_partition_id()),
            F.lit(load.tasks),
        )
        origin = (
            F.lit(0)
            if load.is_busy is None
            else F.when(load.is_busy, salt).otherwise(0)
        )
        cells = spread(cells.withColumn("origin", origin), load.tasks, *partition_cols)
        # IDs share a common prefix, so sorting by their hash first is much faster.
        partition_cols = [F.xxhash64(*partition_cols), *partition_cols]
    else:
        num_origins = min(get_shuffle_partitions(cells.sparkSession), _MAX_ORIGINS)
        cells = cells.withColumn("origin", F.spark_partition_id() % num_origins)
    key_rank = F.dense_rank().over(
        Window.partitionBy(*partition_cols).orderBy("row_key")
    )
    return cells.withColumn("place", key_rank).filter(F.col("place") <= limit)


def collect_page() -> Column:
    """Aggregate a page's records into the ``recent_events`` array, newest first, skipping null row keys."""
    record = F.when(F.col("row_key").isNotNull(), F.struct(*PAGE_FIELDS))
    return F.sort_array(F.collect_list(record)).alias("recent_events")


def build_profiles(cells: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Build a profile for each user. ``event_count`` is the page length, not the user's total."""
    return _aggregate_profiles(get_latest_records(cells, limit))


def _aggregate_profiles(pages: DataFrame) -> DataFrame:
    return pages.groupBy("user_id").agg(
        F.count("*").alias("event_count"), collect_page()
    )


def profile_json() -> Column:
    """Serialize a profile as a JSON object, omitting null fields."""
    return F.to_json(
        F.struct("user_id", "event_count", "recent_events"),
        {"ignoreNullFields": "true"},
    )


def profiles_to_json(profiles: DataFrame) -> DataFrame:
    """Return each ``user_id`` with its profile serialized as JSON in ``body``."""
    return profiles.select("user_id", profile_json().alias("body"))


def scan_from(cells: DataFrame, start_key: str, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the first ``limit`` records at or after ``start_key``, across all users."""
    return _read_first_records(cells.filter(F.col("row_key") >= start_key), limit)


def scan_user(
    cells: DataFrame, user_id: str | None, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return one user's latest records. Files are sorted by key, so predicate pushdown skips most of them."""
    if not user_id:
        raise ValueError(ERROR_MESSAGES[STATUS_BAD_REQUEST])
    return _read_first_records(cells.filter(F.col("user_id") == user_id), limit)


def get_user_profile(
    cells: DataFrame, user_id: str | None, limit: int = PAGE_SIZE
) -> str | None:
    """Return one user's profile as JSON, or None if the user is not in the store."""
    row = profiles_to_json(
        _aggregate_profiles(scan_user(cells, user_id, limit))
    ).first()
    return row["body"] if row else None


def _read_first_records(cells: DataFrame, limit: int) -> DataFrame:
    """Find the smallest keys by scanning only the ``row_key`` column, then read the cells for those keys."""
    candidate_keys = _prune_to_top_keys(cells.select("row_key"), [], limit).select(
        "row_key"
    )
    keys = [key for (key,) in candidate_keys.distinct().orderBy("row_key").take(limit)]
    page = (
        cells_to_records(cells.filter(F.col("row_key").isin(keys)))
        .orderBy("row_key")
        .limit(limit)
    )
    # An unpartitioned window is safe here because its input is a single page.
    return page.select(
        F.row_number().over(Window.orderBy("row_key")).alias("position"),
        "user_id",
        *PAGE_FIELDS,
    )


def has_user_id() -> Column:
    """Check that ``user_id`` is neither null nor empty. A whitespace-only ID is accepted."""
    return F.coalesce(F.col("user_id") != "", F.lit(False))


def request_status(is_found: Column) -> Column:
    """Return the status code: 400 if the user ID is missing, 200 if the user is found, otherwise 404."""
    return (
        F.when(~has_user_id(), STATUS_BAD_REQUEST)
        .when(is_found, STATUS_OK)
        .otherwise(STATUS_NOT_FOUND)
    )


def classify_requests(requests: DataFrame, cells: DataFrame) -> DataFrame:
    """Add each request's ``status`` without building profiles."""
    users = cells.select("user_id").distinct().withColumn("known", F.lit(True))
    joined = lookup_join(requests, users, ["user_id"], "left")
    return joined.withColumn("status", request_status(F.col("known"))).drop("known")


def build_responses(requests: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build one response per request with its status, the profile (status 200 only), and the JSON ``body``."""
    documents = profiles.filter(has_user_id()).withColumn("body", profile_json())
    status = request_status(F.col("event_count").isNotNull())
    error = F.when(
        status == STATUS_BAD_REQUEST, ERROR_MESSAGES[STATUS_BAD_REQUEST]
    ).otherwise(ERROR_MESSAGES[STATUS_NOT_FOUND])
    return salted_join(requests, documents, "user_id", "request_id", "left").select(
        "request_id",
        "user_id",
        status.alias("status"),
        "event_count",
        "recent_events",
        F.coalesce("body", F.to_json(F.struct(error.alias("error")))).alias("body"),
    )


def lookup_profiles(
    requests: DataFrame, cells: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Look up the profile for each request. A partial page is never padded with other users' records."""
    return build_responses(
        requests, build_profiles(prefilter(cells, requests, ["user_id"]), limit)
    )


def scan_ranges(
    requests: DataFrame, cells: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the first ``limit`` records of an open-ended range scan from ``<user_id>#`` for each request.

    If the user has too few records, the scan continues into subsequent users; ``is_foreign`` flags those records.
    Start keys are sorted together with the store's row keys, which avoids comparing each request with the whole
    store. Values are then resolved only for the matched keys.
    """
    start_keys = requests.filter(has_user_id()).select(
        "request_id", key_prefix(F.col("user_id")).alias("key")
    )
    row_keys = cells.select(F.col("row_key").alias("key"))
    entries = row_keys.distinct().withColumn("row_key", F.col("key"))
    probes = start_keys.select("key").distinct()
    pages = Timeline(union_by_name(row_keys, start_keys), [], ["key"]).least(
        entries, probes, "row_key", limit, Frame.FROM_HERE
    )
    page_keys = materialize(
        pages.select("key", F.posexplode("least").alias("index", "row_key"))
    )
    matched_cells = lookup_join(
        cells, page_keys.select("row_key").distinct(), ["row_key"], "left_semi"
    )
    records = lookup_join(
        page_keys,
        cells_to_records(matched_cells, keys=["row_key"], like=cells),
        ["row_key"],
    )
    return salted_join(start_keys, records, "key", "request_id").select(
        "request_id",
        (F.col("index") + 1).alias("position"),
        *PAGE_FIELDS,
        (~F.col("row_key").startswith(F.col("key"))).alias("is_foreign"),
    )


def lookup_profiles_as_of(
    requests: DataFrame, cells: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Run a point-in-time lookup for each request, using the cells written at or before its ``request_ts``.

    Requests are sorted together with the writes twice: per user to find each page's row keys, then per row key to
    resolve their values. This avoids a cross product of a hot user's requests and cells.
    """
    # ``turn`` breaks timestamp ties, so any number of simultaneous requests can be split across tasks.
    order_by = ["at", "turn"]
    write_tiebreaker = F.lit(-(2**63)).alias("turn")
    valid_requests = requests.filter(has_user_id()).select(
        "request_id",
        "user_id",
        F.unix_micros("request_ts").alias("at"),
        F.col("request_id").alias("turn"),
    )
    cells = prefilter(cells, requests, ["user_id"]).select(
        "*", F.unix_micros("cell_ts").alias("at"), write_tiebreaker
    )

    first_writes = cells.groupBy(*RECORD_KEY).agg(
        F.min("at").alias("at"), write_tiebreaker
    )
    pages = Timeline(union_by_name(cells, valid_requests), ["user_id"], order_by).least(
        first_writes, valid_requests, "row_key", limit
    )
    page_keys = materialize(
        pages.select(*valid_requests.columns, F.explode("least").alias("row_key"))
    )

    latest_cells = (
        F.max(cell_precedence(q)).alias(f"{q}_cell") for q in EVENT_QUALIFIERS
    )
    writes = cells.groupBy(*RECORD_KEY, *order_by).agg(*latest_cells)
    snapshots = Timeline(union_by_name(cells, page_keys), RECORD_KEY, order_by).running(
        union_by_name(writes, page_keys),
        **{q: running_max(F.col(f"{q}_cell")) for q in EVENT_QUALIFIERS},
    )
    records = snapshots.filter(F.col("request_id").isNotNull()).withColumns(
        {q: F.col(q)["cell_value"] for q in EVENT_QUALIFIERS}
    )
    responses = requests.join(
        records.groupBy("request_id").agg(collect_page()), "request_id", "left"
    )
    status = request_status(F.col("recent_events").isNotNull())
    return responses.select("request_id", status.alias("status"), "recent_events")
