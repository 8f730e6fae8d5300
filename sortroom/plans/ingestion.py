"""Jobs that load emailed files into a warehouse.

Each job writes under ``output_dir``, which defaults to a new warehouse in the session's checkpoint
folder. Loads are idempotent: a rerun on the same folder loads nothing twice. Links are fetched through
``web`` if given, otherwise from the ``hosted_files`` table.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from sortroom.clock import DEFAULT_CLOCK, RunClock
from sortroom.functions.dates import local_date
from sortroom.functions.names import TIMESTAMP_COLUMN
from sortroom.loader import Loader
from sortroom.operators.discovery import Mail, stage_parsed_mail
from sortroom.operators.inspection import NamingConfig
from sortroom.operators.outcomes import (
    FAILED_OUTCOMES,
    LOAD_ORDER,
    UNUSABLE_STATUSES,
    WRITTEN_OUTCOMES,
)
from sortroom.operators.skew import with_group_aggregates
from sortroom.sinks.batches import Batch
from sortroom.sinks.warehouse import ITEM_KEY, Warehouse
from sortroom.sources.drive import FILE_PREFIX, SharedDrive
from sortroom.sources.feeds import (
    ATTACHMENT,
    BUNDLE,
    DRIVE,
    INVALID,
    LINK,
    Feeds,
    read_feeds,
)
from sortroom.sources.mail import read_mail
from sortroom.sources.tables import read_optional_table
from sortroom.sources.web import WebClient, create_stored_web_client
from sortroom.storage import WorkFolder, resolve_output_folder

# Shared drives are loaded by a separate job. Invalid feeds are included so that their mail is reported.
SCHEDULED_KINDS = (ATTACHMENT, LINK, BUNDLE, INVALID)


def build_loader(
    data_dir: str,
    warehouse: Warehouse,
    feeds: Feeds,
    web: WebClient | None = None,
    **options,
) -> Loader:
    """Build a loader for ``feeds`` with the input tables that their kinds require."""
    spark = warehouse.spark
    if web is None and feeds.has_links:
        web = create_stored_web_client(spark, data_dir)
    if DRIVE in feeds.kinds:
        web = SharedDrive(
            read_optional_table(spark, data_dir, "drive_files"),
            feeds.clock.instant,
            web,
        )
    name_map = (
        read_optional_table(spark, data_dir, "table_name_map")
        if BUNDLE in feeds.kinds
        else None
    )
    prior_ledger = read_optional_table(spark, data_dir, "ingest_ledger")
    return Loader(
        warehouse, feeds, web, prior_ledger, NamingConfig(name_map), **options
    )


def rows_held(loader: Loader) -> DataFrame:
    """Return the stored rows of a loader's feeds, with cells ordered by each feed's output columns."""
    feeds = loader.feeds
    rows = loader.warehouse.destinations.read_all(feeds).join(
        feeds.settings("output_columns"), "feed_id"
    )
    reordered_cells = "transform(output_columns, name -> get(cells, int(array_position(columns, name)) - 1))"
    return rows.selectExpr(
        "feed_id",
        "file_key",
        "row_no",
        "message_id",
        "table_name AS destination",
        f"IF(columns = output_columns, cells, {reordered_cells}) AS cells",
        TIMESTAMP_COLUMN,
    )


def run_scheduled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    clock: RunClock,
    web: WebClient | None,
    *kinds: str,
    mail: Mail | None = None,
    **options,
) -> tuple[Loader, Batch]:
    """Load the due feeds of the given kinds. The returned loader covers all feeds of those kinds.

    Pass ``mail`` to reuse an archive that has already been read.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    feeds = read_feeds(spark, data_dir, clock, warehouse.cursors()).of_kind(*kinds)
    loader = build_loader(data_dir, warehouse, feeds, web, **options)
    mail = read_mail(spark, data_dir) if mail is None else mail
    return loader, replace(loader, feeds=feeds.scheduled()).load(mail)


def ingest_attachments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
) -> DataFrame:
    """Load the new CSV, workbook and ZIP attachments of due feeds. Returns the stored rows after the load."""
    loader, _ = run_scheduled(spark, data_dir, output_dir, clock, None, ATTACHMENT)
    return rows_held(loader)


def ingest_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Download and load the new linked reports of due feeds. Returns the stored rows after the load."""
    loader, _ = run_scheduled(spark, data_dir, output_dir, clock, web, LINK)
    return rows_held(loader)


def ingest_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Load each member of the due feeds' new ZIP bundles into its own table.

    A member that adds a column is routed to a dated table. Returns the stored non-null cells after the load.
    """
    loader, _ = run_scheduled(spark, data_dir, output_dir, clock, web, BUNDLE)
    rows = loader.warehouse.destinations.read_all(loader.feeds).join(
        loader.feeds.settings(), "feed_id"
    )
    cells = rows.select("*", posexplode("cells").alias("index", "cell")).where(
        col("cell").isNotNull()
    )
    return cells.selectExpr(
        "feed_id",
        "message_id",
        "int(item_no) AS member_no",
        "row_no",
        "columns[index] AS column_name",
        "table_name",
        "cell",
        TIMESTAMP_COLUMN,
    )


def ingest_bundles_lookback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
    lookback_days: int = 4,
) -> DataFrame:
    """Load bundles in the lookback window regardless of schedule, rejecting members missing from the name map.

    Cursors do not advance, since older mail is not scanned. Returns the outcome of every member.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    feeds = (
        read_feeds(spark, data_dir, clock).of_kind(BUNDLE).looking_back(lookback_days)
    )
    loader = build_loader(data_dir, warehouse, feeds, web, advance_cursors=False)
    batch = replace(loader, naming=replace(loader.naming, strict=True)).load(
        read_mail(spark, data_dir)
    )
    return (
        batch.outcomes()
        .where("is_first_copy AND outcome != 'skipped'")
        .selectExpr(
            "feed_id",
            "message_id",
            "int(item_no) AS member_no",
            "IF(outcome = 'replaced', 'loaded', outcome) AS outcome",
            "target_table AS table_name",
            "IF(target_table IS NULL, NULL, row_count) AS row_count",
        )
    )


def ingest_drive_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Load the files linked from shared-drive notifications. Returns the outcome of every file.

    A link to a folder in ``drive_files`` expands to all its files, with their ids as ``item_no``. Any other
    link is treated as a file, with a negative ``item_no``. The format (CSV, workbook or ZIP) is detected
    from the content, and each file gets its own ledger entry.
    """
    _, batch = run_scheduled(spark, data_dir, output_dir, clock, web, DRIVE)
    return batch.outcomes().selectExpr(
        "feed_id",
        "message_id",
        "item_no",
        "file_key",
        "destination",
        "outcome",
        "IF(target_table IS NULL, 0, row_count) AS rows_loaded",
        "error_text",
    )


def run_due_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Run the scheduled load of all due attachment, link and bundle feeds in one scan of the mail.

    Returns one row per feed, with its file, row and failure counts and its cursor after the run.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    feeds = read_feeds(spark, data_dir, clock, warehouse.cursors())
    due_feeds = feeds.of_kind(*SCHEDULED_KINDS).scheduled()
    batch = build_loader(data_dir, warehouse, due_feeds, web).load(
        read_mail(spark, data_dir)
    )

    is_written = col("outcome").isin(*WRITTEN_OUTCOMES)
    counts = (
        batch.outcomes()
        .groupBy("feed_id")
        .agg(
            count_if(is_written).alias("files_loaded"),
            F.sum(when(is_written, col("row_count"))).alias("rows_loaded"),
            count_if(col("outcome").isin(*FAILED_OUTCOMES)).alias("failures"),
        )
    )
    cursors = read_feeds(spark, data_dir, clock, warehouse.cursors()).settings(
        col("cursor_date").alias("last_run_date"), "last_run_hour"
    )
    summary = feeds.frame.select("feed_id", "is_due").join(counts, "feed_id", "left")
    return summary.fillna(0, ["files_loaded", "rows_loaded", "failures"]).join(
        cursors, "feed_id"
    )


def quarantine_failures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Run the scheduled load and return the rows it added to the failures table.

    The ``fail`` write mode is evaluated per feed kind, as if each kind ran as a separate job.
    """
    _, batch = run_scheduled(
        spark, data_dir, output_dir, clock, web, *SCHEDULED_KINDS, fail_per_kind=True
    )
    return batch.failures().withColumn("item_no", col("item_no").cast("int"))


def failure_digest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Run the scheduled load and aggregate its issues into one alert per feed, table and reason.

    Failures are reported under the feed's destination and diverted members under their dated table,
    each with the latest occurrence as an example.
    """
    _, batch = run_scheduled(spark, data_dir, output_dir, clock, web, *SCHEDULED_KINDS)
    issues = batch.outcomes(*FAILED_OUTCOMES, "diverted").withColumn(
        "table_name", coalesce("target_table", "destination")
    )
    alerts = issues.groupBy(
        "feed_id", "table_name", col("outcome").alias("reason")
    ).agg(
        count("*").alias("item_count"),
        F.min("received_at").alias("first_received_at"),
        F.max(struct("received_at", "message_id", "item_no", "error_text")).alias(
            "newest"
        ),
    )
    return alerts.selectExpr(
        "* EXCEPT (newest)",
        "newest.received_at AS last_received_at",
        "newest.message_id AS last_message_id",
        "newest.error_text AS last_error_text",
    )


def load_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Load the due attachment and link feeds, and return the audit record of each file.

    Outcomes are evaluated per feed kind: only files of the same kind cause a file to count as rejected or replaced.
    """
    _, batch = run_scheduled(
        spark, data_dir, output_dir, clock, web, ATTACHMENT, LINK, fail_per_kind=True
    )
    load_position = struct(*LOAD_ORDER)
    last_replace = F.max(when(col("if_exists") == "replace", load_position)).alias(
        "last_replace"
    )
    files = with_group_aggregates(
        batch.outcomes(),
        ["target_table", "kind"],
        last_replace,
        spread_by=["message_id"],
    )
    outcome = (
        when(col("outcome").isin(*UNUSABLE_STATUSES), "failed")
        .when(load_position < col("last_replace"), "replaced")
        .when(col("outcome").isin(*WRITTEN_OUTCOMES), "loaded")
        .otherwise(col("outcome"))
    )
    return files.select(
        "feed_id",
        "message_id",
        "part_no",
        "file_key",
        "destination",
        outcome.alias("outcome"),
        expr("IF(target_table IS NULL, 0, row_count) AS rows_written"),
    )


def retry_missed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
) -> DataFrame:
    """Retry files that are older than their feed's cursor but missing from the ledger.

    Only append-mode feeds are included, since an old file must not overwrite a newer one. Cursors do not advance.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    feeds = (
        read_feeds(spark, data_dir, clock, warehouse.cursors())
        .single_file()
        .where("if_exists = 'append'")
    )
    loader = build_loader(
        data_dir, warehouse, feeds.behind_cursor(), web, advance_cursors=False
    )
    retry_outcomes = (
        loader.load(read_mail(spark, data_dir)).outcomes().where("outcome != 'known'")
    )
    return retry_outcomes.selectExpr(
        "feed_id",
        "message_id",
        "part_no",
        "file_key",
        "outcome",
        "IF(outcome = 'loaded', row_count, 0) AS rows_loaded",
    )


def retry_missed_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
    hours_later: int = 24,
) -> DataFrame:
    """Load due bundles and drive files, then run ``recover_downloads`` with the clock advanced by ``hours_later``."""
    root = resolve_output_folder(spark, output_dir, "warehouse")
    feeds = read_feeds(
        spark, data_dir, clock, Warehouse(spark, root).cursors()
    ).of_kind(BUNDLE, DRIVE)
    mail = stage_parsed_mail(
        read_mail(spark, data_dir), _select_scheduled_or_recovery_feeds(feeds)
    )
    for kind in (BUNDLE, DRIVE):
        run_scheduled(spark, data_dir, root, clock, web, kind, mail=mail)
    retry_clock = replace(
        clock, local_time=clock.local_time + timedelta(hours=hours_later)
    )
    return recover_downloads(spark, data_dir, root, retry_clock, web, mail)


def _select_scheduled_or_recovery_feeds(feeds: Feeds) -> Feeds:
    """Select append-mode feeds for a full archive scan, and other due feeds for a scan from their cursors."""
    is_append = col("if_exists") == "append"
    selected = feeds.frame.where(is_append | col("is_due"))
    return replace(
        feeds,
        frame=selected.withColumn("window_start", when(~is_append, col("cursor_date"))),
    )


def recover_downloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
    mail: Mail | None = None,
) -> DataFrame:
    """Scan the full archive and load the bundles, then the drive files, that are missing from the ledger.

    Schedules and cursors are ignored, and cursors do not advance. Only append-mode feeds are included, since an
    old file must not overwrite a newer one. Returns the outcome of each bundle member and each file in a folder.
    Pass ``mail`` to reuse an archive that has already been read.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    feeds = read_feeds(spark, data_dir, clock).where("if_exists = 'append'")
    mail = read_mail(spark, data_dir) if mail is None else mail
    bundle_batch, drive_batch = (
        build_loader(
            data_dir, warehouse, feeds.of_kind(kind), web, advance_cursors=False
        ).load(mail)
        for kind in (BUNDLE, DRIVE)
    )
    outcomes = bundle_batch.outcomes().union(
        drive_batch.outcomes().where(col("file_key").startswith(FILE_PREFIX))
    )
    return outcomes.where("outcome NOT IN ('known', 'skipped')").selectExpr(
        *ITEM_KEY,
        "kind",
        "outcome",
        "target_table AS table_name",
        "IF(target_table IS NULL, 0, row_count) AS rows_loaded",
    )


def backfill_destinations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    web: WebClient | None = None,
    keep_in: WorkFolder | None = None,
) -> DataFrame:
    """Rebuild all single-file destinations and their ledger from the full archive.

    Returns the resulting file, row and null cell counts per table and local message date.
    For ``keep_in``, see ``Loader.load``.
    """
    warehouse = Warehouse(spark, resolve_output_folder(spark, output_dir, "warehouse"))
    feeds = read_feeds(spark, data_dir, clock).single_file()
    loader = Loader(
        warehouse,
        feeds,
        web or create_stored_web_client(spark, data_dir),
        advance_cursors=False,
        rebuild=True,
    )
    loader.load(read_mail(spark, data_dir), keep_in=keep_in)
    rows = rows_held(loader).withColumn(
        "updated_date", local_date(col(TIMESTAMP_COLUMN), clock.zone)
    )
    return rows.groupBy("destination", "updated_date").agg(
        count_if(col("row_no") == 1).alias("file_count"),
        count("*").alias("row_count"),
        F.sum(array_size("cells") - array_size(array_compact("cells"))).alias(
            "null_cells"
        ),
    )


def resume_stopped_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clock: RunClock = DEFAULT_CLOCK,
    stop_at: datetime = datetime(2023, 11, 1, tzinfo=UTC),
) -> DataFrame:
    """Simulate an attachment load interrupted between its data and ledger writes, then recover from it.

    The first run processes mail received before ``stop_at``. The second completes it from persisted state
    and loads the rest, and the third finds nothing new. Returns the ledger, with the stored row count
    of each entry's file. The mail is parsed once up front for all three runs; each run determines
    what is already loaded from the warehouse alone.
    """
    root = resolve_output_folder(spark, output_dir, "warehouse")
    feeds = read_feeds(spark, data_dir, clock).of_kind(ATTACHMENT).scheduled()
    mail = read_mail(spark, data_dir)
    mail = stage_parsed_mail(mail, feeds)

    initial_loader = build_loader(data_dir, Warehouse(spark, root), feeds)
    mail_before_cutoff = mail.where(col("received_at") < lit(stop_at))
    initial_loader.prepare(
        mail_before_cutoff, WorkFolder(spark, initial_loader.warehouse.work_root)
    ).write_data()

    recovery_loader = replace(initial_loader, warehouse=Warehouse(spark, root))
    recovery_loader.load(mail)
    recovery_loader.load(mail)

    warehouse = recovery_loader.warehouse
    counts = (
        warehouse.destinations.read_all()
        .groupBy("feed_id", "file_key")
        .agg(count("*").alias("rows_held"))
    )
    ledger = warehouse.ledger().select(
        "feed_id", "file_key", "message_id", "destination"
    )
    return ledger.join(counts, ["feed_id", "file_key"], "left").fillna({"rows_held": 0})
