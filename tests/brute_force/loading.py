"""In-memory reference implementations of the ingestion jobs that load files sequentially."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from tests.brute_force.archive import HOUR, TODAY, ZONE, arrival

WRITTEN_OUTCOMES = ("loaded", "replaced", "diverted")


class Run:
    def __init__(self, files, strict=False, columns=(), suffix="2024_01_10"):
        self.outcome = {}
        self.written_to = {}
        self.kept = []
        self.tables = defaultdict(list)
        self.columns = dict(columns)
        self.suffix = suffix
        self.items = [item for file in files for item in file.items]
        seen = set()
        for file in sorted(files, key=arrival):
            key = file.feed.feed_id, file.file_key
            is_first = key not in seen and any(
                item.status == "ok" for item in file.items
            )
            if is_first:
                seen.add(key)
                self.kept += file.items
            for item in file.items:
                if item.status != "ok" or not is_first:
                    self.outcome[item.ids] = (
                        "repeat" if item.status == "ok" else item.status
                    )
                else:
                    self.outcome[item.ids] = (
                        "unmapped" if strict and item.is_unmapped else self._apply(item)
                    )

    def _apply(self, item):
        table, mode = item.table_name, item.feed.if_exists
        if mode == "fail" and table in self.columns:
            return "refused"
        if mode == "replace":
            self.outcome.update(
                {old.ids: "replaced" for old in self.tables.pop(table, [])}
            )
            self.columns.pop(table, None)
        has_new_column = not set(item.columns) <= set(
            self.columns.setdefault(table, item.columns)
        )
        target = (
            table + self.suffix if has_new_column and item.kind == "bundle" else table
        )
        self.tables[target].append(item)
        self.written_to[item.ids] = target
        return "loaded" if target == table else "diverted"

    def held(self):
        return [(table, item) for table, items in self.tables.items() for item in items]

    def rows(self):
        return [
            (
                item.feed.feed_id,
                item.file_key,
                row_no,
                item.message.message_id,
                table,
                cells,
                item.message.sent_at,
            )
            for table, item in self.held()
            for row_no, cells in enumerate(item.rows, 1)
        ]

    def with_outcomes(self):
        return [(item, self.outcome[item.ids]) for item in self.items]


def unknown(files):
    return [file for file in files if not file.is_known]


def scheduled(files):
    return Run([file for file in unknown(files) if file.in_run])


def all_outcomes(archive):
    return scheduled(
        archive.attachments + archive.links + archive.bundles
    ).with_outcomes()


def ingest_attachments(archive):
    return scheduled(archive.attachments).rows()


def ingest_links(archive):
    return scheduled(archive.links).rows()


def ingest_bundles(archive):
    return [
        (*member.ids, row_no, column, table, cell, member.message.sent_at)
        for table, member in scheduled(archive.bundles).held()
        for row_no, row in enumerate(member.rows, 1)
        for column, cell in zip(member.columns, row)
        if cell is not None
    ]


def ingest_bundles_lookback(archive):
    since = TODAY - timedelta(days=4)
    run = Run(
        [
            bundle
            for bundle in unknown(archive.bundles)
            if bundle.message.arrival_date >= since
        ],
        strict=True,
    )
    for member in run.kept:
        outcome = run.outcome[member.ids]
        table = run.written_to.get(member.ids)
        if outcome != "skipped":
            yield *member.ids, outcome.replace(
                "replaced", "loaded"
            ), table, table and len(member.rows)


def quarantine_failures(archive):
    file_groups = (archive.attachments, archive.links, archive.bundles)
    return _get_failures(
        archive,
        [pair for files in file_groups for pair in scheduled(files).with_outcomes()],
    )


def _get_failures(archive, outcomes):
    for item, outcome in outcomes:
        if outcome not in (*WRITTEN_OUTCOMES, "repeat", "skipped"):
            yield *item.ids, item.file_key, item.feed.destination, outcome
    for match in archive.matches:
        if match.in_run and not match.feed.is_valid:
            yield match.feed.feed_id, match.message.message_id, -1, None, match.feed.destination, "bad_config"


def failure_digest(archive):
    received_at_by_id = {
        message.message_id: message.received_at for message in archive.messages
    }
    diverted = [
        (*item.ids, None, item.table_name + "2024_01_10", o)
        for item, o in all_outcomes(archive)
        if o == "diverted"
    ]
    alerts = defaultdict(list)
    for feed_id, message_id, _, _, table, reason in [
        *_get_failures(archive, all_outcomes(archive)),
        *diverted,
    ]:
        alerts[feed_id, table, reason].append(
            (received_at_by_id[message_id], message_id)
        )
    return [
        (*key, len(events), min(events)[0], *max(events))
        for key, events in alerts.items()
    ]


def run_due_feeds(archive):
    failure_counts = Counter(
        row[0] for row in _get_failures(archive, all_outcomes(archive))
    )
    written_items = [
        item for item, outcome in all_outcomes(archive) if outcome in WRITTEN_OUTCOMES
    ]
    for feed in archive.feeds:
        row_counts = [len(item.rows) for item in written_items if item.feed is feed]
        cursor = (TODAY, HOUR) if row_counts else (feed.cursor_date, feed.last_run_hour)
        yield feed.feed_id, feed.is_due, len(row_counts), sum(
            row_counts
        ), failure_counts[feed.feed_id], *cursor


def load_audit(archive):
    outcomes = {
        **scheduled(archive.attachments).outcome,
        **scheduled(archive.links).outcome,
    }
    for file in archive.single_files:
        if file.in_run:
            outcome = (
                "known"
                if file.is_known
                else outcomes[file.ids] if file.status == "ok" else "failed"
            )
            yield *file.ids, file.file_key, file.feed.destination, outcome, (
                len(file.rows) if outcome in WRITTEN_OUTCOMES else 0
            )


def resume_stopped_run(archive):
    for file, outcome in scheduled(archive.attachments).with_outcomes():
        if outcome in WRITTEN_OUTCOMES:
            row_count = len(file.rows) if outcome == "loaded" else 0
            yield file.feed.feed_id, file.file_key, file.message.message_id, file.feed.destination, row_count


def retry_missed_files(archive):
    missed_files = [
        file
        for file in unknown(archive.single_files)
        if file.feed.if_exists == "append"
        and file.message.arrival_date < (file.feed.cursor_date or date.min)
    ]
    for file, outcome in Run(missed_files).with_outcomes():
        yield *file.ids, file.file_key, outcome, (
            len(file.rows) if outcome == "loaded" else 0
        )


def backfill_destinations(archive):
    files_by_table_and_date = defaultdict(list)
    for table, file in Run(archive.single_files).held():
        if file.rows:
            files_by_table_and_date[
                table, file.message.sent_at.astimezone(ZONE).date()
            ].append(file.rows)
    for key, files in files_by_table_and_date.items():
        yield *key, len(files), sum(map(len, files)), sum(
            row.count(None) for rows in files for row in rows
        )


def stream_ingest_attachments(archive):
    return Run(unknown(archive.attachments)).rows()


def stream_ingest_links(archive):
    return Run(unknown(archive.links)).rows()


def stream_ingest_bundles(archive):
    for table, member in Run(unknown(archive.bundles)).held():
        yield *member.ids, table, table != member.table_name, len(member.rows)


def _recover_missed_files(archive, now, previous_runs=()):
    loaded_keys = {
        (item.feed.feed_id, item.file_key)
        for run in previous_runs
        for item, outcome in run.with_outcomes()
        if outcome in WRITTEN_OUTCOMES
    }
    columns = {
        table: names for run in previous_runs for table, names in run.columns.items()
    }
    for files in (archive.bundles, archive.drive_files(now)):
        missed_files = [
            file
            for file in unknown(files)
            if file.feed.if_exists == "append"
            and (file.feed.feed_id, file.file_key) not in loaded_keys
        ]
        run = Run(missed_files, columns=columns, suffix=f"{now:%Y_%m_%d}")
        for item, outcome in run.with_outcomes():
            if outcome != "skipped":
                yield *item.ids, item.kind, outcome, run.written_to.get(item.ids), (
                    len(item.rows) if outcome in WRITTEN_OUTCOMES else 0
                )


def recover_downloads(archive):
    return _recover_missed_files(archive, datetime(2024, 1, 10, HOUR, tzinfo=ZONE))


def retry_missed_downloads(archive):
    now = datetime(2024, 1, 10, HOUR, tzinfo=ZONE)
    return _recover_missed_files(
        archive,
        now + timedelta(days=1),
        [scheduled(archive.bundles), scheduled(archive.drive_files(now))],
    )


def merge_dated_tables(archive):
    members_by_table = defaultdict(list)
    for table, member in scheduled(archive.bundles).held():
        members_by_table[member.table_name].append((member, table != member.table_name))
    for table, members in members_by_table.items():
        base_columns = {
            name.lower()
            for member, is_diverted in members
            if not is_diverted
            for name in member.columns
        }
        rows = [
            dict(zip(map(str.lower, member.columns), row))
            for member, _ in members
            for row in member.rows
        ]
        n_merged = sum(
            len(member.rows) for member, is_diverted in members if is_diverted
        )
        for name in {name.lower() for member, _ in members for name in member.columns}:
            yield table, name, name not in base_columns, len(rows), n_merged, sum(
                row.get(name) is not None for row in rows
            )


def reload_corrected_files(archive):
    non_append_tables = {
        feed.destination
        for feed in archive.feeds
        if feed.is_valid and feed.if_exists != "append"
    }
    latest_by_key = {
        (file.feed.feed_id, file.file_key): file for file in archive.readable_files
    }
    versions = [
        (old, latest_by_key[old.feed.feed_id, old.file_key])
        for table, old in Run(archive.single_files).held()
        if table not in non_append_tables
    ]
    row_counts = Counter(new.table_name for _, new in versions for _ in new.rows)
    for old, new in versions:
        if old.rows != new.rows:
            lineage = (
                old.message.message_id,
                new.message.message_id,
                new.part_no,
                new.message.sent_at,
            )
            yield old.feed.feed_id, old.file_key, old.table_name, *lineage, len(
                old.rows
            ), len(new.rows), row_counts[old.table_name]
