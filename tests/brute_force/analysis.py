"""Reference implementations of the jobs that analyze mail, files and ledgers without loading them."""

import csv
import hashlib
import io
import re
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations, pairwise
from statistics import median

from tests.brute_force import files
from tests.brute_force.archive import ZONE, arrival, extract_link_tokens
from tests.brute_force.loading import Run

SECOND = timedelta(seconds=1)
ORDER_FIELDS = ("customer_ref", "status", "total", "order_date", "priority")


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def size_and_digest(content):
    return len(content), hashlib.sha256(content).hexdigest()


def find_connected_components(items, get_keys):
    """Yield connected components using depth-first search, treating items that share a key as adjacent."""
    indices_by_key = defaultdict(list)
    for index, item in enumerate(items):
        for key in get_keys(item):
            indices_by_key[key].append(index)
    visited = set()
    for start in range(len(items)):
        component, stack = [], [start]
        while stack:
            if (index := stack.pop()) not in visited:
                visited.add(index)
                component.append(items[index])
                stack += [
                    neighbor
                    for key in get_keys(items[index])
                    for neighbor in indices_by_key.pop(key, [])
                ]
        if component:
            yield component


def iter_named_rows(archive, destination):
    for file in archive.readable_files:
        if file.feed.destination == destination:
            for row_no, row in enumerate(file.rows, 1):
                yield file, row_no, dict(zip(file.columns, row))


def iter_hosted_payloads(archive, media_type):
    for row in archive.hosted.values():
        if row.http_status == 200 and re.fullmatch(media_type, row.media_type or ""):
            yield row.url, row.payload


def read_feed_config(archive):
    for f in archive.feeds:
        yield f.feed_id, f.input_columns, f.output_columns, f.report_names, f.cursor_date, f.is_valid, f.is_due


def mail_headers(archive):
    for m in archive.messages:
        sent_at_local = m.sent_at and m.sent_at.astimezone(ZONE).strftime(
            "%Y-%m-%d %H:%M:%S"
        )
        headers = m.sender, m.sender_address, m.subject, m.header_id, m.reply_to_id
        yield m.message_id, m.mailbox, m.arrival_date, *headers, m.sent_at, m.sent_text, sent_at_local


def mail_parts(archive):
    for m in archive.messages:
        for p in m.parts:
            metadata = p.content_type, p.disposition, p.file_name
            yield m.message_id, p.part_no, *metadata, *size_and_digest(
                p.content
            ), p.body_text


def match_feeds(archive):
    return [
        (m.feed.feed_id, m.message.message_id, m.message.received_at, m.in_run)
        for m in archive.matches
    ]


def attachment_files(archive):
    return [
        (*file.ids, file.file_key, *size_and_digest(file.payload))
        for file in archive.attachments
    ]


def link_files(archive):
    return [
        (*file.ids[:2], file.url, file.file_key, file.other_key)
        for file in archive.links
    ]


def bundle_links(archive):
    return [(*file.ids[:2], file.url, file.file_key) for file in archive.bundles]


def drive_links(archive):
    for match in archive.matches_of("url_drive"):
        message = match.message
        key = (
            message.sent_text
            and (match.feed.file_pattern or "").lower() + message.sent_text
        )
        for link_no, token in enumerate(
            extract_link_tokens(message.preferred.body_text)
        ):
            yield match.feed.feed_id, message.message_id, link_no, re.sub(
                r"^<+|>+$", "", token
            ), key


def fetch_links(archive):
    for url, reference_count in Counter(
        file.url for file in archive.links + archive.bundles if file.url is not None
    ).items():
        payload = archive.download(url)
        status = archive.hosted[url].http_status if url in archive.hosted else None
        yield url, reference_count, status, payload is not None, *(
            (None, None) if payload is None else size_and_digest(payload)
        )


def pending_files(archive):
    for file in archive.single_files + archive.bundles:
        if file.in_run and not file.is_known:
            yield *file.ids, file.kind, file.file_key


def read_csv_files(archive):
    for url, payload in iter_hosted_payloads(archive, "text/csv"):
        yield from ((url, *row) for row in enumerate(files.read_csv(payload) or []))


def read_workbooks(archive):
    for url, payload in iter_hosted_payloads(archive, r".*spreadsheetml\.sheet"):
        yield from (
            (url, *row) for row in enumerate(files.read_workbook(payload) or [])
        )


def read_zip_first_member(archive):
    for url, payload in iter_hosted_payloads(archive, "application/zip"):
        for row_no, cells in enumerate(files.read_first_member(payload) or []):
            yield url, row_no, files.read_zip(payload)[0][0], cells


def iter_hosted_members(archive):
    for url, payload in iter_hosted_payloads(archive, "application/zip"):
        for member_no, (name, content) in enumerate(files.read_zip(payload) or []):
            yield url, member_no, name, len(content), *files.read_member(name, content)


def unpack_archives(archive):
    return [
        (*member, records and len(records) - 1)
        for *member, records in iter_hosted_members(archive)
    ]


def sanitize_headers(archive):
    for url, member_no, *_, records in iter_hosted_members(archive):
        names = files.column_names(records[0]) if records else []
        for index, name in enumerate(names):
            yield url, member_no, index + 1, records[0][
                index
            ] or "", name, files.are_valid_column_names(names)


def route_bundle_members(archive):
    return [
        (*item.ids, item.source_name, item.table_name, item.status)
        for file in archive.bundles
        for item in file.items
    ]


def row_count(file):
    return len(file.rows) if file.status == "ok" else None


def validate_feed_files(archive):
    return [
        (*file.ids, file.file_key, file.status, row_count(file))
        for file in archive.single_files
    ]


def conform_feed_rows(archive):
    for file in archive.readable_files:
        for row_no, cells in enumerate(file.rows, 1):
            yield *file.ids, row_no, file.feed.destination, cells, file.message.sent_at


def import_ledger_files(archive):
    line_counts = Counter()
    for file in archive.table("ledger_files"):
        try:
            text = io.StringIO(file.payload.decode("utf-8-sig"), newline="")
            records = [record for record in csv.reader(text, strict=True) if record]
        except (UnicodeDecodeError, csv.Error):
            continue
        if records[:1] == [["filename"]] and all(
            len(record) == 1 for record in records
        ):
            line_counts.update((file.feed_id, key) for (key,) in records[1:] if key)
    entries = group_by(
        archive.table("ingest_ledger"), lambda row: (row.feed_id, row.file_key)
    )
    for key in archive.ledger | set(line_counts):
        first_loaded_at = min(
            (row.loaded_at for row in entries[key] if row.loaded_at), default=None
        )
        yield *key, key not in archive.ledger, first_loaded_at, line_counts[key]


def rebuild_cursors(archive):
    loads_by_feed = group_by(
        (row for row in archive.table("ingest_ledger") if row.loaded_at),
        lambda row: row.feed_id,
    )
    for feed in archive.feeds:
        last_loaded_at = max(
            (row.loaded_at.astimezone(ZONE) for row in loads_by_feed[feed.feed_id]),
            default=None,
        )
        cursor_hour = -1 if feed.last_run_hour is None else feed.last_run_hour
        if last_loaded_at and (
            feed.cursor_date is None
            or (last_loaded_at.date(), last_loaded_at.hour)
            > (feed.cursor_date, cursor_hour)
        ):
            yield feed.feed_id, last_loaded_at.date(), last_loaded_at.hour, True
        else:
            yield feed.feed_id, feed.cursor_date, feed.last_run_hour, False


def reconcile_ledger(archive):
    arrival_times = defaultdict(list)
    for file in archive.single_files + archive.bundles:
        key = (file.feed.feed_id, file.file_key)
        alternate_key = (file.feed.feed_id, file.other_key)
        if file.file_key is not None:
            arrival_times[
                (
                    alternate_key
                    if key not in archive.ledger and alternate_key in archive.ledger
                    else key
                )
            ].append(file.message.received_at)
    entry_counts = Counter(
        (row.feed_id, row.file_key) for row in archive.table("ingest_ledger")
    )
    for key in archive.ledger | set(arrival_times):
        found_in = (
            "ledger_only"
            if not arrival_times[key]
            else "both" if entry_counts[key] else "mail_only"
        )
        yield *key, found_in, len(arrival_times[key]), entry_counts[key], min(
            arrival_times[key], default=None
        )


def double_loaded_links(archive):
    for file in archive.links:
        keys = file.file_key, file.other_key
        if len({(file.feed.feed_id, key) for key in keys} & archive.ledger) == 2:
            yield *file.ids[
                :2
            ], *keys, file.feed.destination, file.message.sent_at, row_count(file)


def file_identity_conflicts(archive):
    first_by_name, first_by_content = {}, {}
    for file in sorted(
        (file for file in archive.attachments if file.payload), key=arrival
    ):
        first = first_by_name.setdefault((file.feed.feed_id, file.file_key), file)
        if first.payload != file.payload:
            yield *file.ids, "reused_name", file.file_key, first.message.message_id, first.file_key
        first = first_by_content.setdefault((file.feed.feed_id, file.payload), file)
        if first.file_key != file.file_key:
            yield *file.ids, "renamed_copy", file.file_key, first.message.message_id, first.file_key


def header_versions(archive):
    files_with_header = (file for file in archive.single_files if file.header)
    versions = Counter()
    for (feed_id, *header), group in group_by(
        files_with_header, lambda f: (f.ids[0], *(cell or "" for cell in f.header))
    ).items():
        versions[feed_id] += 1
        arrival_times, expected_columns = [
            file.message.received_at for file in group
        ], group[0].feed.input_columns
        missing = list(
            dict.fromkeys(name for name in expected_columns if name not in header)
        )
        extra = list(
            dict.fromkeys(name for name in header if name not in expected_columns)
        )
        yield feed_id, versions[feed_id], header, len(group), min(arrival_times), max(
            arrival_times
        ), missing, extra


def group_by_sender(items):
    return group_by(
        items, lambda item: (item.feed.feed_id, item.message.sender_address)
    ).items()


def feed_delivery_gaps(archive):
    for (feed_id, address), matches in group_by_sender(archive.matches):
        feed = matches[0].feed
        if address is not None and feed.run_type in ("Daily", "Hourly"):
            max_gap_days = max(feed.run_gap or 1, 1) if feed.run_type == "Daily" else 1
            for previous_date, next_date in pairwise(
                sorted({match.message.arrival_date for match in matches})
            ):
                if (next_date - previous_date).days > max_gap_days:
                    yield feed_id, address, previous_date, next_date, (
                        next_date - previous_date
                    ).days - max_gap_days


def unclaimed_report_mail(archive):
    matched_ids = {match.message.message_id for match in archive.matches}
    stats_by_domain = defaultdict(list)
    for message in archive.messages:
        sizes = [
            len(part.content)
            for part in message.parts
            if part.disposition is not None
            and (part.file_name or "").lower().endswith((".csv", ".xlsx", ".zip"))
        ]
        if sizes and message.message_id not in matched_ids:
            _, separator, domain = (message.sender_address or "").rpartition("@")
            stats_by_domain[message.mailbox, separator and domain].append(
                (message.received_at, len(sizes), sum(sizes))
            )
    for key, message_stats in stats_by_domain.items():
        arrival_times, counts, sizes = zip(*message_stats)
        yield *key, len(message_stats), sum(counts), sum(sizes), min(
            arrival_times
        ), max(arrival_times)


def file_volume_anomalies(archive):
    for (_, address), group in group_by_sender(archive.readable_files):
        if address is not None and len(group) >= 5:
            median_rows = float(median(len(file.rows) for file in group))
            median_abs_deviation = median(
                abs(len(file.rows) - median_rows) for file in group
            )
            for file in group:
                is_anomaly = abs(len(file.rows) - median_rows) > 5 * max(
                    median_abs_deviation, 1
                )
                yield *file.ids, address, len(
                    file.rows
                ), median_rows, median_abs_deviation, is_anomaly


def upsert_orders(archive):
    def version_key(row):
        return row["updated_datetime"], *(
            (row.get(name) is not None, row.get(name) or "") for name in ORDER_FIELDS
        )

    existing_rows = [
        {k: None if v == "nan" else v for k, v in vars(row).items()}
        for row in archive.table("loaded_orders")
    ]
    incoming_rows = [
        {**row, "updated_datetime": file.message.sent_at}
        for file, _, row in iter_named_rows(archive, "raw.orders")
    ]
    existing_by_id = group_by(existing_rows, lambda row: row["order_id"])
    for order_id, rows in group_by(
        existing_rows + incoming_rows, lambda row: row.get("order_id")
    ).items():
        if order_id is not None:
            latest = max(rows, key=version_key)
            old_version = max(map(version_key, existing_by_id[order_id]), default=None)
            action = (
                "inserted"
                if old_version is None
                else "unchanged" if old_version == version_key(latest) else "updated"
            )
            yield order_id, *map(latest.get, ORDER_FIELDS), latest[
                "updated_datetime"
            ], action


def catalog_snapshot_changes(archive):
    def index_by_sku(file):
        rows = (dict(zip(file.columns, row)) for row in file.rows)
        return {
            row["sku"]: (row.get("price"), row.get("stock"))
            for row in rows
            if row.get("sku") is not None
        }

    for _, snapshots in group_by_sender(
        file
        for file in archive.readable_files
        if file.feed.destination == "raw.catalog"
    ):
        for previous, current in pairwise(snapshots):
            old = index_by_sku(previous)
            new = index_by_sku(current)
            for sku in old | new:
                if old.get(sku) != new.get(sku):
                    change_type = (
                        "added"
                        if sku not in old
                        else "removed" if sku not in new else "changed"
                    )
                    prices, stocks = zip(
                        old.get(sku, (None, None)), new.get(sku, (None, None))
                    )
                    yield *current.ids, sku, change_type, *prices, *stocks


def catalog_price_history(archive):
    prices_by_sku = defaultdict(dict)
    rows = sorted(
        iter_named_rows(archive, "raw.catalog"),
        key=lambda entry: (*entry[0].ids[1:], entry[0].ids[0], entry[1]),
    )
    for file, _, row in rows:
        prices_by_sku[row.get("sku")][file.message.sent_at] = row.get("price")
    prices_by_sku.pop(None, None)
    for sku, price_by_time in prices_by_sku.items():
        periods = []
        for observed_at in sorted(price_by_time):
            if not periods or periods[-1][3] != price_by_time[observed_at]:
                for previous in periods[-1:]:
                    previous[2] = observed_at
                periods.append([sku, observed_at, None, price_by_time[observed_at], 0])
            periods[-1][4] += 1
        yield from periods


def collect_column_cells(archive):
    cells = defaultdict(list)
    for file in archive.readable_files:
        for row in file.rows:
            for name, cell in zip(file.columns, row):
                cells[file.feed.destination, name].append(cell)
    return cells


def column_profile(archive):
    for key, cells in collect_column_cells(archive).items():
        non_null = [cell for cell in cells if cell is not None]
        numeric_count = sum(
            bool(re.fullmatch(r"-?(0|[1-9]\d*)(\.\d+)?", cell, re.ASCII))
            for cell in non_null
        )
        date_count = sum(files.parse_strict_date(cell) is not None for cell in non_null)
        inferred_type = {date_count: "date", numeric_count: "number", 0: "empty"}.get(
            len(non_null), "text"
        )
        yield *key, len(cells), cells.count(None), numeric_count, date_count, max(
            map(len, non_null), default=None
        ), inferred_type


def bundle_campaign_facts(archive):
    parse_count = files.whole_number
    volume_columns = {
        "email": "Total_Sent",
        "push": "All_Platform_Impressions",
        "sms": "Sent",
    }
    for member in Run(archive.bundles).kept:
        channel = next(
            (
                name
                for name in volume_columns
                if member.source_name.endswith("_" + name.upper())
            ),
            None,
        )
        goal_column = next(
            (name for name in member.columns if name.startswith("Goal_one_")), None
        )
        for row_no, cells in enumerate(
            member.rows if channel and member.status == "ok" else [], 1
        ):
            row = dict(zip(member.columns, cells))
            fact = (
                files.parse_strict_date(row.get("Date")),
                row.get("Campaign_Name"),
                parse_count(row.get(volume_columns[channel])),
            )
            yield *member.ids, row_no, member.source_name, channel, *fact, parse_count(
                row.get(goal_column)
            ), member.message.sent_at


def mail_to_daily_spend(archive):
    facts = (
        fact[4:10] for fact in bundle_campaign_facts(archive) if None not in fact[6:8]
    )
    for (source, channel, day), rows in group_by(facts, lambda fact: fact[:3]).items():
        volume = sum(row[4] or 0 for row in rows)
        conversions = sum(row[5] or 0 for row in rows)
        unit_cost = {"email": Decimal("0.02"), "sms": Decimal("0.14")}.get(channel)
        yield source, day, channel, len(
            {row[3] for row in rows}
        ), volume, conversions, unit_cost and int(volume * unit_cost)


def stream_feed_arrivals(archive):
    def feed_hour_key(match):
        return match.feed.feed_id, match.message.sent_at.astimezone(ZONE).replace(
            minute=0, second=0
        )

    for key, matches in group_by(
        (match for match in archive.matches if match.message.sent_at), feed_hour_key
    ).items():
        messages = [match.message for match in matches]
        late_count = sum(
            message.received_at - message.sent_at > 3600 * SECOND
            for message in messages
        )
        yield *key, len(messages), sum(
            len(message.raw_message) for message in messages
        ), late_count


def stream_drop_redeliveries(archive):
    seen = set()
    for m in sorted(
        archive.messages, key=lambda message: (message.received_at, message.message_id)
    ):
        if m.header_id is None or (m.mailbox, m.header_id) not in seen:
            seen.add((m.mailbox, m.header_id))
            yield m.message_id, m.mailbox, m.header_id, m.received_at


def stream_load_latency(archive):
    entries = group_by(
        archive.table("ingest_ledger"), lambda row: (row.feed_id, row.file_key)
    )
    for file in archive.attachments:
        for loaded_at in {
            row.loaded_at for row in entries[file.feed.feed_id, file.file_key]
        } - {None}:
            if (
                timedelta(0)
                <= loaded_at - file.message.received_at
                <= timedelta(hours=96)
            ):
                yield *file.ids, loaded_at, file.file_key, (
                    loaded_at - file.message.received_at
                ) // SECOND


def mail_threads(archive):
    for thread in find_connected_components(
        archive.messages,
        lambda message: {message.header_id, message.reply_to_id} - {None},
    ):
        latest = max(
            thread, key=lambda message: (message.received_at, message.message_id)
        )
        thread_id = min(message.message_id for message in thread)
        yield from (
            (message.message_id, thread_id, len(thread), message is latest)
            for message in thread
        )


def file_version_groups(archive):
    def get_identity_keys(file):
        return [
            (file.feed.feed_id, value)
            for value in (file.file_key, file.payload)
            if value
        ]

    for versions in find_connected_components(archive.attachments, get_identity_keys):
        versions.sort(key=arrival)
        for version_no, file in enumerate(versions, 1):
            yield *file.ids, *versions[0].ids[1:], version_no, len(versions)


def near_duplicate_files(archive):
    for feed_id, group in group_by(
        (file for file in archive.readable_files if file.rows), lambda f: f.ids[0]
    ).items():
        row_sets = sorted((file.ids[1:], set(map(tuple, file.rows))) for file in group)
        for (left_id, left_rows), (right_id, right_rows) in combinations(row_sets, 2):
            if not left_rows.isdisjoint(right_rows) and 5 * len(
                left_rows & right_rows
            ) >= 4 * len(left_rows | right_rows):
                yield feed_id, *left_id, *right_id, len(left_rows & right_rows) / len(
                    left_rows | right_rows
                )
