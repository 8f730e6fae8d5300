"""Load the input tables into memory and parse mail with the standard library."""

import email
import email.header
import email.utils
import re
from datetime import UTC, date, timedelta
from functools import cached_property
from types import SimpleNamespace as Record
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.brute_force import files

ZONE = ZoneInfo("Asia/Kolkata")
TODAY, HOUR = date(2024, 1, 10), 10
SINGLE_FILE_TYPES = ("csv", "excel", "zip", "url_csv", "url_excel", "url_zip")


def decode_header_value(value):
    unfolded = re.sub(r"\r?\n", "", value or "")
    return (
        str(email.header.make_header(email.header.decode_header(unfolded))).strip()
        or None
    )


def extract_link_tokens(text):
    return [
        token for token in (text or "").split() if "http:" in token or "https:" in token
    ]


def get_first_body(message, content_type):
    return next(
        (part.body_text for part in message.parts if part.content_type == content_type),
        None,
    )


def arrival(item):
    return (
        item.message.received_at,
        item.message.message_id,
        item.part_no,
        item.feed.feed_id,
    )


def parse_part(part_no, part):
    content = part.get_payload(decode=True)
    text = None
    if part.get_content_type() in ("text/plain", "text/html"):
        try:
            text = content.decode(part.get_content_charset() or "utf-8", "replace")
        except LookupError:
            text = content.decode("utf-8", "replace")
    name = part.get_filename()
    return Record(
        part_no=part_no,
        content_type=part.get_content_type(),
        disposition=part.get_content_disposition(),
        file_name=decode_header_value(name) if name and "=?" in name else name,
        content=content,
        body_text=text,
    )


def parse_message(row):
    mime_message = email.message_from_bytes(row.raw_message)
    row.sender, row.subject = decode_header_value(
        mime_message["from"]
    ), decode_header_value(mime_message["subject"])
    row.header_id, row.reply_to_id = decode_header_value(
        mime_message["message-id"]
    ), decode_header_value(mime_message["in-reply-to"])
    row.sender_address = (
        email.utils.parseaddr(re.sub(r"\r?\n", "", mime_message["from"] or ""))[
            1
        ].lower()
        or None
    )
    row.arrival_date = row.received_at.astimezone(ZONE).date()
    try:
        sent_at = email.utils.parsedate_to_datetime(
            decode_header_value(mime_message["date"])
        )
        row.sent_at = sent_at if sent_at.tzinfo else sent_at.replace(tzinfo=UTC)
    except ValueError:
        row.sent_at = None
    row.sent_text = row.sent_at and str(row.sent_at)
    leaf_parts = [part for part in mime_message.walk() if not part.is_multipart()]
    row.parts = [parse_part(*indexed_part) for indexed_part in enumerate(leaf_parts)]
    alternative = next(
        (
            part
            for part in mime_message.walk()
            if part.get_content_type() == "multipart/alternative"
        ),
        None,
    )
    row.preferred = row.parts[
        0 if alternative is None else leaf_parts.index(list(alternative.walk())[-1])
    ]
    return row


def parse_feed(feed):
    for name in ("input_columns", "output_columns", "report_names"):
        raw_value = getattr(feed, name)
        setattr(feed, name, None if raw_value is None else raw_value.split(","))
    cursor = feed.cursor_date = files.parse_strict_date(feed.last_run_date)
    has_column_mapping = (
        len(feed.input_columns or []) == len(feed.output_columns or []) > 0
    )
    has_valid_file_config = feed.file_type in ("url_drive", "url_zip_files") or (
        feed.file_type in SINGLE_FILE_TYPES
        and has_column_mapping
        and files.are_valid_column_names(feed.output_columns)
    )
    feed.is_valid = (
        bool(feed.destination)
        and feed.if_exists in ("append", "replace", "fail")
        and has_valid_file_config
    )
    try:
        if feed.run_type not in ("Daily", "Hourly") or cursor is None:
            feed.is_due = feed.run_type in ("Daily", "Hourly")
        elif feed.run_type == "Daily":
            feed.is_due = (
                cursor + timedelta(days=feed.run_gap) <= TODAY
                and feed.time_to_run <= HOUR
            )
        else:
            feed.is_due = cursor < TODAY or (
                cursor == TODAY and feed.last_run_hour + feed.run_gap <= HOUR
            )
    except TypeError:
        feed.is_due = False
    return feed


class Archive:
    def __init__(self, data_dir):
        self.data_dir = data_dir

    def table(self, name):
        return [
            Record(**row)
            for row in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def feeds(self):
        return [parse_feed(feed) for feed in self.table("feeds")]

    @cached_property
    def messages(self):
        return [parse_message(row) for row in self.table("mail_messages")]

    @cached_property
    def hosted(self):
        return {row.url: row for row in self.table("hosted_files")}

    @cached_property
    def ledger(self):
        return {
            (row.feed_id, row.file_key)
            for row in self.table("ingest_ledger")
            if row.file_key is not None
        }

    def download(self, url):
        response = self.hosted.get(url)
        return response.payload if response and response.http_status == 200 else None

    @cached_property
    def matches(self):
        def contains_ignore_case(text, substring):
            return (
                text is not None
                and substring is not None
                and substring.lower() in text.lower()
            )

        return [
            Record(
                feed=feed,
                message=message,
                in_run=feed.is_due
                and (feed.cursor_date or date.min) <= message.arrival_date,
            )
            for feed in self.feeds
            for message in self.messages
            if message.mailbox == feed.mailbox
            and contains_ignore_case(message.sender, feed.sender)
            and contains_ignore_case(message.subject, feed.subject)
        ]

    def matches_of(self, *file_types):
        return [
            match
            for match in self.matches
            if match.feed.is_valid and match.feed.file_type in file_types
        ]

    def _file(
        self, match, kind, file_key, payload, part_no=0, url=None, other_key=None
    ):
        feed_id = match.feed.feed_id
        failure_conditions = {
            "no_date": match.message.sent_at is None,
            "no_link": kind != "attachment" and url is None,
            "fetch_failed": payload is None,
        }
        return Record(
            **vars(match),
            ids=(feed_id, match.message.message_id, part_no),
            kind=kind,
            part_no=part_no,
            file_key=file_key,
            other_key=other_key,
            url=url,
            payload=payload,
            is_known=(feed_id, file_key) in self.ledger
            or (feed_id, other_key) in self.ledger,
            status=next(
                (status for status, failed in failure_conditions.items() if failed),
                None,
            ),
        )

    def _validated(self, file, file_type=None):
        file.header = file.rows = None
        if file.status is None:
            records = files.READERS[
                file_type or file.feed.file_type.removeprefix("url_")
            ](file.payload)
            file.header = records and records[0]
            if records is None:
                file.status = "unreadable"
            elif not set(file.feed.input_columns) <= set(file.header):
                file.status = "missing_columns"
            else:
                file.status = "ok"
                file.rows = [
                    [row[file.header.index(name)] for name in file.feed.input_columns]
                    for row in records[1:]
                ]
        file.table_name, file.columns, file.items = (
            file.feed.destination,
            file.feed.output_columns,
            [file],
        )
        return file

    @cached_property
    def attachments(self):
        return [
            self._validated(
                self._file(
                    match, "attachment", part.file_name, part.content, part.part_no
                )
            )
            for match in self.matches_of("csv", "excel", "zip")
            for part in match.message.parts
            if part.disposition is not None
            and part.file_name is not None
            and (match.feed.file_pattern or "").lower() in part.file_name.lower()
        ]

    @cached_property
    def links(self):
        link_files = []
        for match in self.matches_of("url_csv", "url_excel", "url_zip"):
            pattern, message, candidates = (
                match.feed.file_pattern or "",
                match.message,
                [],
            )
            for token in extract_link_tokens(get_first_body(message, "text/plain"))[:1]:
                url = re.sub(r"^<+|>+$", "", token)
                if pattern.lower() in url.rpartition("/")[2].lower():
                    candidates.append((url, url.rpartition("/")[2]))
            for token in [
                token
                for token in extract_link_tokens(get_first_body(message, "text/html"))
                if pattern.strip() in token
            ][:1]:
                if url_match := re.search('"([^"]*)', token):
                    candidates.append(
                        (
                            url_match[1],
                            message.sent_text and (pattern + message.sent_text).strip(),
                        )
                    )
            (url, key), (_, other_key) = (candidates + [(None, None)] * 2)[:2]
            link_files.append(
                self._validated(
                    self._file(
                        match, "link", key, self.download(url), 0, url, other_key
                    )
                )
            )
        return link_files

    def drive_files(self, now):
        matched_files = []
        drive_rows = self.table("drive_files")
        for match in self.matches_of("url_drive"):
            message = match.message
            urls = {
                re.search("https?:[^\"'<>]*", token)[0]
                for token in extract_link_tokens(message.preferred.body_text)
            }
            notification_key = (
                message.sent_text
                and (match.feed.file_pattern or "").lower() + message.sent_text
            )
            for row in (row for row in drive_rows if row.url in urls):
                payload = (
                    row.payload
                    if row.http_status == 200 and (row.available_at or now) <= now
                    else None
                )
                file = self._file(
                    match,
                    "drive",
                    row.file_id,
                    payload,
                    row.file_id,
                    row.url,
                    notification_key,
                )
                matched_files.append(
                    self._validated(
                        file,
                        (
                            "excel"
                            if (payload or b"").startswith(b"PK\x03\x04")
                            else "csv"
                        ),
                    )
                )
        return matched_files

    @cached_property
    def single_files(self):
        return sorted(self.attachments + self.links, key=arrival)

    @cached_property
    def readable_files(self):
        return [file for file in self.single_files if file.status == "ok"]

    @cached_property
    def bundles(self):
        name_map = {
            row.source_name: row.mapped_name for row in self.table("table_name_map")
        }
        bundle_files = []
        for match in self.matches_of("url_zip_files"):
            html = get_first_body(match.message, "text/html")
            body = re.sub("<br>", "", re.sub("=\r\n", "", html or ""))
            if html is None or not any(
                name in body for name in match.feed.report_names or []
            ):
                continue
            url = next(
                (
                    token
                    for token in body.split(" ")
                    if "file" in token and re.search("https?:", token)
                ),
                None,
            )
            bundle = self._file(
                match,
                "bundle",
                url and url.rpartition("/")[2],
                self.download(url),
                0,
                url,
            )
            entries = None if bundle.status else files.read_zip(bundle.payload)
            if entries is None:
                failure = {
                    "status": bundle.status or "unreadable",
                    "source_name": None,
                    "table_name": None,
                }
                bundle.items = [
                    Record(**{**vars(bundle), **failure, "ids": (*bundle.ids[:2], -1)})
                ]
            else:
                bundle.items = [
                    self._member(bundle, member_no, *entry, name_map)
                    for member_no, entry in enumerate(entries)
                ]
            bundle_files.append(bundle)
        return bundle_files

    def _member(self, bundle, member_no, path, payload, name_map):
        member, feed = Record(**vars(bundle)), bundle.feed
        member.ids = (*bundle.ids[:2], member_no)
        source_name = member.source_name = (
            re.sub("-_", "", path)
            .rpartition("/")[2]
            .partition(".")[0]
            .rpartition("_")[0]
        )
        member.is_unmapped = bool(feed.use_name_map) and source_name not in name_map
        target_name = (
            name_map.get(source_name, source_name) if feed.use_name_map else source_name
        )
        member.table_name = f"{feed.destination}.{target_name}" if source_name else None
        _, records = files.read_member(path, payload)
        columns = files.column_names(records[0]) if records else []
        failure_conditions = {
            "skipped": not source_name,
            "unreadable": not records,
            "bad_header": not files.are_valid_column_names(columns),
        }
        member.status = next(
            (status for status, failed in failure_conditions.items() if failed), "ok"
        )
        member.columns = [column for column in columns if column is not None]
        member.rows = [
            [cell for column, cell in zip(columns, row) if column is not None]
            for row in (records or [])[1:]
        ]
        return member
