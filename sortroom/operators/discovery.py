"""Discover the attachments and linked files in each feed's mail."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    col,
    concat,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from sortroom.functions import links
from sortroom.functions.text import contains_ignoring_case
from sortroom.operators.matching import match_mail, filter_to_feed_windows
from sortroom.operators.messages import with_mime_parts
from sortroom.sources.feeds import ATTACHMENT, BUNDLE, DRIVE, INVALID, LINK, Feeds
from sortroom.storage import staged

# Unique key of an attached or linked file, and the sort key for arrival order.
FILE_ID = ("feed_id", "message_id", "part_no")
ARRIVAL_ORDER = ("received_at", "message_id", "part_no")

_PASSTHROUGH_COLUMNS = (
    "feed_id",
    "message_id",
    "received_at",
    "sent_at",
    "sender",
    "kind",
    "file_format",
)


@dataclass(frozen=True)
class ParsedMail:
    """The materialized ``files`` discovered in the mail for a set of ``feeds``.

    Can replace the raw mail when loading any of these feeds with the same or narrower windows.
    """

    files: DataFrame
    feeds: Feeds

    def where(self, condition: Column) -> ParsedMail:
        """Filter messages by a condition on ``message_id`` or ``received_at``."""
        return ParsedMail(self.files.where(condition), self.feeds)

    def files_of(self, feeds: Feeds) -> DataFrame:
        return (
            self.files
            if _collect_feed_windows(feeds) == _collect_feed_windows(self.feeds)
            else filter_to_feed_windows(self.files, feeds)
        )


Mail = DataFrame | ParsedMail


def stage_parsed_mail(mail: DataFrame, feeds: Feeds) -> Mail:
    """Discover and stage the feeds' files, including attachment content, for reuse across loads.

    Returns the mail unchanged if any feed id is null or duplicated, since files could not be mapped back to feeds.
    """
    feed_ids = [feed_id for feed_id, *_ in _collect_feed_windows(feeds)]
    if None in feed_ids or len(set(feed_ids)) < len(feed_ids):
        return mail
    return ParsedMail(staged(discover_files(mail, feeds), "parsed-mail"), feeds)


def discover_files(mail: Mail, feeds: Feeds, content: bool = True) -> DataFrame:
    """Return one row per feed and matching file, in a single pass without a shuffle.

    Adds ``part_no``, ``item_no``, ``file_key``, ``other_key``, ``url`` and, optionally, the
    ``content`` of attachments. A link feed's message produces a row even without a link, as does
    each message of an invalid feed, so that both can be reported.
    """
    if isinstance(mail, ParsedMail):
        files = mail.files_of(feeds)
        return files if content else files.withColumn("content", expr("binary(NULL)"))
    kinds = feeds.kinds
    include_content = content and ATTACHMENT in kinds
    extractors = {
        ATTACHMENT: lambda: _attachments(include_content),
        LINK: _report_link,
        BUNDLE: _bundle_link,
        DRIVE: _drive_files,
    }
    files_expr = when(col("kind") == INVALID, array(_file(item_no=lit(-1))))
    for kind in sorted(kinds - {INVALID}):
        files_expr = files_expr.when(col("kind") == kind, extractors[kind]())
    parsed = _parse_matched_mail(
        mail, feeds, include_content, body_text=feeds.has_links
    )
    return parsed.select(*_PASSTHROUGH_COLUMNS, inline(files_expr))


def list_drive_links(mail: DataFrame, feeds: Feeds) -> DataFrame:
    """Return every link token in each shared-drive notification, including duplicates, with the notification's key."""
    notifications = _parse_matched_mail(
        mail, feeds.of_kind(DRIVE), content=False, body_text=True
    )
    return notifications.select(
        "feed_id",
        "message_id",
        posexplode(links.extract_body_links(_preferred_body())).alias("link_no", "url"),
        links.drive_file_key(col("file_pattern"), col("sent_text")).alias("file_key"),
    )


def is_attachment(part: Column) -> Column:
    """Return whether a MIME part has a content disposition (including inline) and a file name."""
    return part["disposition"].isNotNull() & part["file_name"].isNotNull()


def _collect_feed_windows(feeds: Feeds) -> list[tuple]:
    return feeds.frame.select("feed_id", "window_start", "window_end").collect()


def _parse_matched_mail(
    mail: DataFrame, feeds: Feeds, content: bool, body_text: bool
) -> DataFrame:
    matches = match_mail(
        mail, feeds, "kind", "file_format", "file_pattern", "report_names"
    )
    message_to_parse = when(col("kind") != INVALID, col("raw_message")).alias(
        "raw_message"
    )
    link_columns = ["sent_text", "report_names"] if body_text else []
    return with_mime_parts(
        matches.select(
            *_PASSTHROUGH_COLUMNS, "file_pattern", *link_columns, message_to_parse
        ),
        content,
        body_text,
    )


def _file(**overrides: Column) -> Column:
    defaults = {
        "part_no": "0",
        "item_no": "0",
        "file_key": "string(NULL)",
        "other_key": "string(NULL)",
        "url": "string(NULL)",
        "content": "binary(NULL)",
    }
    fields = {
        name: overrides[name] if name in overrides else expr(value)
        for name, value in defaults.items()
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _first_body(content_type: str) -> Column:
    return expr(
        f"get(filter(parts, part -> part.content_type = '{content_type}'), 0).body_text"
    )


def _preferred_body() -> Column:
    """Return the last (richest) alternative body, falling back to the message's first part."""
    last_alternative = "try_element_at(filter(parts, part -> part.in_alternative), -1)"
    return expr(f"coalesce({last_alternative}, get(parts, 0)).body_text")


def _attachments(include_content: bool) -> Column:
    def is_matching_attachment(part: Column) -> Column:
        return is_attachment(part) & contains_ignoring_case(
            part["file_name"], col("file_pattern")
        )

    def to_file_struct(part: Column) -> Column:
        content = {"content": part["content"]} if include_content else {}
        return _file(
            part_no=part["part_no"],
            item_no=part["part_no"],
            file_key=part["file_name"],
            **content,
        )

    return transform(F.filter("parts", is_matching_attachment), to_file_struct)


def _report_link() -> Column:
    """Extract one report file per message, even when its text and HTML bodies produce two keys."""
    pattern = col("file_pattern")
    candidates = struct(
        links.first_text_link(_first_body("text/plain")).alias("text"),
        links.extract_html_link(_first_body("text/html"), pattern).alias("html"),
    )

    def to_file_struct(link: Column) -> Column:
        text_key = links.url_file_key(link["text"])
        html_key = when(
            link["html"].isNotNull(), links.dated_file_key(pattern, col("sent_text"))
        )
        has_text_link = contains_ignoring_case(text_key, pattern)
        return _file(
            url=when(has_text_link, link["text"]).otherwise(link["html"]),
            file_key=when(has_text_link, text_key).otherwise(html_key),
            other_key=when(has_text_link, html_key),
        )

    return transform(array(candidates), to_file_struct)


def _bundle_link() -> Column:
    bodies = array(links.unwrap_body(_first_body("text/html")))
    matching_bodies = F.filter(
        bodies, lambda body: links.contains_any(body, col("report_names"))
    )
    urls = transform(matching_bodies, links.bundle_link)
    return transform(urls, lambda url: _file(url=url, file_key=links.url_file_key(url)))


def _drive_files() -> Column:
    """Extract a notification's distinct URLs, numbered down from -1 to avoid collisions with drive file ids.

    Each URL gets its own key, so a successful load never masks a failed one. ``other_key`` holds the
    notification's key, under which legacy tools recorded all of its URLs.
    """
    urls = array_distinct(
        transform(links.extract_link_tokens(_preferred_body()), links.bare_url)
    )
    key = links.drive_file_key(col("file_pattern"), col("sent_text"))

    def to_file_struct(url: Column, index: Column) -> Column:
        return _file(
            part_no=index,
            item_no=-1 - index,
            url=url,
            file_key=concat(key, lit(" "), url),
            other_key=key,
        )

    return transform(
        when(array_size(urls) > 0, urls).otherwise(expr("array(string(NULL))")),
        to_file_struct,
    )
