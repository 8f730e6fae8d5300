"""Match mail against the search criteria of all feeds in a single scan."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, expr, lit, struct

from sortroom.functions.dates import local_date
from sortroom.functions.text import contains_ignoring_case
from sortroom.operators.messages import with_header_columns, with_sent_time
from sortroom.sources.feeds import Feeds

MAX_PUSHED_WINDOWS = 64


def match_mail(
    mail: DataFrame, feeds: Feeds, *settings: str, sent_time: bool = True
) -> DataFrame:
    """Return one row per matching feed and message, with the message columns and requested feed settings.

    A message matches if it is in the feed's mailbox and window, and its From and Subject contain the
    feed's search strings, ignoring case. The window applies to ``received_at``, never the Date header.
    """
    headers = ["sender", "subject", *["date_header"] * sent_time]
    messages = with_header_columns(prefilter_mail(mail, feeds), *headers)
    matches = messages.join(
        _build_search_criteria(feeds, *settings), _is_match(feeds)
    ).drop("_search")
    return with_sent_time(matches) if sent_time else matches


def find_unmatched_mail(mail: DataFrame, feeds: Feeds) -> DataFrame:
    """Return the messages that match no feed, with ``sender`` and ``subject``."""
    return with_header_columns(mail, "sender", "subject").join(
        _build_search_criteria(feeds), _is_match(feeds), "left_anti"
    )


def filter_to_feed_windows(files: DataFrame, feeds: Feeds) -> DataFrame:
    """Keep rows whose ``feed_id`` is in ``feeds`` and whose ``received_at`` is within that feed's window."""
    joined = files.join(_build_search_criteria(feeds), "feed_id").withColumn(
        "mailbox", col("_search.mailbox")
    )
    return (
        prefilter_mail(joined, feeds).where(_is_in_window(feeds)).select(files.columns)
    )


def _build_search_criteria(feeds: Feeds, *settings: str) -> DataFrame:
    search = struct("mailbox", "sender", "subject", "window_start", "window_end")
    return feeds.settings(search.alias("_search"), *settings)


def _is_in_window(feeds: Feeds) -> Column:
    received_date = local_date(col("received_at"), feeds.clock.zone)
    is_outside = (received_date < col("_search.window_start")) | (
        received_date >= col("_search.window_end")
    )
    return ~coalesce(is_outside, lit(False))


def _is_match(feeds: Feeds) -> Column:
    return (
        (col("mailbox") == col("_search.mailbox"))
        & contains_ignoring_case(col("sender"), col("_search.sender"))
        & contains_ignoring_case(col("subject"), col("_search.subject"))
        & _is_in_window(feeds)
    )


def prefilter_mail(mail: DataFrame, feeds: Feeds) -> DataFrame:
    """Filter mail to the feeds' mailboxes and date ranges, using literals to enable predicate pushdown.

    This lets a daily run read one day's row groups instead of the whole archive.
    """
    if feeds.searches is None:
        return mail
    window_by_mailbox = {}
    for search in feeds.searches:
        if search.mailbox is not None:
            start, end = window_by_mailbox.get(search.mailbox, (date.max, date.min))
            window_by_mailbox[search.mailbox] = (
                min(start, search.window_start or date.min),
                max(end, search.window_end or date.max),
            )
    mailboxes_by_window = defaultdict(list)
    for mailbox, window in window_by_mailbox.items():
        mailboxes_by_window[window].append(mailbox)
    if len(mailboxes_by_window) > MAX_PUSHED_WINDOWS:
        starts, ends = zip(*mailboxes_by_window)
        mailboxes_by_window = {(min(starts), max(ends)): list(window_by_mailbox)}

    def received_between(start: date, end: date) -> Column:
        bounds = [
            f"received_at {comparison} TIMESTAMP '{feeds.clock.start_of(day).astimezone(timezone.utc)}'"
            for comparison, day in ((">=", start), ("<", end))
            if date.min < day < date.max
        ]
        return expr(" AND ".join(bounds) or "true")

    row_filters = (
        col("mailbox").isin(names) & received_between(*window)
        for window, names in mailboxes_by_window.items()
    )
    mail = mail.where(reduce(or_, row_filters, lit(False)))
    if "filed_on" not in mail.columns:
        return mail

    def filed_since(start: date) -> Column:
        """Build the path-only predicate that file pruning requires, with a one-day margin for the folders' time zone."""
        return coalesce(
            date_add("filed_on", 1) >= lit(str(start)).cast("date"), lit(True)
        )

    path_filters = (
        col("mailbox").isin(names) & filed_since(start)
        for (start, _), names in mailboxes_by_window.items()
    )
    return mail.where(reduce(or_, path_filters, lit(False)))
