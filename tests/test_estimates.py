"""Test that sketches stay within their error bounds and models beat simple baselines on held-out data."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from statistics import fmean

import pytest

from sortroom.plans import mail, models, quality
from tests.brute_force.analysis import collect_column_cells
from tests.brute_force.archive import Archive
from tests.builders import NOON, csv_bytes, feed, message, write_tables
from tests.comparing import assert_rows_equal, collect_rows

FORECAST_FROM = date(2023, 12, 27)
DECEMBER = datetime(2023, 12, 1, tzinfo=UTC)


@pytest.fixture(scope="module")
def large(sample_dir):
    return Archive(sample_dir("sf0.1"))


def test_column_cardinality_is_within_five_percent(spark, data_dir, archive):
    non_null_cells = {
        key: [cell for cell in cells if cell is not None]
        for key, cells in collect_column_cells(archive).items()
    }
    estimates = {
        row[:2]: row[2:]
        for row in collect_rows(quality.approx_column_cardinality(spark, data_dir))
    }
    assert estimates.keys() == non_null_cells.keys()
    for key, (value_count, estimate) in estimates.items():
        exact = len(set(non_null_cells[key]))
        assert value_count == len(non_null_cells[key])
        assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_delay_quantile_rank_error_is_within_half_a_percent(spark, data_dir, archive):
    delays = defaultdict(list)
    for match in archive.matches:
        if match.message.sent_at:
            delays[match.feed.feed_id].append(
                (match.message.received_at - match.message.sent_at)
                // timedelta(seconds=1)
            )
    result = collect_rows(mail.approx_delivery_delay(spark, data_dir))
    assert sorted(row[0] for row in result) == sorted(delays)
    for feed_id, count, max_delay, *quantiles in result:
        sorted_delays = sorted(delays[feed_id])
        assert (count, max_delay) == (len(sorted_delays), sorted_delays[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sorted_delays
            assert bisect_right(sorted_delays, value) >= math.floor(
                (probability - 0.005) * count
            )
            assert bisect_left(sorted_delays, value) < math.ceil(
                (probability + 0.005) * count
            )


def test_forecast_uses_long_term_history(spark, tmp_path):
    base_row = {"journey": "j", "campaign_name": "c", "total_sent": 100}
    stats = [
        {**base_row, "report_date": FORECAST_FROM - timedelta(days=age)}
        for age in range(99, 120)
    ]
    forecast_df = models.forecast_daily_sends(
        spark, write_tables(tmp_path, email_stats=stats)
    )
    assert forecast_df.where("forecast_sent > 0 AND forecast_sent < 1").count() == 14


def daily_sends(archive):
    sends = Counter()
    for row in archive.table("email_stats"):
        if row.report_date is not None and row.campaign_name is not None:
            sends[row.journey, row.report_date] += row.total_sent or 0
    return sends


def test_forecast_covers_every_journey_with_history(spark, data_dir, archive):
    sends = daily_sends(archive)
    journeys = {journey for journey, day in sends if day < FORECAST_FROM}
    days = [FORECAST_FROM + timedelta(days=n) for n in range(14)]
    result = collect_rows(models.forecast_daily_sends(spark, data_dir))
    assert sorted(row[:3] for row in result) == sorted(
        (j, day, sends[j, day]) for j in journeys for day in days
    )
    assert all(
        0 <= sent < math.inf and spend == pytest.approx(sent * 0.02)
        for *_, sent, spend in result
    )


def test_forecast_beats_trailing_mean_baseline(spark, large):
    sends = daily_sends(large)
    model_error = baseline_error = 0
    for journey, _, actual, forecast, _ in collect_rows(
        models.forecast_daily_sends(spark, large.data_dir)
    ):
        model_error += abs(actual - forecast)
        baseline_error += abs(
            actual
            - fmean(
                sends[journey, FORECAST_FROM - timedelta(days=n)] for n in range(1, 29)
            )
        )
    assert model_error <= 0.8 * baseline_error


def test_forecast_reproduces_weekly_seasonality_without_data_leakage(spark, tmp_path):
    def make_stats_row(journey, offset, sent):
        day = FORECAST_FROM + timedelta(days=offset)
        return {
            "journey": journey,
            "campaign_name": "c",
            "report_date": day,
            "total_sent": sent,
        }

    stats = [
        make_stats_row("weekly", n, 100 * (n % 7) if n < 0 else 10**6)
        for n in range(-70, 14)
    ]
    input_dir = write_tables(
        tmp_path,
        email_stats=[
            *stats,
            make_stats_row("dormant", -400, 9),
            make_stats_row("new", 0, 9),
        ],
    )
    forecast = {
        (j, (day - FORECAST_FROM).days): sent
        for j, day, _, sent, _ in collect_rows(
            models.forecast_daily_sends(spark, input_dir)
        )
    }
    expected = {
        (j, n): 100 * (n % 7) * (j == "weekly")
        for j in ("weekly", "dormant")
        for n in range(14)
    }
    assert forecast == pytest.approx(expected)


def variant_conversions(archive):
    conversions = {}
    for row in archive.table("email_stats"):
        key = (row.journey, row.campaign_name, row.variant_id, row.report_date)
        count = row.goal_1_click_through_converted_users
        if None not in key:
            conversions[key] = (
                conversions.get(key)
                if count is None
                else (conversions.get(key) or 0) + count
            )
    return conversions


def test_predictions_cover_all_held_out_totals(spark, data_dir, archive):
    result = models.predict_conversions(spark, data_dir).toArrow()
    holdout_rows = [
        (*key, count)
        for key, count in variant_conversions(archive).items()
        if key[3] >= DECEMBER.date()
    ]
    assert_rows_equal(result.drop_columns("predicted_conversions"), holdout_rows)
    assert all(
        0 <= value < math.inf for value in result["predicted_conversions"].to_pylist()
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_predictions_beat_training_mean_baseline(spark, sample_dir, scale):
    totals = variant_conversions(Archive(sample_dir(scale)))
    training_mean = fmean(
        count
        for key, count in totals.items()
        if key[3] < DECEMBER.date() and count is not None
    )
    pairs = [
        row[4:]
        for row in collect_rows(models.predict_conversions(spark, sample_dir(scale)))
        if row[4] is not None
    ]
    model_mae = fmean(abs(actual - predicted) for actual, predicted in pairs)
    baseline_mae = fmean(abs(actual - training_mean) for actual, _ in pairs)
    assert model_mae <= 0.6 * baseline_mae


def test_predictions_are_zero_without_training_data(spark, awkward_dir):
    result_df = models.predict_conversions(
        spark, awkward_dir(), first_day=date(2000, 1, 1)
    )
    assert_rows_equal(result_df.select("predicted_conversions").distinct(), [(0.0,)])


def test_feed_suggestions_cover_all_held_out_messages(spark, data_dir, archive):
    labels = {}
    for match in sorted(archive.matches, key=lambda match: match.feed.feed_id):
        labels.setdefault(match.message.message_id, match.feed.feed_id)
    holdout_labels = {
        m.message_id: labels.get(m.message_id)
        for m in archive.messages
        if m.received_at >= DECEMBER
    }
    training_classes = {
        label
        for message_id, label in labels.items()
        if message_id not in holdout_labels
    }
    result = collect_rows(models.suggest_feed_for_mail(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(holdout_labels.items())
    assert all(
        suggested in training_classes and 0 <= confidence <= 1
        for _, _, suggested, confidence in result
    )
    if len(labels.keys() - holdout_labels.keys()) >= 500:
        accuracy = fmean(
            matched == suggested
            for _, matched, suggested, _ in result
            if matched in training_classes
        )
        assert accuracy >= 0.75


@pytest.mark.parametrize(
    ("since", "suggested"), [(NOON - timedelta(days=9), None), (NOON, 5)]
)
def test_feed_suggestions_with_zero_or_one_training_label(
    spark, tmp_path, since, suggested
):
    messages = [
        message(1, received_at=NOON - timedelta(days=1)),
        message(2, text="", Subject="changed"),
    ]
    input_dir = write_tables(tmp_path, feeds=[feed(5)], mail_messages=messages)
    result_df = models.suggest_feed_for_mail(spark, input_dir, since).where(
        "message_id = 2"
    )
    assert_rows_equal(result_df.drop("confidence"), [(2, None, suggested)])


def test_column_mapping_matches_renamed_and_reordered_columns_by_value(spark, tmp_path):
    def make_csv_message(message_id, header, *rows):
        return message(
            message_id,
            [(f"{message_id}.csv", csv_bytes(header, *rows))],
            received_at=NOON + timedelta(hours=message_id),
        )

    messages = [
        make_csv_message(1, ["Id", "Total"], ["OD-11", "10.50"], ["OD-12", "7.25"]),
        make_csv_message(
            2, ["Note", "Amount", "Order code"], ["call back", "99.00", "OD-77"]
        ),
        make_csv_message(3, ["Id"], ["OD-13"]),
        make_csv_message(4, ["Remark", "total ", "Id"]),
        make_csv_message(5, ["<html>"], ["Please sign in."]),
    ]
    result_df = models.suggest_column_mapping(
        spark, write_tables(tmp_path, feeds=[feed()], mail_messages=messages)
    )
    assert_rows_equal(
        result_df.select("message_id", "missing_column", "suggested_header"),
        [
            *(
                (2, "Id", "Order code"),
                (2, "Total", "Amount"),
                (3, "Total", None),
                (4, "Total", "total "),
            ),
            *((5, "Id", None), (5, "Total", None)),
        ],
    )


def test_column_mapping_covers_every_missing_column(spark, data_dir, archive):
    candidate_headers = {
        (*file.ids, name): set(file.header) - {None, *file.feed.input_columns}
        for file in archive.single_files
        if file.status == "missing_columns"
        for name in set(file.feed.input_columns) - set(file.header)
    }
    result_df = models.suggest_column_mapping(spark, data_dir)
    rows = collect_rows(
        result_df.select(
            "feed_id", "message_id", "part_no", "missing_column", "suggested_header"
        )
    )
    assert sorted(row[:4] for row in rows) == sorted(candidate_headers)
    assert all(row[4] is None or row[4] in candidate_headers[row[:4]] for row in rows)
