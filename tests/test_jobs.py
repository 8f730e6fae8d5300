"""Job-level tests for empty input, physical plans and the CLI."""

import re

import pyarrow.parquet as pq
import pytest

from sortroom import cli
from sortroom.plans import ledger, mail, reports
from tests.builders import feed, message, write_tables


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", cli.discover_jobs())
def test_empty_input_returns_empty_result(spark, empty_dir, name):
    assert cli.discover_jobs()[name](spark, empty_dir).collect() == []


def test_mail_is_scanned_once_with_mailbox_and_cursor_predicate_pushdown(
    spark, tmp_path, plan_of
):
    feeds = [
        feed(1, last_run_date="2024-01-08"),
        feed(2, file_type="url_csv", last_run_date="2024-01-09"),
    ]
    plan = plan_of(
        ledger.pending_files(
            spark, write_tables(tmp_path, feeds=feeds, mail_messages=[message(1)])
        )
    )
    assert re.search(
        r"PushedFilters: .*EqualTo\(mailbox,reports\), GreaterThanOrEqual\(received_at,2024-01-0",
        plan,
    )
    assert plan.count("mail_messages.parquet") == 1
    assert (
        len(re.findall(r"^\(\d+\) (?:ArrowEvalPython|MapInArrow)", plan, re.MULTILINE))
        == 2
    )


def test_file_discovery_does_not_shuffle_mail(spark, tmp_path, plan_of):
    plan = plan_of(
        mail.attachment_files(
            spark, write_tables(tmp_path, feeds=[feed()], mail_messages=[message(1)])
        )
    )
    assert "BroadcastHashJoin" in plan and not re.search(
        r"\bExchange|NestedLoop|Cartesian", plan
    )


@pytest.mark.parametrize("job", [reports.cohort_fixed_day_pivot])
def test_cohort_names_are_parsed_after_first_aggregation(
    spark, awkward_dir, plan_of, job
):
    plan = plan_of(job(spark, awkward_dir()))
    assert "Python" not in plan and "updated_datetime" not in plan
    assert plan.index("partial_sum") < plan.index("regexp_extract")
    assert plan.index("partial_sum") < plan.index("RLIKE")


def test_cli_forwards_clock_and_directory_arguments(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = write_tables(
        tmp_path / "in",
        feeds=[feed()],
        mail_messages=[message(1, [("a.csv", b"Id,Total\n1,2")])],
    )
    clock_args = ["--as-of", "2024-03-01T23:30+00:00", "--zone", "Europe/Paris"]
    cli.main(
        [
            "run-due-feeds",
            data_dir,
            "--output-dir",
            str(tmp_path / "out"),
            *clock_args,
            "--save",
            str(tmp_path / "result"),
        ]
    )
    (summary,) = pq.read_table(tmp_path / "result").to_pylist()
    assert (
        summary["rows_loaded"],
        str(summary["last_run_date"]),
        summary["last_run_hour"],
    ) == (1, "2024-03-02", 0)
    assert (tmp_path / "out" / "tables" / "load_table=raw.sales").is_dir()
