"""Test PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from sortroom.llm.boosting import BoostedTrees
from sortroom.llm.personal_data import (
    find_personal_data,
    fit_span_model,
    redact_personal_data,
)
from sortroom.llm.personal_examples import (
    DEFAULT_EXAMPLE_COUNT,
    generate_synthetic_examples,
)
from sortroom.llm.queries import personal_data_scan
from sortroom.operators.sizing import create_local_dataframe
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    assert_input_columns_preserved,
    create_documents_df,
    collect_ordered_column,
    get_physical_plan,
    with_conflicting_columns,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_digits = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_report(text):
    spans_by_kind = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
    ]
    return (
        *map(len, spans_by_kind),
        hashlib.sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest(),
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_span_model(generate_synthetic_examples(spark))


def test_strict_spans_match_python_reference(spark, tmp_path):
    rng = random.Random(5)
    fragments = [
        "a",
        "_",
        "@",
        ".",
        ".",
        "x.y",
        "+1",
        " ",
        "-",
        "(",
        "255.1.",
        "1.0",
        "256",
        "0000",
        "4111",
        "000000000001",
        "é",
        "😀",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *(
            "".join(rng.choices(fragments, k=length))
            for length in [*[80] * 300, 20_000]
        ),
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *reference_pii_report(text)) for doc_id, text in enumerate(texts)
    ]
    assert all(
        sum(row[kind_index] for row in expected) > 20 for kind_index in (1, 2, 3, 4)
    )
    result_df = personal_data_scan(spark, str(tmp_path))
    assert_rows_equal(result_df.drop("spans"), expected)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_redaction_uses_format_and_context_beyond_strict_patterns(spark, model):
    expected_redactions = {
        "Write to josé.núñez@example.org today": "Write to # today",
        "kim [at] example [dot] org wrote": "# wrote",
        "Please call 2025550143 after six": "Please call # after six",
        "Reach us on (202) 555-0143.": "Reach us on #.",
        "Paid by card 4111 1111 1111 1111 12 27": "Paid by card # 12 27",
        "They were born 1984-03-12 in town": "They were born # in town",
        "seen from 2001:db8:85a3::7334 twice": "seen from # twice",
        "A strict match such as logo@2x.png always goes": "A strict match such as # always goes",
    }
    non_pii_texts = [
        "Your order 2025550143 has shipped",
        "Published 1984-03-12 at 10:45:30",
        "Pi is about 3.14159265358979 and e is less",
        "The war of 1914-1918 cost 1.250.000 lives",
        "See café@2x.png and tracking number 9400111899223197",
    ]
    docs_df = create_documents_df(spark, [*expected_redactions, *non_pii_texts])
    assert collect_ordered_column(
        redact_personal_data(docs_df, model, "#"), "text"
    ) == [*expected_redactions.values(), *non_pii_texts]


def test_recall_and_false_positive_rate_on_held_out_examples(spark, model):
    holdout_df = generate_synthetic_examples(
        spark, DEFAULT_EXAMPLE_COUNT + 2000
    ).offset(DEFAULT_EXAMPLE_COUNT)
    rows = find_personal_data(holdout_df, model).collect()
    recalled = [
        any(
            predicted.start <= labeled.start and predicted.end >= labeled.end
            for predicted in row.personal_data
        )
        for row in rows
        for labeled in row.spans
    ]
    false_positives = [
        any(predicted.probability < 1 for predicted in row.personal_data)
        for row in rows
        if not row.spans
    ]
    assert np.mean(recalled) > 0.97 and np.mean(false_positives) < 0.03


def test_boosted_trees_learn_feature_interaction_and_score_natively(spark):
    features = np.random.default_rng(6).integers(0, 6, (600, 3)).astype(float)
    labels = (features[:, 0] > 1) ^ (features[:, 2] > 3)
    trees = BoostedTrees.fit(
        features[:300], labels[:300], rounds=15, depth=3
    ).calibrated(features[300:400], labels[300:400])
    assert ((trees.predict(features[400:]) > 0.5) == labels[400:]).all()
    features_df = create_local_dataframe(
        spark,
        ({"doc_id": n, "own": vector} for n, vector in enumerate(features)),
        "doc_id int, own array<double>",
    )
    assert collect_ordered_column(
        features_df.withColumn("chance", trees.probability(col("own"))), "chance"
    ) == pytest.approx(trees.predict(features))


def test_pathological_inputs_do_not_hang_or_overflow_stack(spark, model):
    texts = [
        "1" * 200_000,
        "a" * 200_000 + " @",
        "a@" + "b." * 100_000 + "c",
        "+1" + " " * 200_000,
    ]
    spans_by_doc = collect_ordered_column(
        find_personal_data(create_documents_df(spark, texts), model), "personal_data"
    )
    assert [[span.kind for span in doc_spans] for doc_spans in spans_by_doc] == [
        [],
        [],
        ["email"],
        [],
    ]


def test_edge_case_rows_pass_through_unchanged(spark, model):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    assert redact_personal_data(docs_df, model).collect() == docs_df.collect()
    assert_input_columns_preserved(find_personal_data(docs_df, model).collect())
    assert find_personal_data(create_documents_df(spark, []), model).collect() == []


def test_untrained_model_redacts_only_strict_spans(spark):
    untrained_model = fit_span_model(generate_synthetic_examples(spark, 0))
    docs_df = create_documents_df(spark, ["call (202) 555-0143 or kim@example.org"])
    assert collect_ordered_column(
        redact_personal_data(docs_df, untrained_model, "#"), "text"
    ) == ["call (202) 555-0143 or #"]
