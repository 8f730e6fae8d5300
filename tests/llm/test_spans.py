"""Test the native Spark span expressions against pure Python equivalents."""

import random
import re
from itertools import accumulate

from pyspark.sql.functions import col, concat

from sortroom.llm import spans
from sortroom.llm.columns import prefix_scan
from sortroom.operators.sizing import create_local_dataframe
from tests.llm.corpus import create_documents_df, collect_ordered_column


def test_prefix_scan_computes_running_totals_for_varying_lengths(spark):
    arrays = [list(range(3, 3 + length)) for length in range(20)]
    df = create_local_dataframe(
        spark,
        ({"doc_id": len(values), "own": values} for values in arrays),
        "doc_id int, own array<int>",
    )
    totals_df = df.withColumn("totals", prefix_scan(col("own"), lambda a, b: a + b))
    assert collect_ordered_column(totals_df, "totals") == [
        list(accumulate(values)) for values in arrays
    ]


def test_span_matching_and_replacement_use_code_point_offsets(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aab😀é\ufeff ", k=length))
        for length in [*range(60), 50_000]
    ]
    text_col = col("text")
    overlapping_spans = concat(
        spans.matches(text_col, "a+"), spans.matches(text_col, "ab")
    )
    result_df = create_documents_df(spark, texts).withColumns(
        {
            "runs": spans.matches(text_col, "a+"),
            "cut": spans.replace_spans(text_col, overlapping_spans, "#"),
        }
    )
    assert collect_ordered_column(result_df, "runs") == [
        [(*match.span(), match[0]) for match in re.finditer("a+", text)]
        for text in texts
    ]
    assert collect_ordered_column(result_df, "cut") == [
        re.sub("(a+b?)+", "#", text) for text in texts
    ]
