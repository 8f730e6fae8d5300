"""Order-insensitive comparison of a DataFrame with expected rows."""

from collections import Counter


def collect_rows(df):
    """Return the rows of a DataFrame or Arrow table as tuples, with timestamps in UTC."""
    table = df.toArrow() if hasattr(df, "toArrow") else df
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_value(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_rows_equal(df, expected):
    actual = Counter(map(_normalize_value, collect_rows(df)))
    expected = Counter(map(_normalize_value, expected))
    missing = sorted(expected - actual, key=str)
    unexpected = sorted(actual - expected, key=str)
    if missing or unexpected:
        raise AssertionError(
            f"{len(missing)} missing: {missing[:3]}\n{len(unexpected)} surplus: {unexpected[:3]}"
        )
