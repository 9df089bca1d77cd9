"""Properties: cleaned names are unique, tokens are a bijection, one row per key is exact."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.functions.fpe import PRINTABLE, FormatPreservingCipher
from strata.operators.columns import sanitized_names
from strata.operators.ordering import asc, desc, pick_first

NAME_CHARS = st.sampled_from(list("aAbB_ ;,(){}=\t\nçé1"))


@given(st.lists(st.text(NAME_CHARS, max_size=6), min_size=1, max_size=12))
def test_sanitized_names_are_unique_and_stable(names):
    clean = sanitized_names(names)
    assert len(clean) == len(names)
    assert len({c.lower() for c in clean}) == len(clean)
    assert sanitized_names(clean) == clean
    assert all(c and not c.startswith("_") and not c.endswith("_") and "__" not in c for c in clean)


CIPHER = FormatPreservingCipher("made-up test key")


@given(st.text(st.sampled_from("0123456789"), min_size=1, max_size=24))
def test_digit_tokens_round_trip(value):
    token = CIPHER.encrypt(value)
    assert token.isdigit() and len(token) == len(value)
    assert CIPHER.decrypt(token) == value


@given(st.text(st.sampled_from(PRINTABLE), min_size=1, max_size=30))
def test_text_tokens_round_trip(value):
    token = CIPHER.encrypt(value)
    if value in ("NI", "null"):
        assert token == value
        return
    assert len(token) == len(value) and CIPHER.decrypt(token) == value
    if not value.isdigit():
        assert not token.isdigit() and token not in ("", "NI", "null")


@given(st.sets(st.text(st.sampled_from("0123456789"), min_size=4, max_size=4), min_size=2, max_size=40))
def test_distinct_values_get_distinct_tokens(values):
    assert len({CIPHER.encrypt(v) for v in values}) == len(values)


ROWS = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", "a", "b", None]),
        st.one_of(st.none(), st.integers(-3, 3)),
        st.one_of(st.none(), st.sampled_from(["", "x", "xy", "é", "Z"])),
    ),
    min_size=1,
    max_size=60,
)


def _expected(rows):
    def key(row):
        _, n, s = row
        return (
            (n is None, -(n or 0)),
            (s is None, s or ""),
            tuple((v is None, "" if v is None else str(v)) for v in row),
        )

    best = {}
    for row in rows:
        if row[0] not in best or key(row) < key(best[row[0]]):
            best[row[0]] = row
    return sorted(best.values(), key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_pick_first_is_exact(spark, rows):
    df = spark.createDataFrame(rows, "k string, n int, s string")
    got = sorted((tuple(r) for r in pick_first(df, ["k"], [desc("n"), asc("s")]).collect()), key=repr)
    assert got == _expected(rows)
