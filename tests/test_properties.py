"""Column functions agree with plain-Python statements of their rules on random text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ratinglab.functions import dates, numbers, text

# Random text drawn towards the awkward cases: digits, signs, dots, exponents, commas,
# ASCII white space, control characters, DEL, no-break and ideographic spaces, a line
# separator, accented and CJK letters.
ALPHABET = "0123456789+-.eE, \t\n\x0b\x0c\r\x00\x01\x1f\x7f 　 aZé字"
number_like = st.from_regex(
    r"[ \t\x00\n]{0,2}[+-]?([0-9]{1,11}(\.[0-9]{0,3})?|\.[0-9]{1,3})([eE][+-]?[0-9]{1,3})?[ \r\x1f]{0,2}",
    fullmatch=True,
)
strings = st.lists(
    st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=12), number_like), min_size=1, max_size=60
)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

EDGES = "".join(chr(c) for c in range(0x21))


def py_int(s):
    if s is None:
        return None
    t = s.strip(EDGES)
    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", t, flags=re.ASCII)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**31) <= v < 2**31 else None


def py_double(s):
    if s is None:
        return None
    t = s.strip(EDGES)
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t, flags=re.ASCII):
        return None
    return float(t)


def py_words(s):
    return 0 if s is None else len(re.findall(r"[^ \t\n\x0b\x0c\r]+", s))


def py_month(s):
    if s is None:
        return None
    names = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
    m = re.fullmatch(r"[A-Za-z]{3} ([A-Za-z]{3}) [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} ([0-9]{4})", s, flags=re.ASCII)
    if m and m.group(1) in names:
        return f"{m.group(2)}-{names.index(m.group(1)) + 1:02d}"
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-[0-9]{2}", s, flags=re.ASCII)
    return f"{m.group(1)}-{m.group(2)}" if m else None


def run(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr("x")).collect()]


@SLOW
@given(strings)
def test_number_parsing_matches_rules(spark, values):
    assert run(spark, values, numbers.parse_int) == [py_int(v) for v in values]
    assert run(spark, values, numbers.parse_double) == [py_double(v) for v in values]


@SLOW
@given(strings)
def test_text_measures_match_rules(spark, values):
    assert run(spark, values, text.word_count) == [py_words(v) for v in values]
    assert run(spark, values, text.token_count) == [None if v is None else len(v.split(" ")) for v in values]
    assert run(spark, values, text.strip_edges_or_null) == [None if v is None or not v.strip(EDGES) else v.strip(EDGES) for v in values]
    assert run(spark, values, text.strip_control_chars) == [re.sub(r"[\x00-\x1f]", "", v or "") for v in values]


@SLOW
@given(st.lists(st.one_of(
    st.none(),
    st.builds(lambda w, m, d, y: f"{w} {m} {d:02d} 10:02:50 -0700 {y}",
              st.sampled_from(["Tue", "Mon"]), st.sampled_from(["Jan", "Jul", "Dec", "Foo", "jul"]),
              st.integers(0, 31), st.integers(1000, 2999)),
    st.builds(lambda y, m, d: f"{y}-{m:02d}-{d:02d}", st.integers(1990, 2020), st.integers(0, 13), st.integers(1, 28)),
    st.text(alphabet=ALPHABET, max_size=10),
), min_size=1, max_size=40))
def test_added_month_matches_rules(spark, values):
    assert run(spark, values, dates.added_month) == [py_month(v) for v in values]
