"""Property tests: Spark expressions against plain-Python models, on generated text."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from swaplake.functions.execution import whole_amount
from swaplake.plans.ingest import run_day, run_day_column

_WS = "[ \t\n\x0b\f\r]*"
_WHOLE = re.compile(f"^{_WS}([+-]?[0-9]+){_WS}$")


def whole_model(text):
    if text is None:
        return None
    m = _WHOLE.match(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


amounts = st.one_of(
    st.none(),
    st.text(alphabet=" \t+-0123456789.eENa/", max_size=25),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.builds(lambda a, n, b: a + str(n) + b, st.sampled_from(["", " ", "  "]), st.integers(), st.sampled_from(["", " "])),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(amounts, min_size=1, max_size=40))
def test_whole_amount_matches_model(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(whole_amount(F.col("t")).alias("v")).collect()]
    assert got == [whole_model(t) for t in texts]


days = st.one_of(
    st.none(),
    st.dates().map(lambda d: d.isoformat()),
    st.builds(lambda d, tail: d.isoformat() + tail, st.dates(), st.sampled_from(["T00:00:00Z", "T23:30:00-05:00", " ", "*", "T"])),
    st.text(alphabet="0123456789-T :/;", max_size=16),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(days, min_size=1, max_size=40))
def test_run_day_column_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(run_day_column(F.col("t")).alias("d")).collect()]
    assert got == [run_day(t) for t in texts]
