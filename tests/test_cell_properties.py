"""Property tests: cell rules in Spark agree with the plain-Python model on random text."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from renewal_health.functions import cleaning as C
from tests import rules_model

AS_OF = dt.date(2026, 6, 20)
NUMBER_TEXT = st.text(alphabet=list("0123456789.+-eEdfx ,n i次"), max_size=8)
DATE_TEXT = st.one_of(
    st.text(alphabet=list("0123456789-/. T:"), max_size=19),
    st.builds(lambda y, m, d, sep: f"{y:04d}{sep}{m}{sep}{d}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["-", "/", ".", ""])))

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _spark_values(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


@SETTINGS
@given(st.lists(st.one_of(st.none(), NUMBER_TEXT), min_size=50, max_size=120))
def test_numbers(spark, values):
    got = _spark_values(spark, values, C.read_number)
    assert got == [rules_model.number(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(st.none(), DATE_TEXT), min_size=50, max_size=120))
def test_dates(spark, values):
    got = _spark_values(spark, values, lambda c: C.date_or_default(c, AS_OF))
    assert got == [rules_model.snapshot(v, AS_OF) for v in values]
